"""Size estimates and shuffle settings used to tune query plans."""

from pyspark.sql import DataFrame, SparkSession


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, based on file sizes, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
