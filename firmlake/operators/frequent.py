"""Approximate the most frequent values of a column in a single pass with a fixed-size sketch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id

# Sketches of input partitions are merged in this many groups first, so no task merges them all.
MERGE_GROUPS = 256


def frequent_values(
    df: DataFrame, value_expr: str, top: int, counters: int
) -> DataFrame:
    """Return the `top` most frequent non-null values.

    Each row has the `value`, its estimated `count` and the exact `total` of non-null rows. The
    error in each count is less than 4 / `counters` of the total.
    """
    return (
        df.selectExpr(f"{value_expr} AS value")
        .dropna()
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(
            expr("count(*) AS rows"),
            expr(f"approx_top_k_accumulate(value, {counters:d}) AS sketch"),
        )
        # Without a grouping key, the combining aggregate fails in a task that has no sketch.
        .groupBy(lit("all"))
        .agg(
            expr("sum(rows) AS total"),
            expr(f"approx_top_k_combine(sketch, {counters:d}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top:d})) AS (value, count)", "total"
        )
    )
