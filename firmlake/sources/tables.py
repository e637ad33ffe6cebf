"""Parquet tables with crash-safe overwrites.

A table is a directory with a single partition, `edition=current`, replaced by dynamic partition
overwrite: Spark writes the new files to a staging directory and swaps the partition only after
every task has succeeded. An interrupted run therefore leaves the old table intact, and a job can
read the table it overwrites. Each table supports one writer at a time.

Incremental changes are stored as delta layers inside that partition (see `changes`) and are
removed when it is overwritten.
"""

import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct

from firmlake.operators.joins import skew_join
from firmlake.sources import filesystem

log = logging.getLogger(__name__)

EDITION, CURRENT = "edition", "current"
LAYER, LAYERS_BY = "layer", "_layers-by-"
# Prefix of the hidden staging directory Spark uses for an in-progress write.
STAGING_PREFIX = ".spark-staging-"


@dataclass(frozen=True)
class WriteResult:
    """The output path, row count and observed metrics of a write."""

    source: DataFrame
    path: str
    rows: int
    metrics: Mapping[str, Any]

    @cached_property
    def frame(self) -> DataFrame:
        """The written rows, read back from the output path."""
        if not self.rows:
            return self.source.limit(0)
        return self.source.sparkSession.read.schema(self.source.schema).parquet(
            self.path
        )


@dataclass(frozen=True)
class Layers:
    """The directory, key columns and count of a table's delta layers."""

    path: str
    key: list[str]
    count: int

    @classmethod
    def of(
        cls, spark: SparkSession, target: str, key_cols: Sequence[str] = ()
    ) -> "Layers":
        """Return the delta layers of `target`, or an empty set keyed by `key_cols` if none exist."""
        version_path = get_current_version_path(target)
        for name in filesystem.list_names(spark, version_path, f"{LAYERS_BY}*"):
            if count := len(
                filesystem.list_names(spark, f"{version_path}/{name}", f"{LAYER}=*")
            ):
                return cls(
                    f"{version_path}/{name}",
                    name.removeprefix(LAYERS_BY).split("-"),
                    count,
                )
        return cls(f"{version_path}/{LAYERS_BY}{'-'.join(key_cols)}", list(key_cols), 0)

    def over(self, base_df: DataFrame) -> DataFrame:
        """Merge the layers onto `base_df`, taking each changed key's rows from its latest layer."""
        if not self.count:
            return base_df
        schema = f"{base_df.schema.toDDL()}, _is_row BOOLEAN, {LAYER} INT"
        reader = base_df.sparkSession.read.schema(schema).option("basePath", self.path)
        layers_df = reader.parquet(f"{self.path}/{LAYER}=*")
        key = struct(*self.key).alias("_key")
        latest_df = (
            layers_df.filter("NOT _is_row")
            .groupBy(key)
            .agg(F.max(LAYER).alias("_newest"))
        )
        combined_df = base_df.unionByName(
            layers_df.filter("_is_row"), allowMissingColumns=True
        )
        joined_df = skew_join(combined_df.select("*", key), latest_df, "_key", "left")
        return joined_df.filter(f"{LAYER} <=> _newest").select(*base_df.columns)


def write_with_metrics(
    df: DataFrame, write_fn: Callable[[DataFrame], None], **metrics: Column
) -> tuple[int, dict[str, Any]]:
    """Run `write_fn` on `df` and return the row count and `metrics` observed in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    write_fn(df.observe(observation, expr("count(*) AS _rows"), *metric_cols))
    metric_values = dict(observation.get)
    return metric_values.pop("_rows"), metric_values


def overwrite_partitions(df: DataFrame, target: str, partition_col: str) -> None:
    """Overwrite only the partitions of `target` that `df` has rows for."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "DYNAMIC")
    writer.partitionBy(partition_col).parquet(target)


def write_partition(
    df: DataFrame,
    target: str,
    partition_col: str,
    value: str | int,
    *,
    keep_if_empty: bool = False,
    **metrics: Column,
) -> WriteResult:
    """Idempotently overwrite the partition `partition_col=value` of `target` with `df`."""
    if not re.fullmatch(r"[\w .()-]+", str(value)):
        raise ValueError(f"{value!r} cannot name a partition as it is")
    path = f"{target}/{partition_col}={value}"

    def write(observed: DataFrame) -> None:
        overwrite_partitions(
            observed.withColumn(partition_col, lit(value)), target, partition_col
        )

    row_count, metric_values = write_with_metrics(df, write, **metrics)
    if not row_count and not keep_if_empty:
        df.limit(0).write.mode("overwrite").parquet(path)
    return WriteResult(df, path, row_count, metric_values)


def write_replace(
    df: DataFrame, target: str, *, keep_if_empty: bool = False, **metrics: Column
) -> WriteResult:
    """Overwrite the table `target`. With `keep_if_empty`, an empty `df` leaves it unchanged."""
    result = write_partition(
        df, target, EDITION, CURRENT, keep_if_empty=keep_if_empty, **metrics
    )
    if result.rows or not keep_if_empty:
        log.info("wrote %d rows to %s", result.rows, target)
    return result


def write_append(df: DataFrame, target: str) -> int:
    """Append `df` to the existing table `target` and return the number of rows written.

    Files are written to a new staging directory and then moved in, because Spark's append mode
    would also commit task output left behind by an earlier append that was killed.
    """
    spark = df.sparkSession
    staging_dir = f"{target}/{STAGING_PREFIX}{uuid.uuid4()}"
    try:
        row_count, _ = write_with_metrics(
            df, lambda observed: observed.write.parquet(staging_dir)
        )
        for name in filesystem.list_names(spark, staging_dir, "part-*"):
            filesystem.move(
                spark,
                f"{staging_dir}/{name}",
                f"{get_current_version_path(target)}/{name}",
            )
    finally:
        fs, hadoop_path = filesystem.hadoop_path(spark, staging_dir)
        fs.delete(hadoop_path, True)
    log.info("appended %d rows to %s", row_count, target)
    return row_count


def read_table(
    spark: SparkSession, target: str, schema: str | None = None
) -> DataFrame:
    """Read the table `target` with its delta layers applied."""
    reader = spark.read.schema(schema) if schema else spark.read
    return Layers.of(spark, target).over(
        reader.parquet(get_current_version_path(target))
    )


def read_partitions(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Read the `schema` columns from all partitions; return no rows if the table does not exist."""
    empty_df = create_empty_df(spark, schema)
    if not filesystem.exists(spark, target):
        return empty_df
    base_df = spark.read.schema(schema).parquet(target).select(*empty_df.columns)
    return Layers.of(spark, target).over(base_df)


def table_exists(spark: SparkSession, target: str) -> bool:
    """Return whether the table exists. Writer only, as this also recovers an interrupted swap."""
    recover_partition_swap(spark, target)
    return filesystem.exists(spark, get_current_version_path(target))


def ensure_table(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Read the table `target`, creating an empty one first if it does not exist."""
    if not table_exists(spark, target):
        create_empty_df(spark, schema).write.parquet(get_current_version_path(target))
    return read_table(spark, target, schema)


def recover_partition_swap(spark: SparkSession, target: str) -> None:
    """Finish committing any fully staged partition whose writer crashed during the swap.

    Without this, a job would mistake the missing partition for a table that was never written.
    """
    completed_dirs = [
        staging_dir
        for staging_dir in list_orphaned_writes(spark, target)
        if filesystem.exists(spark, f"{staging_dir}/_SUCCESS")
    ]
    completed_dirs.sort(
        key=lambda path: filesystem.get_modification_time(spark, f"{path}/_SUCCESS")
    )
    for staging_dir in reversed(completed_dirs):
        for partition in filesystem.list_names(spark, staging_dir, "*=*"):
            if not filesystem.exists(spark, f"{target}/{partition}"):
                log.warning(
                    "completing an interrupted write of %s/%s", target, partition
                )
                filesystem.move(
                    spark, f"{staging_dir}/{partition}", f"{target}/{partition}"
                )


def list_orphaned_writes(spark: SparkSession, target: str) -> list[str]:
    """List staging directories left in a table by killed applications. Readers ignore them."""
    return [
        f"{target}/{name}"
        for name in filesystem.list_names(spark, target, f"{STAGING_PREFIX}*")
    ]


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(array() AS ARRAY<STRUCT<{schema}>>))")
        .limit(0)
    )


def load_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its name (`tabela`) and row count (`qtd`)."""
    counts = [
        df.select(lit(name).alias("tabela"), expr("count(*) AS qtd"))
        for name, df in tables.items()
    ]
    return reduce(
        DataFrame.unionByName,
        counts,
        create_empty_df(spark, "tabela STRING, qtd BIGINT"),
    )


def get_current_version_path(target: str) -> str:
    """Return the directory holding the current data files of the table `target`."""
    return f"{target}/{EDITION}={CURRENT}"
