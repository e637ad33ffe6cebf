"""Merge-on-read upserts whose cost scales with the size of the change rather than the table.

Each change is appended as a delta layer, and `read_table` resolves each key to its latest layer.
Periodic compaction merges the layers into the base table and removes superseded rows from its
files. Layers are committed atomically, so an interrupted run leaves the table unchanged.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firmlake.operators.keyed import lookup_by_key
from firmlake.sources import filesystem
from firmlake.sources.tables import (
    LAYER,
    Layers,
    get_current_version_path,
    read_table,
    write_partition,
    write_replace,
)

# Compaction thresholds: the number of layers, and their fraction of the table's total size.
MAX_LAYERS, MAX_LAYER_SHARE = 16, 0.5


def replace_rows_by_key(rows: DataFrame, keys: DataFrame, target: str) -> None:
    """Replace all rows in `target` that match `keys` with `rows`."""
    spark = rows.sparkSession
    layers = Layers.of(spark, target)
    if layers.count and layers.key != keys.columns:
        compact(spark, target)
    layers = Layers.of(spark, target, keys.columns)
    layer_df = rows.withColumn("_is_row", lit(True)).unionByName(
        keys.withColumn("_is_row", lit(False)), allowMissingColumns=True
    )
    if not write_partition(
        layer_df, layers.path, LAYER, layers.count + 1, keep_if_empty=True
    ).rows:
        return
    layer_fraction = filesystem.size(spark, layers.path) / filesystem.size(
        spark, get_current_version_path(target)
    )
    if layers.count + 1 >= MAX_LAYERS or layer_fraction > MAX_LAYER_SHARE:
        compact(spark, target)


def read_rows_by_key(keys: DataFrame, target: str) -> DataFrame:
    """Read the rows in `target` that match `keys`, a single column of distinct values."""
    return lookup_by_key(read_table(keys.sparkSession, target), keys, *keys.columns)


def merge(
    incoming_df: DataFrame,
    keys: DataFrame,
    target: str,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply `merge_fn` to the incoming and existing rows for `keys` and upsert the result."""
    replace_rows_by_key(
        merge_fn(incoming_df.unionByName(read_rows_by_key(keys, target))), keys, target
    )


def compact(spark: SparkSession, target: str) -> None:
    """Compact any delta layers of `target` into the base table."""
    if Layers.of(spark, target).count:
        write_replace(read_table(spark, target), target)
