"""Skew-tolerant rankings and running totals that spread large groups across tasks.

Each window partition runs in a single task, and two legal natures account for most companies.
Rows are therefore range-partitioned into evenly sized slices first. Windows run within each slice,
and a small table with one row per slice supplies the offsets from preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from firmlake.sizing import estimate_size_bytes, get_shuffle_partitions
from firmlake.workspace import stage

SLICE = "_slice"
SLICE_BYTES = 1 << 20


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the first `k` rows, overall or per group, with their row number as `posicao`.

    In both cases Spark keeps only `k` rows per group in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    if group_by:
        return df.withColumn("posicao", row_number).filter(f"posicao <= {k:d}")
    return df.orderBy(*order_by).limit(k).withColumn("posicao", row_number)


@dataclass(frozen=True)
class SlicedFrame:
    """A DataFrame with a `_slice` ID in [0, `count`) that is non-decreasing in row order."""

    rows: DataFrame
    count: int

    @classmethod
    def by_range(cls, df: DataFrame, order_by: Sequence[Column | str]) -> SlicedFrame:
        """Range-partition rows into even slices, staged to keep the sampled boundaries fixed."""
        sliced = df.repartitionByRange(*order_by).withColumn(
            SLICE, spark_partition_id()
        )
        staged = stage(sliced, last=F.max(SLICE))
        return cls(staged.frame, (staged.metrics["last"] or 0) + 1)

    @classmethod
    def by_hash(cls, df: DataFrame, key: str) -> SlicedFrame:
        """Hash rows into even slices by a unique key, for when any deterministic order suffices."""
        num_slices = min(
            estimate_size_bytes(df) // SLICE_BYTES + 1,
            get_shuffle_partitions(df.sparkSession),
        )
        return cls(
            df.selectExpr("*", f"int(pmod(xxhash64({key}), {num_slices})) AS {SLICE}"),
            num_slices,
        )

    def one_per_task(self) -> DataFrame:
        return self.rows.repartitionById(self.count, SLICE)


def add_running_totals(
    df: DataFrame | SlicedFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
) -> DataFrame:
    """Add each column's inclusive running total `<column>_running` and group total `<column>_group`.

    `order_by` should be unique within each group; ties are summed in nondeterministic order.
    """
    slices = (
        df
        if isinstance(df, SlicedFrame)
        else SlicedFrame.by_range(df, [*group_by, *order_by])
    )
    # A struct is never null, so groups with null keys still match their offsets in the join.
    group_key = struct(*group_by) if group_by else lit(0)
    group_window = Window.partitionBy("_group")
    offsets = (
        slices.rows.groupBy(group_key.alias("_group"), SLICE)
        .agg(*[F.sum(name).alias(name) for name in columns])
        .select(
            "_group",
            SLICE,
            *[
                F.sum(name)
                .over(_preceding_rows_window(group_window, [SLICE]))
                .alias(f"_{name}")
                for name in columns
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_group")
                for name in columns
            ],
        )
    )
    preceding_window = _preceding_rows_window(
        Window.partitionBy(SLICE, *group_by), order_by
    )
    slice_sums = {
        f"{name}_running": F.sum(name).over(preceding_window) for name in columns
    }
    running_totals = {
        f"{name}_running": expr(
            f"zeroifnull(_{name}) + zeroifnull({name}_running) + {name}"
        )
        for name in columns
    }
    # Without groups there is only one offset per slice, so broadcast them. With groups, the hint
    # prevents Spark from broadcasting the data rows to the few tasks that hold the offsets.
    offsets = offsets.hint("shuffle_hash") if group_by else broadcast(offsets)
    return (
        slices.one_per_task()
        .withColumns({"_group": group_key, **slice_sums})
        .join(offsets, ["_group", SLICE])
        .withColumns(running_totals)
        .drop("_group", SLICE, *[f"_{name}" for name in columns])
    )


def add_row_numbers(
    df: DataFrame | SlicedFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add `posicao`, the 1-based row number within each group."""
    slices = (
        df
        if isinstance(df, SlicedFrame)
        else SlicedFrame.by_range(df, [*group_by, *order_by])
    )
    with_ones = replace(slices, rows=slices.rows.withColumn("_one", lit(1)))
    numbered = add_running_totals(with_ones, group_by, order_by, ["_one"])
    return numbered.withColumnRenamed("_one_running", "posicao").drop(
        "_one", "_one_group"
    )


def take_first(df: DataFrame, k: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the first `k` rows when `k` is too large to merge per-partition results in one task.

    Duplicate rows are first collapsed into counts so that they cannot skew a slice.
    """
    row_counts = df.groupBy(*df.columns).agg(expr("count(*) AS _copies"))
    remaining = f"{k:d} - (_copies_running - _copies)"
    return (
        add_running_totals(row_counts, [], order_by, ["_copies"])
        .filter(f"{remaining} > 0")
        .selectExpr(
            *df.columns, f"explode(sequence(1, least(_copies, {remaining}))) AS _copy"
        )
        .drop("_copy")
    )


def add_previous_non_null(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, into: str
) -> DataFrame:
    """Add column `into` with the last non-null `value_col` among preceding rows of the same key."""
    slices = SlicedFrame.by_range(df, [key, *order_by])
    # Only the last key of a slice can span into later slices, so one row per slice is enough.
    last_non_null = max_by(
        struct(col(key).alias("key"), col(value_col).alias("value")),
        when(col(value_col).isNotNull(), struct(key, *order_by)),
    )
    boundary_values = (
        slices.rows.groupBy(SLICE)
        .agg(last_non_null.alias("_last"))
        .withColumn(
            "_last",
            last("_last", True).over(
                _preceding_rows_window(Window.partitionBy(), [SLICE])
            ),
        )
    )
    previous_in_slice = last(value_col, True).over(
        _preceding_rows_window(Window.partitionBy(SLICE, key), order_by)
    )
    return (
        slices.one_per_task()
        .withColumn(into, previous_in_slice)
        .join(broadcast(boundary_values), SLICE)
        .withColumn(
            into, expr(f"coalesce({into}, if(_last.key <=> {key}, _last.value, NULL))")
        )
        .drop(SLICE, "_last")
    )


def _preceding_rows_window(
    window: WindowSpec, order_by: Sequence[Column | str]
) -> WindowSpec:
    return window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
