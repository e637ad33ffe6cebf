"""Skew-tolerant equi-joins for large tables.

Adaptive query execution (AQE) measures both sides during the shuffle and splits skewed partitions
across tasks, so hot keys need no extra pass. This only applies to a sort-merge join that reads
directly from two shuffles and whose output partitioning is not required downstream. These joins
always produce that plan.

Compression can make size estimates arbitrarily inaccurate, so they never trigger a broadcast here.
A side is broadcast only if the caller has measured it, as `workspace.measured` does.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest


def skew_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys`; `how` is 'inner', 'left', 'left_semi' or 'left_anti'.

    Skewed partitions are split on both sides for inner joins, and only on the left otherwise.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type: {how}")
    keys = [keys] if isinstance(keys, str) else list(keys)
    right = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    conditions = [
        _force_shuffle_key(key) == _force_shuffle_key(f"_right_{key}") for key in keys
    ]
    joined = (
        left.hint("merge")
        .join(right, conditions, how)
        .drop(*[f"_right_{key}" for key in keys])
    )
    return joined.select(*keys, *[name for name in joined.columns if name not in keys])


def _force_shuffle_key(key: str) -> Column:
    """Wrap the key in a no-op so the join cannot share partitioning with adjacent aggregates."""
    return greatest(key, key)
