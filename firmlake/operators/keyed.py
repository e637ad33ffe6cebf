"""Bulk operations on keyed tables: lookups, inserts, deletes and constraint checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, struct, when

from firmlake.operators.joins import skew_join
from firmlake.operators.ordering import SlicedFrame, add_row_numbers


def lookup_by_key(table: DataFrame, lookup_keys: DataFrame, key: str) -> DataFrame:
    """Return the rows of `table` whose key exactly matches one of the distinct `lookup_keys`."""
    return skew_join(table, lookup_keys.select(key), key, "left_semi").select(
        *table.columns
    )


def delete_by_key(table: DataFrame, keys_to_delete: DataFrame, key: str) -> DataFrame:
    """Return the rows of `table` whose key is not in `keys_to_delete`. Unknown keys are ignored."""
    distinct_keys = keys_to_delete.select(key).distinct()
    return skew_join(table, distinct_keys, key, "left_anti").select(*table.columns)


def resolve_key_conflicts(
    table: DataFrame, incoming: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Annotate incoming rows with the result of first-writer-wins key conflict resolution.

    Adds `taken`, true if the key exists in `table`, and `winner`, the `order_by` columns of the
    key's first incoming row. Those columns must uniquely identify each incoming row.
    """
    candidates = incoming.select(key, struct(*order_by).alias("winner")).unionByName(
        table.select(key), allowMissingColumns=True
    )
    key_status = candidates.groupBy(key).agg(
        expr("bool_or(winner IS NULL) AS taken"), expr("min(winner) AS first")
    )
    incoming_key_status = key_status.filter("first IS NOT NULL").withColumnRenamed(
        "first", "winner"
    )
    return skew_join(incoming, incoming_key_status, key, "left")


def insert_if_absent(
    table: DataFrame, incoming: DataFrame, key: str, order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `incoming` into rows to insert (the first per new non-null key) and rejected rows."""
    resolved = resolve_key_conflicts(table, incoming, key, order_by)
    should_insert = expr(
        f"coalesce(NOT taken AND winner = struct({', '.join(order_by)}), false)"
    )
    columns = incoming.columns
    return resolved.filter(should_insert).select(*columns), resolved.filter(
        ~should_insert
    ).select(*columns)


def assign_ids(incoming: DataFrame, key: str, after: int) -> DataFrame:
    """Add a gapless sequential `id`, starting at `after` + 1, to rows with a unique key.

    IDs are derived deterministically from the keys, so they are stable across task retries.
    """
    numbered = add_row_numbers(SlicedFrame.by_hash(incoming, key), [], [key])
    return numbered.selectExpr(f"{after:d}L + posicao AS id", *incoming.columns)


def flag_constraint_violations(
    df: DataFrame, violation_conditions: Mapping[str, Column]
) -> DataFrame:
    """Add a `valido` flag and `motivos`, the comma-separated names of violated rules, or null."""
    violations = concat_ws(
        ",",
        *[when(condition, name) for name, condition in violation_conditions.items()],
    )
    return df.withColumn("_broken", violations).selectExpr(
        *df.columns, "_broken = '' AS valido", "nullif(_broken, '') AS motivos"
    )


def check_constraints(
    df: DataFrame, violation_conditions: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid rows and rejected rows, with the rejection reasons in `motivos`."""
    flagged = flag_constraint_violations(df, violation_conditions)
    return flagged.filter("valido").select(*df.columns), flagged.filter(
        "NOT valido"
    ).drop("valido")
