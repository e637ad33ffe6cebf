"""Helpers for row keys, sampling, and joining results back without changing other columns."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

MAX_DOC_ID = (1 << 63) - 1


def doc_id_nulls_last() -> Column:
    """Return `doc_id` with nulls replaced by `MAX_DOC_ID` so that they sort last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def row_key() -> dict[str, Column]:
    """Return a composite key of id and text hash, which distinguishes documents sharing an id."""
    return {"doc": doc_id_nulls_last(), "version": xxhash64("text")}


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_results(
    df: DataFrame,
    join_keys: Mapping[str, Column],
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]] = lambda result: {},
    how: str = "left",
) -> DataFrame:
    """Join `df` to `results_df`. `join_keys` maps result column names to expressions over `df`.

    `build_columns` receives the matching result row as a struct (null if unmatched) and returns the
    columns to add. Temporary column names never collide with the columns of `df`.
    """
    key_aliases = {key: unique_column_name(df, key) for key in join_keys}
    result_col = unique_column_name(df, "found")
    left_df = df.withColumns(
        {key_aliases[key]: expr for key, expr in join_keys.items()}
    )
    right_df = results_df.select(
        *(col(key).alias(key_aliases[key]) for key in join_keys),
        struct("*").alias(result_col),
    )
    joined_df = left_df.join(right_df, list(key_aliases.values()), how).drop(
        *key_aliases.values()
    )
    return joined_df.withColumns(dict(build_columns(col(result_col)))).drop(result_col)


def replace_text(docs_df: DataFrame, text: Column) -> DataFrame:
    """Replace `text` and, if the `n_chars` column exists, update it for rows whose text changed."""
    temp_col = unique_column_name(docs_df, "new_text")
    updates = {"text": col(temp_col)}
    if "n_chars" in docs_df.columns:
        length = F.length(temp_col).cast(docs_df.schema["n_chars"].dataType)
        updates["n_chars"] = when(col(temp_col) != col("text"), length).otherwise(
            col("n_chars")
        )
    return docs_df.withColumn(temp_col, text).withColumns(updates).drop(temp_col)


def hash_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows with the lowest `key` hashes.

    The sample is independent of partitioning. Rows are prefiltered to a hash range containing about
    twice `max_rows`, so the shuffle size does not grow with the number of tasks.
    """
    fraction = (2 * max_rows + 20) / max(df.count(), 1)
    normalized_hash = shiftrightunsigned(xxhash64(key), 11) / (1 << 53)
    return (
        df.filter(normalized_hash < fraction)
        .distinct()
        .orderBy(normalized_hash)
        .limit(max_rows)
    )
