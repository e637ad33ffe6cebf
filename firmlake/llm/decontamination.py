"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles at fixed offsets. A text span containing
t of its m shingles must contain one of its m - t + 1 rarest, so only that prefix is joined; for
exact matches it is a single shingle. Shingles are ranked by corpus frequency to avoid using very
common phrases as join keys. Length and position filters then prune candidates where the window
cannot fit, and the rest are verified word for word.

The corpus is shingled once and pre-filtered during the scan with a Bloom filter of the benchmark.
Only the filter is broadcast, and its size is bounded regardless of the benchmark's size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_or,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    shiftright,
    size,
    transform,
)

from firmlake.llm.expressions import (
    count_covered_positions,
    index_range,
    lower_ascii,
    null_to_empty,
)
from firmlake.llm.rows import join_results, row_key
from firmlake.workspace import discard, stage

# Matches runs of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
# Bloom filter: maximum number of 64-bit blocks, and bits set per shingle within a single block.
FILTER_BLOCKS, FILTER_BITS = 1 << 20, 4


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    shingle_size: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Flag documents containing `window` consecutive words of a benchmark item (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than `window` forms a single window. A window matches when at least a `containment`
    fraction of its shingles appear at their expected offsets; at 1, `shingle_size` affects only
    performance.

    Adds `n_words`, `n_hit` (words covered by any match), `item_ids` (sorted strings) and
    `contaminated`. Null document or item text has no words. Items with a null ID count towards
    matches but are omitted from `item_ids`. Duplicate items or documents do not affect other rows.
    """
    matches_df = _find_benchmark_matches(
        docs_df, benchmark_df, window, shingle_size, containment
    )
    counted_df = docs_df.withColumn(
        "n_words", regexp_count(null_to_empty("text"), lit(WORD_PATTERN)).cast("long")
    )
    return join_results(
        counted_df,
        row_key(),
        matches_df,
        lambda result: {
            "n_hit": coalesce(result.n_hit, lit(0)),
            "item_ids": coalesce(result.item_ids, array()),
            "contaminated": result.n_hit.isNotNull(),
        },
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    shingle_size: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, leaving the columns unchanged."""
    matches_df = _find_benchmark_matches(
        docs_df, benchmark_df, window, shingle_size, containment
    )
    return join_results(docs_df, row_key(), matches_df, how="left_anti")


def _find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int,
    shingle_size: int,
    containment: float,
) -> DataFrame:
    """Return the row key, `n_hit` and `item_ids` of each contaminated document."""
    if not (window > 0 and shingle_size > 0 and 0 < containment <= 1):
        raise ValueError(
            "window and shingle must be positive, and containment in (0, 1]"
        )
    windows = stage(
        _build_benchmark_windows(benchmark_df, window, shingle_size, containment),
        sizes=collect_set("size"),
    )
    shingles_df = windows.frame.withColumn(
        "offset", explode(index_range(col("n_shingles")))
    )
    shingles_df = shingles_df.withColumn(
        "token", expr("xxhash64(slice(window, offset + 1, size))")
    )
    sizes = list(windows.metrics["sizes"]) or [shingle_size]
    candidates = stage(
        _find_candidate_shingles(
            docs_df, shingles_df, sizes, window, max(window - shingle_size, 0)
        )
    )

    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    prefixes_df = (
        shingles_df.join(candidates.frame.groupBy("token").count(), "token", "left")
        .withColumn("rank", row_number().over(rarest_first))
        .filter("rank <= n_shingles - needed + 1 AND count > 0")
    )
    in_bounds = "n_words >= size(window) AND start BETWEEN 0 AND n_words - size(window)"
    shingle_matches = (
        "slice(context, start - context_start + j, size) = slice(window, j, size)"
    )
    meets_threshold = (
        f"size(filter(sequence(1, n_shingles), j -> {shingle_matches})) >= needed"
    )
    matches = stage(
        candidates.frame.join(prefixes_df, "token")
        .withColumn("start", expr("at - offset"))
        .filter(f"CASE WHEN {in_bounds} THEN {meets_threshold} END")
        .groupBy(*row_key())
        .agg(
            expr("collect_set(struct(start, start + size(window) AS end)) AS spans"),
            expr(
                "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
            ),
        )
        .select(
            *row_key(), count_covered_positions(col("spans")).alias("n_hit"), "item_ids"
        )
    )
    discard(windows, candidates)
    return matches.frame


def _extract_words() -> Column:
    return regexp_extract_all(
        lower_ascii(null_to_empty("text")), lit(WORD_PATTERN), 0
    ).alias("words")


def _build_benchmark_windows(
    benchmark_df: DataFrame, window: int, shingle_size: int, containment: float
) -> DataFrame:
    """Return each distinct `window` with its item IDs and minimum shingle matches (`needed`)."""
    starts = index_range(greatest(size("words") - window + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start + 1, window))
    return (
        benchmark_df.select(col("item_id").cast("string"), _extract_words())
        .withColumn("window", explode(windows))
        .filter("size(window) > 0")
        .groupBy("window")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("size", least(size("window"), lit(shingle_size)))
        .withColumn("n_shingles", expr("size(window) - size + 1"))
        .withColumn("needed", ceil(F.round(col("n_shingles") * containment, 9)))
    )


def _find_candidate_shingles(
    docs_df: DataFrame,
    shingles_df: DataFrame,
    sizes: list[int],
    window: int,
    lookback: int,
) -> DataFrame:
    """Return document shingles that pass a Bloom filter of `shingles_df`.

    Each row includes the shingle's position and the context words that a window could cover.
    """
    block = pmod(shiftright("token", 6 * FILTER_BITS), lit(FILTER_BLOCKS)).alias(
        "block"
    )
    bits = [
        f"shiftleft(1L, int(shiftright(token, {6 * n}) & 63))"
        for n in range(FILTER_BITS)
    ]
    mask = expr(" | ".join(bits))
    bloom_df = shingles_df.groupBy(block).agg(bit_or(mask).alias("filled"))
    context_start = greatest(col("at") - lookback, lit(0))
    return (
        docs_df.select(
            *(value.alias(name) for name, value in row_key().items()), _extract_words()
        )
        .withColumn("size", explode(lit(sizes)))
        .withColumn("at", explode(index_range(size("words") - col("size") + 1)))
        .withColumn("token", expr("xxhash64(slice(words, at + 1, size))"))
        .withColumn("block", block)
        .join(broadcast(bloom_df), "block")
        .filter(mask.bitwiseAND(bitwise_not("filled")) == 0)
        .select(
            *row_key(),
            "token",
            "at",
            size("words").alias("n_words"),
            context_start.alias("context_start"),
            F.slice("words", context_start + 1, lookback + window).alias("context"),
        )
    )
