"""Exact substring deduplication across documents, using one FM-index per shard.

Querying every shard with every document would be quadratic, so shards are partitioned by content.
A window's anchor is its minimizer: the n-gram in it with the lowest hash. Identical windows have
the same anchor, and adjacent windows usually do, so a text splits into overlapping passages with
one anchor each. A passage is indexed and queried only in its anchor's shard, which misses no match.

Three optimizations keep shards small and limit skew:

- Passages whose anchor occurs in no other document are filtered out.
- Identical passages are deduplicated before the search and share its result.
- Hot anchors, such as a line of boilerplate surrounded by varying text, are not sent to a single
  shard. Their passages are split again with longer anchors, which spreads them across all shards.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from firmlake.llm.fm_index import FMIndex
from firmlake.llm.rows import join_results, row_key
from firmlake.llm.words import (
    WordBatch,
    byte_strings,
    hash_ngrams,
    offsets,
    slice_text_batches,
)
from firmlake.operators.joins import skew_join
from firmlake.workspace import StagedTable, discard, stage

SHARD_WORDS = 1 << 18
SPANS = "ARRAY<STRUCT<start: INT, end: INT, source: BIGINT>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, max_passages_per_anchor: int = 256
) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, so the first document containing a passage keeps it, and repeats
    within a single document are not removed.

    Returns one row per input row: `doc_id`, the remaining `text` with its whitespace preserved,
    `n_words`, `n_removed`, and `spans` of removed words (`start`, exclusive `end`, and `source`,
    the first document containing those windows). Null text stays null and has no words. Rows with
    the same id are not deduplicated against each other, and a null id sorts last.
    `max_passages_per_anchor` affects only partitioning, not the result.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    key = row_key()
    texts = docs.select(
        key["version"].alias("key"),
        key["doc"].alias("first"),
        key["doc"].alias("last"),
        "text",
    )
    anchor_sizes = sorted({max(window // 3, 1), window})
    matches = _find_repeated_spans(
        texts, window, anchor_sizes, max_passages_per_anchor
    ).frame
    spans = matches.groupBy(col("first").alias("doc"), col("key").alias("version")).agg(
        sort_array(collect_set(struct("start", "end", "source"))).alias("spans")
    )
    with_spans = join_results(
        docs.select("doc_id", "text"),
        key,
        spans,
        lambda result: {"spans": result.spans},
    )
    output_fields = StructType.fromDDL(
        f"text STRING, n_words BIGINT, n_removed BIGINT, spans {SPANS}"
    )
    return with_spans.mapInArrow(
        _remove_spans, StructType([with_spans.schema["doc_id"], *output_fields])
    )


def _find_repeated_spans(
    texts: DataFrame,
    window: int,
    anchor_sizes: Sequence[int],
    max_passages_per_anchor: int,
) -> StagedTable:
    """Find the spans of each text whose windows also occur in a document earlier than `last`.

    `first` and `last` are the lowest and highest ids of the documents containing a text. The result
    identifies each text by (`key`, `first`) and adds `start`, `end` and `source`.
    """
    fingerprint = partial(
        _fingerprint_passages, window=window, anchor_size=anchor_sizes[0]
    )
    passage_fields = StructType.fromDDL(
        "offset INT, size INT, anchor BIGINT, passage BINARY"
    )
    all_passages = stage(
        texts.mapInArrow(
            fingerprint, StructType([*texts.drop("text").schema, *passage_fields])
        )
    )
    # A full-window anchor has only one distinct passage, however many texts contain it.
    is_hot = (F.count("*") > max_passages_per_anchor) & lit(len(anchor_sizes) > 1)
    shared_anchors = stage(
        all_passages.frame.groupBy("anchor")
        .agg((F.min("first") < F.max("last")).alias("shared"), is_hot.alias("crowded"))
        .filter("shared")
        .drop("shared")
    )
    occurrences = stage(all_passages.frame.join(shared_anchors.frame, "anchor"))
    discard(all_passages, shared_anchors)

    passages = stage(
        _deduplicate_passages(texts, occurrences.frame), crowded=count_if("crowded")
    )
    temp_tables = [occurrences, passages]
    matches = (
        passages.frame.filter("NOT crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_shards, window=window),
            "passage BINARY, start INT, end INT, source BIGINT",
        )
    )
    if passages.metrics["crowded"]:
        hot_passages = passages.frame.filter("crowded")
        hot_passages = hot_passages.selectExpr(
            "passage AS key", "first", "last", "text"
        )
        temp_tables.append(
            _find_repeated_spans(
                hot_passages, window, anchor_sizes[1:], max_passages_per_anchor
            )
        )
        matches = matches.union(
            temp_tables[-1].frame.select("key", "start", "end", "source")
        )
    result = stage(
        occurrences.frame.join(matches, "passage")
        .filter("source < last")
        .selectExpr(
            "key", "first", "offset + start AS start", "offset + end AS end", "source"
        )
    )
    discard(*temp_tables)
    return result


def _deduplicate_passages(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return one row per passage, with its first and last document and the text from the first."""
    earliest = F.min(struct("first", "key", "offset", "size")).alias("earliest")
    passages_by_text = (
        occurrences.groupBy("passage", "anchor", "crowded")
        .agg(earliest, F.max("last").alias("last"))
        .select("earliest.*", "passage", "anchor", "crowded", "last")
        .groupBy("first", "key")
        .agg(
            expr(
                "collect_list(struct(passage, anchor, crowded, last, offset, size)) AS wanted"
            )
        )
    )
    source_texts = skew_join(texts.drop("last"), passages_by_text, ["first", "key"])
    schema = "passage BINARY, anchor BIGINT, crowded BOOLEAN, last BIGINT, size INT"
    return source_texts.mapInArrow(
        _extract_passages, f"{schema}, first BIGINT, text STRING"
    )


def _fingerprint_passages(
    batches: Iterable[pa.RecordBatch], window: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the position, anchor and 128-bit fingerprint of each passage, without its text."""
    ngrams_per_window = window - anchor_size + 1
    for batch in slice_text_batches(batches):
        words = WordBatch(batch["text"])
        anchors = hash_ngrams(words.hashes, anchor_size)
        width = 1
        while step := min(width, ngrams_per_window - width):
            anchors = np.minimum(anchors[:-step], anchors[step:])
            width = width + step
        row = np.repeat(np.arange(len(batch)), words.counts)
        starts = np.flatnonzero(row[: len(anchors)] == row[window - 1 :])
        if not len(starts):
            continue
        anchors, row, window_idx = anchors[starts], row[starts], np.arange(len(starts))
        is_run_start = np.append(
            True, (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
        )
        # Periodic text can keep the same anchor indefinitely, so cap the passage length.
        first_windows = np.flatnonzero(
            (window_idx - np.maximum.accumulate(window_idx * is_run_start))
            % ngrams_per_window
            == 0
        )
        begin, row = starts[first_windows], row[first_windows]
        end = begin + np.diff(first_windows, append=len(starts)) + window - 1
        hashes = memoryview(words.hashes)
        fingerprints = [
            xxhash.xxh3_128_digest(hashes[a:b])
            for a, b in zip(begin.tolist(), end.tolist())
        ]
        yield pa.record_batch(
            {
                **{name: batch[name].take(row) for name in ("key", "first", "last")},
                "offset": pa.array(begin - words.bounds[row], pa.int32()),
                "size": pa.array(end - begin, pa.int32()),
                "anchor": anchors[first_windows].view(np.int64),
                "passage": pa.array(fingerprints, pa.binary()),
            }
        )


def _extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract the `wanted` passages, skipping duplicate rows in the same or consecutive batches."""
    row_by_key = {}
    for batch in slice_text_batches(batches):
        keys = zip(batch["first"].to_pylist(), batch["key"].to_pylist())
        prev_keys, row_by_key = row_by_key, {key: row for row, key in enumerate(keys)}
        new_rows = [row for key, row in row_by_key.items() if key not in prev_keys]
        batch = batch.take(pa.array(new_rows, pa.int64()))
        words, row = (
            WordBatch(batch["text"]),
            batch["wanted"].value_parent_indices().to_numpy(),
        )
        passages = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        begin = words.bounds[row] + passages["offset"].to_numpy()
        starts, ends = (
            words.starts[begin],
            words.ends[begin + passages["size"].to_numpy() - 1],
        )
        data = words.data.tobytes()
        texts = pa.array(
            [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
        )
        passages = passages.drop_columns("offset").append_column(
            "first", batch["first"].take(row)
        )
        yield passages.append_column("text", texts.view(pa.string()))


def _split_into_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split anchor-sorted passages at anchor boundaries into shards of about `SHARD_WORDS`."""
    buffer, n_words = [], 0
    for batch in slice_text_batches(batches, max_bytes=SHARD_WORDS):
        if n_words >= SHARD_WORDS:
            split_idx = np.searchsorted(
                batch["anchor"], buffer[-1]["anchor"][-1].as_py(), side="right"
            )
            if split_idx < len(batch):
                yield pa.concat_batches([*buffer, batch.slice(0, split_idx)])
                buffer = []
                n_words = 0
                batch = batch.slice(split_idx)
        buffer.append(batch)
        n_words += batch["size"].sum().as_py()
    if buffer:
        yield pa.concat_batches(buffer)


def _search_shards(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Index each shard, query it with its own passages, and yield spans of full-window matches."""
    for shard in _split_into_shards(batches):
        words = WordBatch(shard["text"])
        index = FMIndex(words.codes, words.bounds, shard["first"].to_numpy(), window)
        lengths, sources = index.matching_statistics(
            words.codes, words.bounds, shard["last"].to_numpy()
        )
        matches = np.flatnonzero(lengths >= window)
        row = np.searchsorted(words.bounds, matches, side="right") - 1
        sources = sources[matches]
        breaks = (
            (np.diff(matches) > 1) | (np.diff(row) > 0) | (sources[1:] != sources[:-1])
        )
        is_first, is_last = _run_boundary_masks(breaks, len(matches))
        word_offsets = matches - words.bounds[row]
        yield pa.record_batch(
            {
                "passage": shard["passage"].take(row[is_first]),
                "start": pa.array(word_offsets[is_first], pa.int32()),
                "end": pa.array(word_offsets[is_last] + window, pa.int32()),
                "source": sources[is_first],
            }
        )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words covered by `spans`, along with their trailing whitespace."""
    for batch in slice_text_batches(batches):
        words = WordBatch(batch["text"])
        row = batch["spans"].value_parent_indices().to_numpy()
        start, end, source = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        begin = words.bounds[row] + start
        max_ends = np.maximum.accumulate(words.bounds[row] + end)

        is_disjoint = (begin[1:] > max_ends[:-1]) | (row[1:] != row[:-1])
        is_first, is_last = _run_boundary_masks(is_disjoint, len(row))
        n_removed = np.bincount(
            row[is_first], max_ends[is_last] - begin[is_first], len(batch)
        )
        next_word = np.append(words.starts, len(words.data))[max_ends[is_last]]
        byte_ranges = words.starts[begin[is_first]], np.minimum(
            next_word, words.byte_bounds[row[is_first] + 1]
        )

        is_first, is_last = _run_boundary_masks(
            is_disjoint | (source[1:] != source[:-1]), len(row)
        )
        fields = (
            start[is_first],
            (max_ends - words.bounds[row])[is_last].astype(np.int32),
            source[is_first],
        )
        spans = pa.ListArray.from_arrays(
            pa.array(
                np.searchsorted(row[is_first], np.arange(len(batch) + 1)), pa.int32()
            ),
            pa.StructArray.from_arrays(fields, ["start", "end", "source"]),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": _remove_byte_ranges(batch["text"], words, *byte_ranges),
                "n_words": words.counts,
                "n_removed": n_removed.astype(np.int64),
                "spans": spans,
            }
        )


def _run_boundary_masks(
    breaks: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of each run's first and last item, given the `breaks` between `count` items."""
    return np.append(True, breaks)[:count], np.append(breaks, True)[:count]


def _remove_byte_ranges(
    texts: pa.Array, words: WordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove byte ranges from `texts`. Ranges must be sorted and must not cross text boundaries."""
    edges = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(words.data)]]
    )
    retained_bytes = words.data[
        np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    ]
    offset_shifts = offsets(ends - starts)[np.searchsorted(starts, words.byte_bounds)]
    result = (
        byte_strings(retained_bytes, words.byte_bounds - offset_shifts)
        .cast(pa.binary())
        .view(pa.string())
    )
    return pc.if_else(texts.is_valid(), result, None)
