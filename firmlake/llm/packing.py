"""Pack documents into training sequences of several allowed lengths using best-fit bin packing.

A document is split only if it exceeds the maximum sequence length (Ding et al., 2024). The chunks
are hash-partitioned into pools of bounded size, each a representative sample of chunk lengths, and
each pool is packed independently. Packing shuffles only IDs and lengths; tokens are joined in once
the placements are known.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    flatten,
    least,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from firmlake.llm.tokens import encode_documents
from firmlake.operators.joins import skew_join
from firmlake.workspace import stage

# Sequence cost in tokens: a fixed overhead, plus the length, plus a quadratic attention term.
SEQUENCE_COSTS = {
    size: 64 + size + size**2 / 65_536 for size in (512, 1024, 2048, 4096, 8192)
}
POOL_PIECES = 10_000


def pack_documents(
    doc_lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign all tokens of each (`doc_id`, `n_tokens`) row to sequences of the lengths in `costs`.

    Returns one row per chunk: `doc_id`, `doc_offset` and `n_tokens` identify the source tokens, and
    `sequence_id`, `sequence_length` and `sequence_offset` give their placement. Rows with a null or
    non-positive length produce no chunks. Duplicate rows are each packed, and ties are broken by ID.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    max_len = max(costs)
    chunks = stage(
        doc_lengths.selectExpr(
            "doc_id",
            "CAST(n_tokens AS BIGINT) AS total",
            f"explode(if(n_tokens > 0, sequence(0L, n_tokens - 1, {max_len}), NULL)) AS doc_offset",
        ).selectExpr(
            "doc_id", "doc_offset", f"least(total - doc_offset, {max_len}) AS n_tokens"
        )
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("doc_offset", "ascending"),
        ]
        pool = pool.sort_by(sort_keys)
        sequence_ids, offsets, sequence_lengths = pack_best_fit(
            pool["n_tokens"].to_pylist(), costs
        )
        return pa.table(
            {
                **{name: pool[name] for name in ("doc_id", "doc_offset", "n_tokens")},
                "sequence_id": (pool["pool"][0].as_py() << 32) + np.array(sequence_ids),
                "sequence_length": np.array(sequence_lengths)[sequence_ids],
                "sequence_offset": offsets,
            }
        )

    # Salt identical chunks with a copy index so that they also spread across pools.
    last_copy_in_batch = least(col("lot") + pool_pieces, "count") - 1
    salted_chunks = (
        chunks.frame.groupBy(*chunks.frame.columns)
        .count()
        .withColumn("lot", expr(f"explode(sequence(0, count - 1, {pool_pieces}))"))
        .withColumn("copy", explode(sequence("lot", last_copy_in_batch)))
    )
    num_pools = max(-(-chunks.rows // pool_pieces), 1)
    placement_schema = StructType.fromDDL(
        "sequence_id LONG, sequence_length LONG, sequence_offset LONG"
    )
    return (
        salted_chunks.withColumn(
            "pool", expr(f"pmod(xxhash64(doc_id, doc_offset, copy), {num_pools})")
        )
        .groupBy("pool")
        .applyInArrow(
            pack_pool,
            StructType([*chunks.frame.schema.toNullable(), *placement_schema]),
        )
    )


def training_sequences(
    docs: DataFrame,
    ranks_file: str | None = None,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per sequence with its unpadded `tokens`.

    `pieces` lists each chunk's `doc_id`, `doc_offset` and `n_tokens` in sequence order, for
    building the attention mask.
    """
    doc_key = struct("doc_id", xxhash64("text").alias("version")).alias("doc_id")
    encoded = stage(encode_documents(docs.select(doc_key, "text"), ranks_file)).frame
    placements = pack_documents(encoded.withColumn("n_tokens", F.size("tokens")), costs)
    chunk = struct(
        "sequence_offset",
        expr("struct(doc_id.doc_id, doc_offset, n_tokens) AS source"),
        expr("slice(tokens, doc_offset + 1, n_tokens) AS tokens"),
    )
    return (
        skew_join(placements, encoded.dropDuplicates(["doc_id"]), "doc_id")
        .select("sequence_id", "sequence_length", chunk.alias("piece"))
        .groupBy("sequence_id", "sequence_length")
        .agg(sort_array(collect_list("piece")).alias("pieces"))
        .withColumns(
            {"tokens": flatten("pieces.tokens"), "pieces": col("pieces.source")}
        )
    )


def pack_best_fit(
    chunk_lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Return the sequence ID and offset of each chunk, and the length of each sequence.

    `chunk_lengths` must be in descending order. Each chunk goes into the sequence where it leaves
    the least free capacity. If none fits, a new sequence is opened at the length with the lowest
    cost per token that the remaining chunks could fill. Finally, each sequence is shrunk to the
    cheapest length that holds its contents.
    """
    sequence_ids, offsets, used_tokens, open_bins, remaining_tokens = (
        [],
        [],
        [],
        [],
        sum(chunk_lengths),
    )
    for chunk_len in chunk_lengths:
        if (best_fit_index := bisect_left(open_bins, (chunk_len,))) < len(open_bins):
            free_capacity, sequence_id = open_bins.pop(best_fit_index)
        else:
            candidates = [
                (costs[size] / min(size, remaining_tokens), size)
                for size in costs
                if size >= chunk_len
            ]
            free_capacity = min(candidates)[1]
            sequence_id = len(used_tokens)
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += chunk_len
        remaining_tokens -= chunk_len
        if free_capacity > chunk_len:
            insort(open_bins, (free_capacity - chunk_len, sequence_id))
    sequence_lengths = [
        min((costs[size], size) for size in costs if size >= used)[1]
        for used in used_tokens
    ]
    return sequence_ids, offsets, sequence_lengths
