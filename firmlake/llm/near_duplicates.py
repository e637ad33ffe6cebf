"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Exact duplicates are first collapsed into a single text. Texts that share a band form a bucket, and
each is verified only against the bucket's most central text (its hub). As a result, n near
duplicates take about n comparisons, distributed across executors, and most buckets resolve to a
single cluster (the `class` column).

Boilerplate and heavily edited copies leave buckets with several clusters, where any pair of texts
could still match. These are resolved exactly by prefix filtering, without enumerating all pairs:
nearly all the weight of two similar texts lies in their rarest shared shingle and more frequent
ones. The texts are re-bucketed by such shingles, and similarity bounds prune most candidates. Small
batches of pivots are then compared with members of other clusters until no match can remain.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from firmlake.llm.expressions import null_to_empty
from firmlake.llm.probminhash import (
    compute_band_keys,
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from firmlake.llm.rows import (
    MAX_DOC_ID,
    join_results,
    doc_id_nulls_last,
    unique_column_name,
)
from firmlake.llm.words import slice_text_batches
from firmlake.operators.components import connected_components
from firmlake.operators.joins import skew_join
from firmlake.workspace import StagedTable, discard, stage

# Pivots per bucket in the first and later passes. The latter is the largest rank limit that Spark
# still applies before the shuffle.
FIRST_PIVOTS, LATER_PIVOTS = 32, 1000
# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts at the threshold share no band with probability (1 - threshold ** rows) ** bands.
    This false negative rate is 3 in a million by default, and far lower above the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 5

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the `text` column with its LSH `buckets`."""
        num_registers = self.bands * self.rows
        for batch in slice_text_batches(
            batches, max_bytes=1 << 20, row_bytes=8 * num_registers
        ):
            bags = build_shingle_bags(batch["text"], self.shingle_words)
            band_keys = compute_band_keys(
                compute_signatures(bags, num_registers), self.bands
            )
            buckets = pa.FixedSizeListArray.from_arrays(band_keys.ravel(), self.bands)
            passthrough = batch.drop_columns("text")
            yield passthrough.append_column(
                "buckets", buckets.cast(pa.list_(pa.int64()))
            )

    def shingles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Explode `text` into one row per distinct `shingle`.

        Each row has the shingle's `weight` and the text's `total` weight.
        """
        for batch in slice_text_batches(batches):
            bags = build_shingle_bags(batch["text"], self.shingle_words)
            hashes, weights = map(np.concatenate, zip(*bags))
            row_indices = np.repeat(
                np.arange(len(bags)), [len(counts) for _, counts in bags]
            )
            yield (
                batch.drop_columns("text")
                .take(row_indices)
                .append_column("shingle", pa.array(hashes.view(np.int64)))
                .append_column("weight", pa.array(weights))
                .append_column(
                    "total", pa.array(np.bincount(row_indices, weights)[row_indices])
                )
            )

    @property
    def leading_share(self) -> float:
        """The minimum fraction of its weight that at least one text in a similar pair shares."""
        return 2 * self.threshold / (1 + self.threshold) - 4 * TOLERANCE

    def within_reach(self, overlap_a: Column, overlap_b: Column) -> Column:
        """Check whether two texts can match, given upper bounds on their shared weight fractions."""
        product = overlap_a * overlap_b
        return product > (self.threshold - 2 * TOLERANCE) * (
            overlap_a + overlap_b - product
        )

    def verify(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the candidate pairs (`a`, `b`) whose exact similarity meets the threshold."""
        for batch in slice_text_batches(
            slice_text_batches(batches, "text_a"), "text_b"
        ):
            texts = pa.concat_arrays(
                [batch["text_a"], batch["text_b"]]
            ).dictionary_encode()
            bags = build_shingle_bags(texts.dictionary, self.shingle_words)
            pairs = texts.indices.to_numpy().reshape(2, -1).T.tolist()
            scores = np.array([probability_jaccard(bags[a], bags[b]) for a, b in pairs])
            yield batch.select(["a", "b"]).filter(scores >= self.threshold - TOLERANCE)


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the lowest ID in its group) and `class_size` for each input row.

    A group contains documents linked, directly or transitively, by a probability Jaccard similarity
    at or above the threshold, computed on count-weighted word shingles. A text shorter than the
    shingle size is a single shingle, so all texts without words, including nulls, form one group.
    Duplicate rows are counted separately, and a group with only null IDs has a null `class_id`.
    """
    texts = _cluster_texts(docs, config).frame
    labelled = skew_join(
        texts.select("digest", "class"), _summarize_clusters(texts), "class"
    )
    return join_results(
        docs.select("doc_id", "text"),
        {"digest": _text_digest()},
        labelled.select("digest", "first.doc", "size"),
        lambda result: {
            "class_id": nullif(result.doc, lit(MAX_DOC_ID)),
            "class_size": result.size,
        },
    ).drop("text")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group, preserving all columns.

    See `find_near_duplicate_groups` for the grouping. Ties on ID and text are broken arbitrarily.
    """
    representatives = _summarize_clusters(_cluster_texts(docs, config).frame).select(
        "first.*"
    )
    aliases = {key: unique_column_name(docs, key) for key in ("doc", "digest")}
    keyed_docs = docs.withColumns(
        {aliases["doc"]: doc_id_nulls_last(), aliases["digest"]: _text_digest()}
    )
    join_keys = list(aliases.values())
    matched_docs = keyed_docs.join(
        representatives.withColumnsRenamed(aliases), join_keys, "left_semi"
    )
    return matched_docs.dropDuplicates(join_keys).drop(*join_keys)


def _text_digest() -> Column:
    return substring(unhex(sha2(null_to_empty("text"), 256)), 1, 16)


def _summarize_clusters(texts: DataFrame) -> DataFrame:
    return texts.groupBy("class").agg(
        F.min(struct("doc", "digest")).alias("first"), F.sum("copies").alias("size")
    )


def _cluster_texts(docs: DataFrame, config: SimilarityConfig) -> StagedTable:
    """Return each distinct text's `digest`, lowest ID (`doc`), `copies` and cluster (`class`)."""
    keyed_docs = docs.select(
        doc_id_nulls_last().alias("doc"),
        _text_digest().alias("digest"),
        null_to_empty("text").alias("text"),
    )
    sketches = stage(
        keyed_docs.mapInArrow(
            config.sketch, "doc BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
        )
        .groupBy("digest")
        .agg(
            *map(
                expr,
                ["min(doc) AS doc", "count(*) AS copies", "first(buckets) AS buckets"],
            )
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = _explode_buckets(sketches.frame, "node")
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    # Use bucket collisions as centrality: an original collides with more of its edited copies than
    # any one copy does.
    candidates = (
        skew_join(members, shared_buckets, "bucket")
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
        .join(sketches.frame.select("node", "doc", "digest"), "node")
    )
    texts = stage(
        skew_join(keyed_docs, candidates, ["doc", "digest"])
        .selectExpr("node", "node AS class", "buckets", "centrality", "text")
        .dropDuplicates(["node"])
    )

    cluster_mappings = [_merge_with_hubs(texts.frame, config)]
    unresolved = _find_unresolved_texts(texts.frame, cluster_mappings[0].frame)
    texts.discard()
    if unresolved.rows:
        cluster_mappings += _resolve_buckets(unresolved.frame, config)

    clustered = sketches.frame.select(
        "digest", "doc", "copies", col("node").alias("class")
    )
    for mapping in cluster_mappings:
        clustered = _merge_clusters(clustered, mapping.frame)
    result = stage(clustered)
    discard(sketches, unresolved, *cluster_mappings)
    return result


def _explode_buckets(texts: DataFrame, *columns: str) -> DataFrame:
    return texts.select(explode("buckets").alias("bucket"), *columns)


def _merge_with_hubs(texts: DataFrame, config: SimilarityConfig) -> StagedTable:
    members = _explode_buckets(texts, "node", "class", "centrality")
    hub = F.max(struct("centrality", "node", "class")).alias("hub")
    hubs = members.groupBy("bucket").agg(hub).select("bucket", "hub.*")
    return _merge_similar(hubs, members, lit(True), texts, config)


def _find_unresolved_texts(texts: DataFrame, cluster_mapping: DataFrame) -> StagedTable:
    """Return `node`, `class` and `text` for texts that share a bucket with another cluster."""
    clustered = _merge_clusters(
        texts.select("node", "class", "buckets"), cluster_mapping
    )
    members = _explode_buckets(clustered, "node", "class")
    bucket_flags = members.groupBy("bucket").agg(
        expr("min(class) < max(class) AS mixed")
    )
    nodes = skew_join(
        members, bucket_flags.filter("mixed"), "bucket", "left_semi"
    ).drop("bucket")
    return stage(
        texts.select("node", "text").hint("merge").join(nodes.distinct(), "node")
    )


def _resolve_buckets(
    texts: DataFrame, config: SimilarityConfig
) -> Iterator[StagedTable]:
    """Yield a cluster mapping per pass over the rare-shingle buckets until no match can remain."""
    members = _bucket_by_rare_shingles(texts, config)
    num_pivots = FIRST_PIVOTS
    # Each distinct shingle in excess of the other text's count is unshared and weighs at least 1.
    overlap_bounds = [
        expr(f"({a}.weight - greatest({a}.kinds - {b}.kinds, 0)) / {a}.total")
        for a, b in (("pivot", "member"), ("member", "pivot"))
    ]
    # Pivots are drawn from both inside and outside the largest cluster, so a bucket is resolved as
    # soon as either side is exhausted.
    pivot_window = Window.partitionBy("bucket", "outsider").orderBy(
        asc_nulls_last("needs"), "node"
    )
    stale_tables, members = [members], members.frame
    while (remaining := stage(_filter_candidate_members(members))).rows:
        discard(*stale_tables)
        eligible = remaining.frame.filter("outsider OR needs IS NOT NULL")
        ranked = eligible.withColumn("place", row_number().over(pivot_window))
        pivots = ranked.filter(col("place") <= num_pivots)
        can_match = config.within_reach(*overlap_bounds)
        yield (
            mapping := _merge_similar(pivots, remaining.frame, can_match, texts, config)
        )
        non_pivots = remaining.frame.join(pivots, ["bucket", "node"], "left_anti").drop(
            "outsider"
        )
        stale_tables = [remaining]
        members = _merge_clusters(non_pivots, mapping.frame)
        num_pivots = LATER_PIVOTS
    discard(*stale_tables, remaining)


def _bucket_by_rare_shingles(texts: DataFrame, config: SimilarityConfig) -> StagedTable:
    """Assign each text a `bucket` for every shingle that could be the rarest shared with a match.

    `weight` and `kinds` are the total weight and distinct count of that shingle and all more
    frequent ones. A text can be the leading side of a pair if that weight is at least
    `leading_share` of its total; `needs` is then the minimum overlap in distinct shingles. Another
    text can pair with it only if `offers >= needs`, where `offers` is that text's own distinct
    count, discounted to compensate for its smaller weight fraction.
    """
    schema = "node BIGINT, class BIGINT, shingle BIGINT, weight BIGINT, total DOUBLE"
    shingles = texts.select("node", "class", "text").mapInArrow(config.shingles, schema)
    doc_frequencies = shingles.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    running_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    excess_weight = col("weight") - config.leading_share * col("total")
    slack = 1 + 1 / config.threshold + 8 * TOLERANCE - expr("total / weight")
    return stage(
        skew_join(shingles, doc_frequencies, "shingle")
        .withColumns(
            {
                "kinds": count("*").over(running_window),
                "weight": F.sum("weight").over(running_window),
            }
        )
        .filter(config.within_reach(expr("weight / total"), lit(1)))
        .withColumn("needs", when(excess_weight >= 0, col("kinds") - excess_weight))
        .withColumn("offers", config.leading_share * slack * col("kinds"))
        .withColumnRenamed("shingle", "bucket")
        .drop("count")
    )


def _filter_candidate_members(members: DataFrame) -> DataFrame:
    """Keep members that pass the overlap bounds in buckets where a cross-cluster match is possible.

    Adds an `outsider` flag for members outside the bucket's largest cluster.
    """
    candidate_buckets = (
        members.groupBy("bucket", "class")
        .agg(
            *map(
                expr,
                ["count(*) AS members", "min(needs) AS needs", "max(offers) AS offers"],
            )
        )
        .groupBy("bucket")
        .agg(
            expr("max(struct(members, class)).class AS majority"),
            expr("min(needs) AS easiest"),
            expr("count(needs) AS leading_classes"),
            expr("max(offers) FILTER (WHERE needs IS NULL) AS best_offer"),
        )
        .filter("leading_classes > 1 OR best_offer >= easiest")
    )
    return (
        skew_join(members, candidate_buckets, "bucket")
        .filter("needs IS NOT NULL OR offers >= easiest")
        .select(*members.columns, expr("class != majority AS outsider"))
    )


def _merge_similar(
    pivots: DataFrame,
    members: DataFrame,
    pair_filter: Column,
    texts: DataFrame,
    config: SimilarityConfig,
) -> StagedTable:
    """Return a mapping that merges clusters wherever a pivot matches a member of its bucket."""
    endpoints = "struct(pivot.node, pivot.class), struct(member.node, member.class)"
    pivots = pivots.selectExpr("bucket", "struct(*) AS pivot")
    pairs = (
        skew_join(members.selectExpr("bucket", "struct(*) AS member"), pivots, "bucket")
        .filter(expr("pivot.class != member.class") & pair_filter)
        .selectExpr(f"least({endpoints}) AS a", f"greatest({endpoints}) AS b")
        .selectExpr(
            "a.node AS node_a", "b.node AS node_b", "a.class AS a", "b.class AS b"
        )
        .distinct()
    )
    for side in "ab":
        side_texts = texts.selectExpr(f"node AS node_{side}", f"text AS text_{side}")
        pairs = skew_join(pairs, side_texts, f"node_{side}")
    return connected_components(pairs.mapInArrow(config.verify, "a BIGINT, b BIGINT"))


def _merge_clusters(df: DataFrame, cluster_mapping: DataFrame) -> DataFrame:
    joined = df.join(cluster_mapping.toDF("class", "merged"), "class", "left")
    return joined.withColumn("class", coalesce("merged", "class")).drop("merged")
