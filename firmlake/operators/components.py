"""Connected components by iterative graph contraction.

Each iteration partitions the edges into batches of bounded size and contracts each component of a
batch into its root, the node with the lowest hash. If batches assign different roots to the same
node, those roots are connected by edges in the next iteration, until no edges remain. Hashes are
reseeded each time, so the iteration count is logarithmic in graph size regardless of diameter.

Edges are never grouped by node, which avoids skew: even a node with a third of all edges produces
only one row per batch.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, lit, size, xxhash64

from firmlake.workspace import StagedTable, discard, stage

EDGES_PER_BATCH = 1 << 19


def connected_components(pairs: DataFrame) -> StagedTable:
    """Map each non-isolated `node` to its `component`, identified by a representative node.

    `pairs` must have two columns of the same type. Pairs containing a null are ignored.
    """
    staged_edges = stage(pairs.toDF("a", "b").filter("a != b"))
    edges = staged_edges.frame
    num_edges = staged_edges.rows
    iterations = []
    while num_edges or not iterations:
        num_batches = num_edges // EDGES_PER_BATCH + 1
        roots_by_node = _merge_batches(
            edges.distinct(), num_batches, seed=len(iterations)
        ).groupBy("node")
        merged = roots_by_node.agg(
            F.min("root").alias("component"), collect_set("root").alias("roots")
        )
        iterations.append(staged := stage(merged, ties=F.sum(size("roots") - 1)))
        edges = staged.frame.selectExpr("component AS a", "explode(roots) AS b").filter(
            "a != b"
        )
        num_edges = staged.metrics["ties"]
    staged_edges.discard()

    *prior_mappings, last_mapping = [
        replace(staged, source=staged.source.drop("roots")) for staged in iterations
    ]
    if not prior_mappings:
        return last_mapping
    components = last_mapping.frame
    for mapping in reversed(prior_mappings):
        joined = mapping.frame.join(
            components.toDF("component", "later"), "component", "left"
        )
        components = joined.select(
            "node", coalesce("later", "component").alias("component")
        )
    result = stage(components)
    discard(*iterations)
    return result


def _merge_batches(edges: DataFrame, num_batches: int, seed: int) -> DataFrame:
    """Split the edges into batches and return each `node` with its `root` within each batch."""

    def contract_partition(
        record_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (record_batches := list(record_batches)):
            return
        table = pa.Table.from_batches(record_batches)
        endpoints = pa.concat_arrays(
            table["a"].chunks + table["b"].chunks
        ).dictionary_encode()
        node_indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[node_indices] = np.concatenate([table["hash_a"], table["hash_b"]])
        hash_order = np.argsort(hashes)
        active_edges = np.argsort(hash_order)[node_indices].reshape(2, -1)
        parent = np.arange(len(hashes))
        while active_edges.size:
            np.minimum.at(parent, active_edges.max(axis=0), active_edges.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            active_edges = parent[active_edges]
            active_edges = active_edges[:, active_edges[0] != active_edges[1]]
        nodes = endpoints.dictionary.take(hash_order)
        yield pa.record_batch({"node": nodes, "root": nodes.take(parent)})

    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.withColumns(
        {f"hash_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    return hashed_edges.repartition(num_batches).mapInArrow(
        contract_partition, f"node {node_type}, root {node_type}"
    )
