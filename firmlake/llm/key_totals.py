"""Aggregate counts by hashed key across senders and return each sender the totals for its keys.

Keys are shuffled as sorted, packed arrays rather than rows, at about five bytes per key. Shards are
key ranges, so a sender splits its array into one request per shard and reads the responses in
shard order.

With an all-to-all exchange, the message count would grow quadratically with the corpus and each
message would shrink to a single key. Tree aggregation limits the fan-out to `fan` shards instead.
Senders are divided into groups (the `team` column). An intermediate aggregator sums one group's
counts for a coarse shard, then acts as a sender to its `fan` sub-shards. Totals propagate back
along the same path. This keeps message and task sizes stable and limits a hot key to one entry per
group member in a task. Only the number of hops grows, and it does so logarithmically.
"""

from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr, pmod, xxhash64

from firmlake.llm.words import offsets
from firmlake.sizing import get_shuffle_partitions
from firmlake.workspace import StagedTable, discard, stage

REQUEST_SCHEMA = "shard BIGINT, sender BIGINT, keys BINARY, counts BINARY"
RESPONSE_SCHEMA = "shard BIGINT, sender BIGINT, totals BINARY, kinds BIGINT"
# Maximum tasks per shuffle partition. Above this, each task processes several groups sequentially.
TASKS_PER_PARTITION = 16


@dataclass(frozen=True)
class Route:
    """One aggregation hop, in which `teams` sender groups each write to `shards` shards.

    The final hop has a single sender group.
    """

    fan: int
    shards: int
    teams: int

    @classmethod
    def to(cls, min_shards: int, max_fan: int) -> "Route":
        """Return the first hop of the shortest route that reaches at least `min_shards` shards."""
        if max_fan < 2:
            raise ValueError("a sender must be allowed to write to at least two shards")
        num_hops = next(n for n in count(1) if max_fan**n >= min_shards)
        fan_out = next(n for n in count(1) if n**num_hops >= min_shards)
        return cls(fan_out, fan_out, fan_out ** (num_hops - 1))

    @property
    def onward(self) -> "Route":
        return replace(
            self, shards=self.shards * self.fan, teams=self.teams // self.fan
        )

    def requests(
        self, sender_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build a sender's per-shard requests. `keys` must be non-empty, distinct and ascending."""
        shard_ids = (((keys >> 32) * np.uint64(self.shards)) >> 32).astype(np.int64)
        starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[starts] = keys[starts]
        return pa.record_batch(
            {
                "shard": shard_ids[starts],
                "sender": np.full(len(starts), sender_id, np.int64),
                "keys": pa.array(map(pack, np.split(deltas, starts)[1:]), pa.binary()),
                "counts": pa.array(
                    map(pack, np.split(counts, starts)[1:]), pa.binary()
                ),
            }
        )


def compute_key_totals(requests: DataFrame, route: Route) -> StagedTable:
    """Return the packed global `totals` for the keys of each request built by `route.requests`.

    The `kinds` metric is the number of distinct keys with a positive total.
    """
    return _aggregate_requests(
        requests.withColumn("team", pmod(xxhash64("sender"), route.teams)), route
    )


def repartition_and_group(df: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Repartition and group `df` by `keys`.

    The partition count is based on `num_groups`, since the packed data size understates the work.
    """
    num_partitions = min(
        num_groups, TASKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    return df.repartition(max(num_partitions, 1), *keys).groupBy(*keys)


def pack(values: np.ndarray) -> bytes:
    """Encode unsigned integers as compressed byte planes, prefixed by a one-byte plane count."""
    width = max((int(values.max()).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(np.ascontiguousarray(planes), 1)


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()


def _aggregate_requests(requests: DataFrame, route: Route) -> StagedTable:
    def group_by_aggregator(df: DataFrame) -> GroupedData:
        return repartition_and_group(df, route.shards * route.teams, "shard", "team")

    def forward_partial_sums(messages: pa.Table) -> pa.Table:
        shard_requests = _ShardRequests(messages)
        group_id = messages["team"][0].as_py()
        return pa.table(
            route.onward.requests(group_id, shard_requests.keys, shard_requests.sums())
        )

    key_count = expr("zeroifnull(sum(kinds))")
    if route.teams == 1:
        return stage(
            group_by_aggregator(requests).applyInArrow(
                _sum_request_counts, RESPONSE_SCHEMA
            ),
            kinds=key_count,
        )
    pending, next_hop = stage(requests), route.onward
    partial_sums = group_by_aggregator(pending.frame).applyInArrow(
        forward_partial_sums, REQUEST_SCHEMA
    )
    totals = _aggregate_requests(
        partial_sums.withColumn("team", col("sender") % next_hop.teams), next_hop
    )
    returned = totals.frame.selectExpr(
        f"shard div {route.fan} AS shard",
        "sender AS team",
        "shard AS part",
        "totals",
        "kinds",
    )
    cogrouped = group_by_aggregator(pending.frame.drop("counts")).cogroup(
        group_by_aggregator(returned)
    )
    responses = stage(
        cogrouped.applyInArrow(_propagate_totals, RESPONSE_SCHEMA), kinds=key_count
    )
    discard(pending, totals)
    return responses


class _ShardRequests:
    """The requests from one sender group to one shard, with their distinct `keys`."""

    def __init__(self, requests: pa.Table):
        request_keys = [np.cumsum(unpack(deltas)) for deltas in requests["keys"]]
        self._requests = requests
        self._bounds = offsets([len(keys) for keys in request_keys])
        self.keys, self._kind = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )

    def sums(self) -> np.ndarray:
        counts = np.concatenate([unpack(packed) for packed in self._requests["counts"]])
        return np.bincount(self._kind, counts).astype(np.int64)

    def answers(self, totals: np.ndarray, key_count: int) -> pa.Table:
        """Build one response per request with the `totals` for its keys.

        Only the first response reports `key_count` in its `kinds` column.
        """
        request_totals = np.split(totals[self._kind], self._bounds[1:-1])
        return (
            self._requests.select(["shard", "sender"])
            .append_column("totals", pa.array(map(pack, request_totals), pa.binary()))
            .append_column(
                "kinds",
                pa.array([key_count] + [0] * (len(request_totals) - 1), pa.int64()),
            )
        )


def _sum_request_counts(requests: pa.Table) -> pa.Table:
    shard_requests = _ShardRequests(requests)
    totals = shard_requests.sums()
    return shard_requests.answers(totals, np.count_nonzero(totals))


def _propagate_totals(requests: pa.Table, returned: pa.Table) -> pa.Table:
    totals = np.concatenate(
        [unpack(packed) for packed in returned.sort_by("part")["totals"]]
    )
    return _ShardRequests(requests).answers(totals, returned["kinds"].to_numpy().sum())
