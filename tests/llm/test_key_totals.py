from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from firmlake.llm.key_totals import Route, compute_key_totals, pack, unpack


@given(st.lists(st.integers(0, 2**64 - 1), min_size=1, max_size=50))
def test_packing_round_trip(values):
    assert unpack(pa.scalar(pack(np.array(values, np.uint64)))).tolist() == values


@pytest.mark.parametrize(
    "shards, expected",
    [(1, (1, 1)), (4096, (4096, 1)), (4097, (65, 65)), (10**8, (465, 465**2))],
)
def test_sender_fan_out_is_bounded_for_any_shard_count(shards, expected):
    route = Route.to(shards, max_fan=4096)
    assert (route.shards, route.teams) == expected


@pytest.mark.parametrize("max_fan", [27, 3])
def test_each_sender_receives_totals_for_its_keys(spark, max_fan):
    rng = np.random.default_rng(0)
    route = Route.to(27, max_fan)
    key_pool = rng.integers(0, 2**64, 400, np.uint64)
    hot_keys = np.array([0, 2**64 - 1], np.uint64)
    sent, totals = {}, Counter()
    for sender in range(40):
        keys = np.unique(np.append(rng.choice(key_pool, 3 * sender), hot_keys))
        sent[sender << 33] = keys, rng.integers(0, 3, len(keys)) * (sender % 4)
        totals.update(dict(zip(*(values.tolist() for values in sent[sender << 33]))))
    request_batches = [
        route.requests(sender, *entries) for sender, entries in sent.items()
    ]
    assert max(map(len, request_batches)) <= max_fan

    responses = compute_key_totals(
        spark.createDataFrame(pa.Table.from_batches(request_batches)), route
    )
    received = defaultdict(list)
    for row in responses.frame.orderBy("shard").collect():
        received[row.sender] += unpack(pa.scalar(bytes(row.totals))).tolist()
    assert received == {
        s: [totals[key] for key in keys.tolist()] for s, (keys, _) in sent.items()
    }
    assert responses.metrics["kinds"] == len(+totals)
