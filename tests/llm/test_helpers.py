"""Test array packing, cross-block aggregation and connected components."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm.components import connected_components
from loadloom.llm.corpus import SHUFFLE_CLEANUP_CONF, materialize_and_release, replicate
from loadloom.llm.grouping import Groups
from loadloom.llm.key_sums import KeyExchange, aggregate_requests, read_replies
from loadloom.llm.packing import (
    pack,
    pack_deltas,
    iter_text_slices,
    unpack,
    unpack_deltas,
)
from tests.support import make_df, collect_tuples


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_pack_unpack_round_trip(numbers):
    values = np.array(numbers, np.int64)
    assert unpack(pack(values)).tolist() == numbers
    assert unpack_deltas(pack_deltas(values)).view(np.int64).tolist() == numbers


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 5)
        | st.integers(2**64 - 3, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_grouping_distinguishes_keys_differing_only_in_low_bits(numbers):
    keys = np.array(numbers, np.uint64)
    unique_keys, first_indices, counts = np.unique(
        keys, return_index=True, return_counts=True
    )
    groups = Groups.of(keys)
    assert groups.keys.tolist() == unique_keys.tolist()
    assert groups.firsts().tolist() == first_indices.tolist()
    assert (
        groups.sums(groups.arranged(np.ones(len(keys), int))).tolist()
        == counts.tolist()
    )
    assert groups.spread(groups.keys).tolist() == numbers


def test_text_slices_preserve_rows_and_exceed_limit_by_at_most_one_text():
    texts = ["", "a" * 500, "b", "", "c" * 40, "d" * 40, "e" * 40, ""]
    batch = pa.record_batch({"text": texts})
    slices = [
        part["text"].to_pylist()
        for part in iter_text_slices(iter([batch[:0], batch]), 60)
    ]
    assert sum(slices, []) == texts
    assert all(part and sum(map(len, part[1:])) <= 60 for part in slices)


@pytest.mark.parametrize("exchange", [KeyExchange(0), KeyExchange(5, fan_bits=2)])
def test_blocks_receive_global_sums_and_each_key_has_one_owner(spark, exchange):
    rng = np.random.default_rng(1)
    key_pool = rng.integers(0, 2**64, 200, dtype=np.uint64)
    blocks = {sender: np.unique(rng.choice(key_pool, 60)) for sender in range(-6, 14)}
    totals = Counter(key for keys in blocks.values() for key in keys.tolist())
    requests = [
        exchange.parcels(s, keys, [np.ones(len(keys), int)])
        for s, keys in blocks.items()
    ]

    replies = aggregate_requests(
        exchange, spark.createDataFrame(pa.concat_tables(requests))
    ).toArrow()

    owned_keys = []
    for sender, keys in blocks.items():
        sums = read_replies(replies.filter(pc.equal(replies["sender"], sender)))
        assert sums.values[0].tolist() == [totals[key] for key in keys.tolist()]
        owned_keys += keys[sums.owned].tolist()
    assert sorted(owned_keys) == sorted(totals)


def test_shuffle_cleanup_restores_session_config(spark):
    session = spark.newSession()
    assert materialize_and_release(session.range(9).repartition(3)).count() == 9
    assert session.conf.get(SHUFFLE_CLEANUP_CONF) == "false"


def test_replicate_assigns_consecutive_indices_to_many_copies(spark):
    assert collect_tuples(replicate(spark.range(1), 130, "copy"), "copy") == [
        (n,) for n in range(130)
    ]


def test_connected_components_separates_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(30)]
    star = [(100, leaf) for leaf in range(101, 160)]
    edges_df = make_df(
        spark, "left long, right long", [*chain, *star, (201, 200), (200, 201)]
    )
    components: dict[int, set] = {}
    for node, label in collect_tuples(connected_components(edges_df)):
        components.setdefault(label, set()).add(node)
    assert sorted(components.values(), key=min) == [
        set(range(31)),
        set(range(100, 160)),
        {200, 201},
    ]
