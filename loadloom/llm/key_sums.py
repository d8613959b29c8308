"""Sum values by 64-bit key across blocks and return to each block the totals for its own keys.

Blocks range-partition their sorted keys and send each range, as one row, to a reducer (the ``hub``
column), which sums the values and replies in request order. When the fan-in is too high for one
reducer, the reducers become the senders of another round (a butterfly allreduce: Zhao and Canny,
"Kylix", 2014). At any input size, a reducer therefore holds about as many keys as a block, rows
stay large, and there are no hot keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadloom.llm.corpus import materialize_and_release
from loadloom.llm.grouping import Groups
from loadloom.llm.packing import (
    pack,
    pack_deltas,
    to_spark_schema,
    unpack,
    unpack_deltas,
)

_ROUTING_FIELDS = [("sender", pa.int64()), ("hub", pa.int64())]
REQUEST_SCHEMA = pa.schema(
    [*_ROUTING_FIELDS, ("keys", pa.binary()), ("values", pa.list_(pa.binary()))]
)
REPLY_SCHEMA = pa.schema(
    [*_ROUTING_FIELDS, ("owned", pa.binary()), ("values", pa.list_(pa.binary()))]
)


class KeySums(NamedTuple):
    """The totals for each of a sender's keys, and whether that sender is the key's unique owner."""

    values: list[np.ndarray]
    owned: np.ndarray


def read_replies(replies: pa.Table) -> KeySums:
    """Decode one sender's replies and restore its original key order."""
    sorted_replies = replies.sort_by("hub")
    owned = np.concatenate(
        [unpack(packed) for packed in sorted_replies["owned"].to_pylist()]
    )
    return KeySums(_concat_values(sorted_replies), owned.astype(bool))


@dataclass(frozen=True)
class KeyExchange:
    """One exchange round among about ``2 ** sender_bits`` senders.

    The low bits of sender ids must be uniformly distributed. Each sender writes to at most
    ``2 ** fan_bits`` reducers, and its keys share ``settled_bits`` leading bits from earlier rounds.
    """

    sender_bits: int
    fan_bits: int = 8
    settled_bits: int = 0

    @property
    def onward(self) -> "KeyExchange":
        """The next round, among this round's reducers. It has no sender bits if their sums are final."""
        round_bits = max(1, min(self.sender_bits, self.fan_bits))
        return KeyExchange(
            max(0, self.sender_bits - round_bits),
            self.fan_bits,
            self.settled_bits + round_bits,
        )

    def parcels(
        self, sender: int, keys: np.ndarray, values: Sequence[np.ndarray]
    ) -> pa.Table:
        """Partition sorted, distinct keys and their values into reducer requests. Runs in a task."""
        next_round = self.onward
        key_prefixes = keys >> np.uint64(64 - next_round.settled_bits)
        boundaries = np.flatnonzero(np.diff(key_prefixes)) + 1
        sender_group = sender % (1 << next_round.sender_bits)
        rows = [
            {
                "sender": sender,
                "hub": int(key_prefixes[start]) << next_round.sender_bits
                | sender_group,
                "keys": pack_deltas(keys[start:stop]),
                "values": [pack(column[start:stop]) for column in values],
            }
            for start, stop in pairwise([0, *boundaries, len(keys)])
            if start < stop
        ]
        return pa.Table.from_pylist(rows, REQUEST_SCHEMA)


def aggregate_requests(exchange: KeyExchange, requests_df: DataFrame) -> DataFrame:
    """Sum by key and return one reply per request, materialized with upstream shuffles released."""
    next_round = exchange.onward
    if not next_round.sender_bits:
        replies_df = requests_df.groupBy("hub").applyInArrow(
            _reduce_requests, to_spark_schema(REPLY_SCHEMA)
        )
        return materialize_and_release(replies_df)

    def forward_sums(received: pa.Table) -> pa.Table:
        reducer = _Reducer(received)
        return next_round.parcels(
            received["hub"][0].as_py(), reducer.groups.keys, reducer.own_sums().values
        )

    def relay_replies(received: pa.Table, replies: pa.Table) -> pa.Table:
        return _Reducer(received).reply(read_replies(replies))

    by_reducer = materialize_and_release(requests_df).groupBy("hub")
    replies_df = aggregate_requests(
        next_round,
        by_reducer.applyInArrow(forward_sums, to_spark_schema(REQUEST_SCHEMA)),
    )
    return materialize_and_release(
        by_reducer.cogroup(replies_df.groupBy("sender")).applyInArrow(
            relay_replies, to_spark_schema(REPLY_SCHEMA)
        )
    )


class _Reducer:
    """The requests received by one reducer, grouped by key."""

    def __init__(self, received: pa.Table) -> None:
        self.received = received.sort_by("sender")
        key_arrays = [
            unpack_deltas(packed) for packed in self.received["keys"].to_pylist()
        ]
        self.bounds = np.cumsum([0, *map(len, key_arrays)])
        self.groups = Groups.of(np.concatenate(key_arrays))

    def own_sums(self) -> KeySums:
        """Sum the received values by key and mark every key as owned."""
        groups = self.groups
        totals = [
            groups.sums(groups.arranged(column))
            for column in _concat_values(self.received)
        ]
        return KeySums(totals, np.ones(len(groups.keys), bool))

    def reply(self, sums: KeySums) -> pa.Table:
        """Build a reply per request, assigning each owned key to the first sender that has it."""

        def pack_per_request(column: np.ndarray) -> list[bytes]:
            return [pack(column[start:stop]) for start, stop in pairwise(self.bounds)]

        columns = {
            "sender": self.received["sender"],
            "hub": self.received["hub"],
            "owned": pack_per_request(self.groups.at_firsts(sums.owned)),
            "values": list(
                zip(
                    *[
                        pack_per_request(self.groups.spread(total))
                        for total in sums.values
                    ]
                )
            ),
        }
        return pa.table(columns, REPLY_SCHEMA)


def _reduce_requests(received: pa.Table) -> pa.Table:
    reducer = _Reducer(received)
    return reducer.reply(reducer.own_sums())


def _concat_values(table: pa.Table) -> list[np.ndarray]:
    packed_columns = zip(*table["values"].to_pylist())
    return [
        np.concatenate([unpack(chunk) for chunk in chunks]) for chunks in packed_columns
    ]
