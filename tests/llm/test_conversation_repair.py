"""Test conversation repair against an exhaustive search over edits. All conversations are synthetic."""

import random
import re
from itertools import product

import pytest

from loadloom.llm.conversation_repair import (
    ROW_BYTES,
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from loadloom.llm.edit_paths import cheapest_repair
from tests.llm.support import by_id, reference_repair, with_conflicting_columns
from tests.support import make_df, collect_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def enumerate_repairs(shape):
    """Yield (cost, audit) for every valid repair with up to two inserts at each position."""
    inserts = [
        ("I" * len(roles), roles, 2 * len(roles))
        for roles in ("", "u", "a", "ua", "au")
    ]

    def list_edits(symbol):
        retaining_edits = [("K", symbol.lower(), 0), ("R", "u", 2), ("R", "a", 2)] * (
            symbol != "x"
        )
        return [
            ("D", "", 3),
            *[
                (edit, role, cost + symbol.isupper())
                for edit, role, cost in retaining_edits
            ],
        ]

    choices_per_position = [
        choices for symbol in shape for choices in (inserts, list_edits(symbol))
    ]
    for candidate in product(*choices_per_position, inserts):
        edit_codes, roles, costs = zip(*candidate)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            yield sum(costs), "".join(edit_codes)


def test_cheapest_repair_matches_brute_force_minimum():
    rng = random.Random(0)
    shapes = [
        "".join(shape)
        for size in range(3)
        for shape in product("suaoSUAx", repeat=size)
    ]
    for shape in [
        *shapes,
        *["".join(rng.choices("suuaaoUAx", k=3)) for _ in range(25)],
    ]:
        assert cheapest_repair(f"{shape}.")[:2] == min(enumerate_repairs(shape)), shape


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Why?"),
        (1, 1, "user", "Why?"),
        (1, 4, "user", "Because it"),
        (1, 5, "assistant", " \n"),
        (1, 6, "user", "Thanks!\t"),
    ]
    parts_df = repair_conversations(make_df(spark, TURNS_SCHEMA, rows))
    # KKDRDKI also costs 11, but loses the lexicographic tie-break.
    assert collect_tuples(build_repair_report(parts_df))[0][:-1] == (
        1,
        2,
        1,
        1,
        1,
        2,
        11,
        "KKDDDR",
    )
    assert collect_tuples(explode_repaired_turns(parts_df), "turn", "role", "text") == [
        (0, "system", "Be brief."),
        (1, "user", "Why?"),
        (2, "assistant", "Thanks!\t"),
    ]


@pytest.mark.parametrize("part_rows", [1024, 4])
def test_repair_matches_reference_regardless_of_part_size(cramped, part_rows):
    rng = random.Random(3)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "", None]
    texts = [None, "", " \r\n", "Again.", "Again", "😀"]

    def generate_turn(size):
        text = rng.choice(texts) if rng.random() < 0.4 else f"Said {rng.random()}."
        return rng.choice([None, *range(-1, 2 * size)]), rng.choice(roles), text

    sizes = {**{n: rng.randrange(1, 9) for n in range(60)}, 100: 150, 101: 16, None: 17}
    chats = {
        conv_id: [generate_turn(size) for _ in range(size)]
        for conv_id, size in sizes.items()
    }
    chats[102] = [(0, "user", "The same row.")] * 30
    chats[103] = [(0, "user", "very long " * 300_000), (1, "assistant", "Yes.")]
    turns_df = make_df(
        cramped, TURNS_SCHEMA, [(n, *row) for n, rows in chats.items() for row in rows]
    )

    parts_df = repair_conversations(
        with_conflicting_columns(turns_df, "chat", "part", "size", "cost"), part_rows
    )

    expected = {conv_id: reference_repair(rows) for conv_id, rows in chats.items()}
    expected_reports = [(conv_id, *report) for conv_id, (report, _) in expected.items()]
    expected_turns = [
        (n, turn, *message)
        for n, (_, chat) in expected.items()
        for turn, message in enumerate(chat)
    ]
    assert collect_tuples(build_repair_report(parts_df)) == sorted(
        expected_reports, key=by_id
    )
    assert collect_tuples(explode_repaired_turns(parts_df)) == sorted(
        expected_turns, key=by_id
    )


def test_splits_short_conversation_with_long_messages_into_parts(spark):
    rng, part_rows = random.Random(5), 32
    lengths = [rng.choice([0, 3, 9, 9, 40]) * ROW_BYTES for _ in range(part_rows - 1)]
    chats = {
        1: [
            (n, rng.choice(["user", "assistant"]), f"{n:<{k}}.")
            for n, k in enumerate(lengths)
        ],
        2: [(0, "user", "Go on."), (1, "assistant", "and on " * 8 * ROW_BYTES)],
    }
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(n, *row) for n, rows in chats.items() for row in rows]
    )

    parts_df = repair_conversations(turns_df, part_rows)

    assert collect_tuples(build_repair_report(parts_df)) == [
        (n, *reference_repair(chats[n])[0]) for n in chats
    ]
    sizes_per_part = [
        [len(message.text) for message in part.messages] for part in parts_df.collect()
    ]
    assert (
        len(sizes_per_part) > 5
        and max(sum(sizes[:-1]) for sizes in sizes_per_part) < part_rows * ROW_BYTES
    )


def test_gap_count_is_null_on_int64_overflow(spark):
    extremes = [(-(2**63), "user", "A?"), (2**63 - 1, "assistant", "B.")]
    rows = [
        (1, *extremes[0]),
        (1, *extremes[1]),
        (2, *extremes[0]),
        (2, -9, "user", "C?"),
        (2, *extremes[1]),
    ]
    report_df = build_repair_report(
        repair_conversations(make_df(spark, TURNS_SCHEMA, rows), part_rows=2)
    )
    assert collect_tuples(report_df, "conv_id", "gaps") == [(1, None), (2, None)]


def test_empty_input_returns_no_rows(spark):
    parts_df = repair_conversations(make_df(spark, TURNS_SCHEMA, []))
    assert (
        build_repair_report(parts_df).isEmpty()
        and explode_repaired_turns(parts_df).isEmpty()
    )
