"""Test winnowing-based line deduplication against a brute-force search over all runs of lines."""

import random

import pytest

from loadloom.llm.line_dedup import remove_repeated_runs
from tests.llm.support import EDGE_CASE_ROWS, by_id, documents, with_conflicting_columns
from tests.support import collect_tuples


def reference_line_dedup(rows, min_lines, min_words):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        removed_indices = set()
        for start in range(len(nonblank_indices)):
            for stop in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(
                    lines[index].strip() for index in nonblank_indices[start:stop]
                )
                meets_threshold = (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                )
                if meets_threshold and run in seen:
                    removed_indices.update(
                        range(nonblank_indices[start], nonblank_indices[stop - 1] + 1)
                    )
                seen.add(run)
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        result.append((doc_id, "\n".join(remaining_lines), len(removed_indices)))
    return result


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 8), (4, 50), (1, 50)])
def test_deduplication_matches_brute_force(cramped, min_lines, min_words):
    rng = random.Random(min_lines)
    line_pool = [
        "a",
        "b",
        "c c",
        " b\r",
        "",
        "  ",
        "d d d d",
        "e " * 9,
        "hot",
        "hot",
        "hot",
    ]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randrange(1, 25))))
        for n in range(120)
    ]
    deduplicated_df = remove_repeated_runs(
        documents(cramped, rows), min_lines, min_words
    )
    actual = collect_tuples(deduplicated_df, "doc_id", "text", "removed_lines")
    assert actual == reference_line_dedup(rows, min_lines, min_words)


def test_removes_duplicate_passages_and_keeps_short_phrases_and_edge_cases(spark):
    passage = " ".join(f"word{n}" for n in range(51))
    long_text = "\n".join(f"line {n}" for n in range(50_000))
    unchanged_rows = [(1, f"Home\n{passage}\nend"), (3, long_text), *EDGE_CASE_ROWS]
    duplicate_rows = [
        (2, f"start\n{passage}\nmiddle\nHome"),
        (4, long_text),
        (4, long_text),
    ]

    deduplicated_df = remove_repeated_runs(
        with_conflicting_columns(
            documents(spark, unchanged_rows + duplicate_rows), "removed_runs"
        )
    )

    expected = [
        *[(doc_id, text, [], "extra") for doc_id, text in unchanged_rows],
        (2, "start\nmiddle\nHome", [{"first": 1, "last": 1}], "extra"),
        *[(4, "", [{"first": 0, "last": 49_999}], "extra")] * 2,
    ]
    assert collect_tuples(
        deduplicated_df, "doc_id", "text", "removed_runs", "lines"
    ) == sorted(expected, key=by_id)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(remove_repeated_runs(documents(spark, [])), "doc_id") == []
