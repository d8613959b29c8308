"""SimHash fingerprints match the reference, and blocking finds every near-duplicate pair."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from loadloom.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    simhash_groups,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_tuples


def reference_fingerprint(text):
    tokens = words(text)
    starts = range(max(len(tokens) - 2, 1)) if tokens else []
    hashes = [xxh64_intdigest(" ".join(tokens[n : n + 3]).encode(), 42) for n in starts]
    majority = [
        2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(is_set << bit for bit, is_set in enumerate(majority))


def signed(number):
    return number - (number >> 63 << 64)


def test_groups_match_brute_force_comparison(spark):
    rng = random.Random(2)
    original = generate_text(rng, 1200, 5000)
    variants = [
        (10 + n, f"{original} {generate_text(rng, n, prefix='x')}") for n in range(30)
    ]
    rows = [
        *variants,
        (1, generate_text(rng, 70_000)),
        (2, "Two WORDS"),
        (None, "two words"),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    assert max(map(len, groups.values())) > 3

    def get_min_doc_id(value):
        ids = [
            doc_id
            for (doc_id, _), other in zip(rows, fingerprints)
            if other in groups[value]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = [
        (row[0], signed(value), get_min_doc_id(value))
        for row, value in zip(rows, fingerprints)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "fingerprint")
    assert collect_tuples(simhash_groups(docs_df)) == sorted(expected, key=by_id)


@pytest.mark.parametrize("max_bits", [0, 2, 3])
def test_splits_oversized_buckets_without_losing_pairs(spark, max_bits):
    rng = random.Random(max_bits)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = [rng.sample(range(64), rng.randrange(4)) for _ in range(300)]
    fingerprints = {
        base_fingerprint ^ sum(1 << bit for bit in bits) for bits in bit_flips
    }
    fingerprints_df = make_df(
        spark, "fingerprint long", [(signed(value),) for value in fingerprints]
    )
    assert set(
        collect_tuples(
            find_near_duplicate_pairs(fingerprints_df, max_bits, max_bucket=70)
        )
    ) == {
        tuple(sorted(map(signed, pair)))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_bits
    }


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "A b c d"),
        (3, "a  B c d"),
        (3, "a  B c d"),
        (7, None),
        (8, ""),
        (9, "other text"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_tuples(deduplicated_df, "doc_id", "count") == [
        (3, "extra"),
        (7, "extra"),
        (9, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(simhash_groups(documents(spark, []))) == []
