"""Tests for pattern- and randomness-based secret detection. All credentials here are fake."""

import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadloom.llm.secret_scan import RANDOM, SecretScanner, find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    reference_find_secrets,
    generate_text,
    with_conflicting_columns,
)
from tests.support import physical_plan, collect_tuples

KEY = "q7ZxV0bKp2RwY9mLd4HsN8cJf3Tg"


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner.load()


def scan_text(scanner, text):
    return [
        (kind, text[start:end])
        for kind, start, end, _ in scanner.scan(pa.array([text]))[0]
    ]


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("é😀 API_key' = 'abc.de", [("assign", "abc.de")]),
        ("passwd: abcde", []),
        ("token:token: abcdefg", []),
        ("paſſword=abcdefg", []),
        ("AKIA" + "A" * 15, []),
        ("xAKIA" + "A" * 16, [("access", "AKIA" + "A" * 16)]),
        ("secret=" + "0f" * 12, [("assign", "0f" * 12), ("hex", "0f" * 12)]),
        (f"密钥{KEY}==。", [(RANDOM, f"{KEY}==")]),
        (f"token={KEY}", [("assign", KEY)]),
        (
            f"/documentation/internationalization/configuration/{KEY}/preferences",
            [(RANDOM, KEY)],
        ),
    ],
)
def test_scan_returns_expected_secrets(scanner, text, wanted):
    assert scan_text(scanner, text) == wanted


@pytest.mark.parametrize(
    "text",
    [
        "commit 9F2C4E71B0A8D3655C1E7F90AB24D86E03F5C7A1",
        "id 3f2b8c1e-9d47-4a06-b5e3-7c90d1a8f642",
        "integrity sha256-" + KEY + "Xk3Lq9Zr1Vb7Nw2=",
        "01J9ZQ4K7XW2M8RB5TNC3VHD6F",
        f"data:image/png;base64,{KEY}",
        "usr/lib/x86_64-linux-gnu/libssl HTTP_X_FORWARDED_FOR_IP IMG_20250303_102000_HDR",
        "2025-03-03T10-20-00Z 31415926535897932384626433 " + "-" * 40,
        "getElementsByTagNameNS DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT najwyzszymwspolczynnikiem",
    ],
)
def test_digests_identifiers_and_long_words_are_not_flagged_as_random(scanner, text):
    assert RANDOM not in dict(scan_text(scanner, text))


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_lowercase + string.digits,
    ],
)
def test_detects_random_keys_with_high_recall(scanner, alphabet):
    rng = random.Random(2)
    keys = ["".join(rng.choices(alphabet, k=rng.randrange(24, 60))) for _ in range(300)]
    hits = [scan_text(scanner, f"use {key} here") == [(RANDOM, key)] for key in keys]
    assert sum(hits) >= 0.98 * len(keys)


FRAGMENTS = [
    "Token",
    "api_key",
    "secret",
    "=",
    ": ",
    "'",
    '"',
    " ",
    "AKIA",
    "ABCD1234",
    "0f1e2d3c",
]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([*FRAGMENTS, "😀", "\n"]), max_size=30).map("".join))
def test_rules_match_reference_regexes(scanner, text):
    (secrets,) = scanner.scan(pa.array([text]))
    assert [
        secret[:3] for secret in secrets if secret.kind != RANDOM
    ] == reference_find_secrets(text)


def test_scans_and_redacts_full_documents(spark):
    rng = random.Random(1)
    scanner = SecretScanner.load()
    long_text = generate_text(rng, 300_000)
    blob = "".join(rng.choices(string.ascii_letters, k=1_000_000))
    secret_rows = [
        (1, f"{long_text} {KEY}"),
        (2, blob),
        (3, f"😀 token={'a' * 24}XY, {KEY}!"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*secret_rows, secret_rows[2], *EDGE_CASE_ROWS]), "secrets"
    )

    scanned_df = find_secrets(docs_df, scanner)
    spans_df = scanned_df.selectExpr("doc_id", "row", "inline(secrets)").drop(
        "chars_per_token"
    )
    assert scanned_df.count() == docs_df.count()
    assert sorted(set(collect_tuples(spans_df))) == [
        (1, "extra", RANDOM, len(long_text) + 1, len(long_text) + 1 + len(KEY)),
        (2, "extra", RANDOM, 0, len(blob)),
        (3, "extra", "assign", 8, 34),
        (3, "extra", "hex", 8, 32),
        (3, "extra", RANDOM, 36, 64),
    ]
    expected = [
        (1, f"{long_text} #"),
        (2, "#"),
        *[(3, "😀 token=#, #!")] * 2,
        *EDGE_CASE_ROWS,
    ]
    redacted = collect_tuples(redact_secrets(docs_df, scanner, "#"), "doc_id", "text")
    assert redacted == collect_tuples(documents(spark, expected), "doc_id", "text")


def test_redacts_and_reports_spans_in_single_scan(spark):
    docs_df = documents(spark, [(1, f"é {KEY}"), *EDGE_CASE_ROWS])
    scanner = SecretScanner.load()
    redacted_df = redact_secrets(docs_df, scanner, spans="secrets")
    assert (
        redacted_df.drop("text").collect()
        == find_secrets(docs_df, scanner).drop("text").collect()
    )
    assert physical_plan(redacted_df).count("redacted(") == 1


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, []), SecretScanner.load()).isEmpty()
