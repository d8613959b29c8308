"""Tests for the standard corpus queries on the sample tables."""

import os
import re
import struct
import zlib
from hashlib import sha256

import duckdb
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from loadloom.llm import definitions, queries
from loadloom.llm.piece_model import DEFAULT_MODEL
from loadloom.sources.tables import table_path
from tests.llm.support import reference_find_secrets
from tests.support import as_pandas, assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def defined(sample_folder):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.register(
                name, connection.read_parquet(table_path(sample_folder, name))
            )
        yield lambda sql: connection.sql(sql).to_arrow_table()


@pytest.fixture(scope="module")
def texts(sample_folder):
    return (
        pd.read_parquet(table_path(sample_folder, "documents")).set_index("doc_id").text
    )


def test_trigram_model_outperforms_baseline_on_held_out_documents(
    spark, sample_folder, defined
):
    scores = queries.language_model_scores(spark, sample_folder).toArrow()
    assert_same_rows(
        scores.drop_columns("score"), defined(definitions.ADD_ONE_SCORES_SQL)
    )
    held_out = scores.to_pandas().query("held_out")
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_round_trip_digests_match_sentencepiece(spark, sample_folder, texts):
    tokenizer = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )

    def compute_digests(text):
        ids = tokenizer.encode(text, add_bos=True, add_eos=True)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = tokenizer.decode(ids).encode()
        return len(ids), sha256(packed).hexdigest(), sha256(decoded).hexdigest()

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in texts.sort_index().items()
    ]
    assert collect_tuples(queries.piece_round_trip(spark, sample_folder)) == expected


def test_approximate_neighbours_meet_target_recall(spark, sample_folder, defined):
    actual = as_pandas(queries.approximate_neighbours(spark, sample_folder))
    expected = defined(definitions.TOP_COSINES_SQL).to_pandas()
    matched = actual.merge(expected, on=["query_id", "vec_id"])
    assert len(actual) == len(expected) and len(matched) >= 0.9 * len(expected)
    assert list(matched.score_x) == pytest.approx(list(matched.score_y), abs=1e-12)


def test_inner_products_match_reference_sql(spark, sample_folder, defined):
    actual_df = queries.highest_inner_products(spark, sample_folder)
    assert_same_rows(actual_df, defined(definitions.TOP_INNER_PRODUCTS_SQL))


def test_manifest_lists_every_document_in_balanced_shards(spark, sample_folder, texts):
    manifest = as_pandas(queries.shard_manifest(spark, sample_folder)).set_index(
        "doc_id"
    )
    assert manifest.text_crc32.to_dict() == {
        n: zlib.crc32(t.encode()) for n, t in texts.items()
    }
    assert manifest.groupby(texts).shard.nunique().max() == 1
    sizes = manifest.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.01 * sizes.min()


def test_unlabelled_junk_is_rejected_and_unlabelled_prose_kept(
    spark, sample_folder, texts
):
    labelled_ids = pd.read_parquet(table_path(sample_folder, "labels")).doc_id
    verdicts = as_pandas(queries.quality_verdicts(spark, sample_folder)).set_index(
        "doc_id"
    )
    is_kept = verdicts.is_kept.drop(labelled_ids)
    junk_pattern = re.compile(r"###|!! | \| |( \S+)\1{5}")
    is_junk = texts[is_kept.index].map(junk_pattern.search).notna()
    assert is_kept[~is_junk].mean() > 0.98 and is_kept[is_junk].mean() < 0.35
    is_repetitive = texts[is_kept.index].map(re.compile(r"( \S+)\1{9}").search).notna()
    passes_filters = is_kept & (verdicts.repeat_share.drop(labelled_ids) <= 0.5)
    assert (
        is_repetitive.any()
        and passes_filters[is_repetitive].mean() < 0.05
        and passes_filters[~is_junk].mean() > 0.98
    )


def test_benchmark_bm25_scores_match_reference_sql(spark, sample_folder, defined):
    actual_df = queries.benchmark_matches(spark, sample_folder)
    assert_same_rows(actual_df, defined(definitions.TOP_BM25_SCORES_SQL))


def test_secret_spans_match_reference_regexes(spark, sample_folder, texts):
    def summarize_secrets(text):
        spans = reference_find_secrets(text, group=0)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return *counts, sha256(serialized.encode()).hexdigest(), serialized

    expected = [
        (doc_id, *summarize_secrets(text))
        for doc_id, text in texts.sort_index().items()
    ]
    assert collect_tuples(queries.secret_spans(spark, sample_folder)) == expected
    assert any(row[1] for row in expected)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are fake.
    rows = [(1, f"😀 API_key = '{'0f' * 12}'"), (2, "password: abcde"), (3, None)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:37,hex:13:37"
    empty_digest = sha256(b"").hexdigest()
    assert collect_tuples(queries.secret_spans(spark, str(tmp_path))) == [
        (1, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans),
        *[(doc_id, 0, 0, 0, empty_digest, "") for doc_id in (2, 3)],
    ]
