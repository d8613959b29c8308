"""Per-stage and end-to-end tests for the corpus pipeline."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loadloom.llm.piece_codec import decode_documents
from loadloom.llm.piece_model import PieceModel
from loadloom.llm.stages import read_stage_log
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import arrow_table, collect_tuples

RNG = random.Random(11)
CLEAN_DOCS = {
    n: "\n".join(generate_text(RNG, 55, 60) for _ in range(3)) for n in range(60)
}
REMARK = generate_text(RNG, 20, 60)
JUNK, COPY, QUOTING, SHOUTED = 100, 101, 102, 103
# Synthetic documents: junk, an exact duplicate, a quoted passage, and an uppercase duplicate.
INJECTED_DOCS = {
    JUNK: generate_text(RNG, 200, prefix="$$"),
    COPY: CLEAN_DOCS[1],
    QUOTING: f"{REMARK}\n" + CLEAN_DOCS[2].split("\n")[1],
    SHOUTED: CLEAN_DOCS[3].upper(),
}


def write_tables(data_dir, rows):
    labels = [{"doc_id": n, "quality": 1, "toxic": 0} for n in range(40)]
    labels = arrow_table(labels, "doc_id long, quality int, toxic int")
    pq.write_table(labels, data_dir / "labels.parquet")
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    pq.write_table(arrow_table(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    """Return each stage's output when its input has extra columns with conflicting names."""
    data_dir = write_tables(tmp_path_factory.mktemp("corpus"), [])
    rows = [
        (n, text, "en", f"src{n % 20}", len(text))
        for n, text in (CLEAN_DOCS | INJECTED_DOCS).items()
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        input_df = with_conflicting_columns(
            docs, "is_kept", "removed_lines", "epoch", "ids"
        )
        docs = spark.createDataFrame(stage(spark, input_df, data_dir).toArrow())
        results.append(docs)
    return results


def ids(docs):
    return {doc_id for (doc_id,) in collect_tuples(docs, "doc_id")}


def test_each_stage_drops_targeted_documents_and_keeps_clean_ones(kept):
    quality_ids, line_dedup_ids, unique_ids, mixed_ids, _ = map(ids, kept)
    assert set(INJECTED_DOCS) - quality_ids == {JUNK}
    assert quality_ids - line_dedup_ids == {COPY}
    assert (
        set(INJECTED_DOCS) & unique_ids == {QUOTING} and set(CLEAN_DOCS) <= unique_ids
    )
    assert mixed_ids < unique_ids
    texts = {
        row[0]: row[1:] for row in collect_tuples(kept[2], "doc_id", "text", "n_chars")
    }
    assert texts[QUOTING] == (REMARK, len(REMARK))
    assert all(texts[n] == (text, len(text)) for n, text in CLEAN_DOCS.items())


def test_stages_preserve_schema_and_final_stage_tokenizes(spark, kept):
    assert {tuple(docs.dtypes) for docs in kept[:-1]} == {
        tuple(documents(spark, []).dtypes)
    }
    decoded_df = decode_documents(kept[-1], PieceModel.load())
    assert collect_tuples(decoded_df, "doc_id", "text") == collect_tuples(
        kept[-2].fillna(""), "doc_id", "text"
    )
    assert set(collect_tuples(kept[-1], "is_lossless")) == {(True,)}


def test_full_run_drops_near_duplicates_and_handles_long_and_edge_case_rows(
    spark, tmp_path
):
    rng = random.Random(12)
    originals = [[generate_text(rng, 14, 60) for _ in range(24)] for _ in range(60)]
    # Synthetic documents: near-duplicates with one line edited, and a very long text.
    near_duplicates = [
        [*lines[:9], f"w1 {lines[9]}", *lines[10:]] for lines in originals[:20]
    ]
    long_doc = [generate_text(rng, 15, 60) for _ in range(20_000)]
    rows = list(enumerate(map("\n".join, [*originals, long_doc, *near_duplicates])))
    duplicate_row = (900, generate_text(rng, 40, 60))
    edge_cases = [
        duplicate_row,
        duplicate_row,
        (None, generate_text(rng, 40, 60)),
        (901, None),
        (902, ""),
    ]

    encoded_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, [*rows, *edge_cases])
    )

    stage_log = read_stage_log(
        spark, encoded_df.inputFiles()[0].rsplit("/", 2)[0]
    ).collect()
    quality_ids, line_dedup_ids, unique_ids, mixed_ids, _ = (
        [n for (n,) in collect_tuples(spark.read.parquet(stage.result), "doc_id")]
        for stage in stage_log
    )
    # An immediate end token has high perplexity, so the classifier rejects the two empty texts.
    assert quality_ids == [None, *range(81), 900, 900]
    assert line_dedup_ids == [None, *range(61), 900, 900]
    assert set(unique_ids) >= {None, 60, 900} and len(unique_ids) == len(
        set(unique_ids)
    )
    assert mixed_ids and collect_tuples(encoded_df, "doc_id", "is_lossless") == [
        (n, True) for n in mixed_ids
    ]


def test_empty_corpus_returns_expected_columns_and_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(tmp_path, []))
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "ids",
        "is_lossless",
        "n_tokens",
    ]
    assert result_df.isEmpty()
