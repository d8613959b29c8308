"""Encoding and decoding match the ``sentencepiece`` library."""

import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from loadloom.llm.piece_codec import (
    decode_documents,
    decode_ids,
    encode_documents,
    encode_texts,
)
from loadloom.llm.piece_model import DEFAULT_MODEL, PieceModel
from tests.llm.support import (
    EDGE_CASE_ROWS,
    by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples

# Synthetic inputs: tied BPE merges, long words, and text that resembles special tokens.
EDGE_CASE_TEXTS = [
    *[" " * length for length in (1, 2, 15, 16, 17, 31, 33, 400)],
    *["a" * length for length in (2, 7, 127, 128, 129, 5000)],
    "=" * 300 + "-" * 301,
    "thethether" * 200,
    "▁a ▁▁ b▁",
    "<s> </s> <unk> <0x41>",
    "漢字" * 150 + "\U0010ffff͸�",
    "a;\r\n\t b  \r\r\r",
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def test_edge_case_encoding_matches_sentencepiece(model, library):
    expected = library.encode(EDGE_CASE_TEXTS, add_bos=True, add_eos=True)
    assert encode_texts(pa.array(EDGE_CASE_TEXTS), model).to_pylist() == expected


@pytest.mark.parametrize(
    "unit", [" ", "a", "thethether", "漢字", "word\n", "=-", "ACGT"]
)
def test_long_text_without_word_breaks_needs_few_merge_rounds(
    model, library, monkeypatch, unit
):
    rounds = []
    original_method = PieceModel._undisturbed
    monkeypatch.setattr(
        PieceModel,
        "_undisturbed",
        lambda *args: rounds.append(1) or original_method(*args),
    )
    texts = [f"x{unit * 100_001}y", "".join(random.Random(0).choices(unit, k=100_000))]
    expected = library.encode(texts, add_bos=True, add_eos=True)
    assert encode_texts(pa.array(texts), model).to_pylist() == expected
    assert len(rounds) < 150


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.text("ate =-*.l", min_size=1, max_size=3), st.integers(1, 70))
    )
)
def test_repeated_substring_encoding_matches_sentencepiece(model, library, runs):
    text = "".join(unit * count for unit, count in runs)
    expected = library.encode(text, add_bos=True, add_eos=True)
    assert encode_texts(pa.array([text]), model).to_pylist() == [expected]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text() | st.text("ab et▁\n.é", max_size=200), min_size=1, max_size=5)
)
def test_arbitrary_text_encoding_and_decoding_match_sentencepiece(
    model, library, texts
):
    ids = encode_texts(pa.array(texts), model)
    assert ids.to_pylist() == [
        library.encode(t, add_bos=True, add_eos=True) for t in texts
    ]
    assert decode_ids(ids, model).to_pylist() == [
        library.decode(row) for row in ids.to_pylist()
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 3) | st.integers(0, 280) | st.integers(0, 31999)))
)
def test_arbitrary_id_decoding_matches_sentencepiece(model, library, id_lists):
    decoded = decode_ids(pa.array([[5], *id_lists], pa.list_(pa.int32()))[1:], model)
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in id_lists
    ]


def test_document_encode_decode_round_trip(spark, model, library):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(random.Random(1), 400_000, 5000))]
    encoded_df = encode_documents(
        with_conflicting_columns(documents(spark, rows), "ids"), model
    )
    expected = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True), text or "")
        for doc_id, text in rows
    ]
    assert collect_tuples(decode_documents(encoded_df, model)) == sorted(
        expected, key=by_id
    )


def test_verify_flags_lossy_round_trips(spark, model):
    docs_df = documents(spark, [(1, "a b", "en"), (2, "a▁b", "de"), (3, None, None)])
    encoded_df = encode_documents(docs_df, model, ["lang"], verify=True)
    assert collect_tuples(encoded_df, "lang", "is_lossless") == [
        (None, True),
        ("de", False),
        ("en", True),
    ]


def test_null_and_out_of_range_ids_decode_as_unknown(spark, model):
    ids_df = make_df(
        spark, "doc_id long, ids array<int>", [(1, None), (2, [None, -1, 10**6])]
    )
    assert collect_tuples(decode_documents(ids_df, model), "doc_id", "text") == [
        (1, ""),
        (2, " ⁇ " * 3),
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert (
        collect_tuples(
            decode_documents(encode_documents(documents(spark, []), model), model)
        )
        == []
    )
