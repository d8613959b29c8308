"""Vectorized SentencePiece encoding and decoding of text batches, using flat arrays.

Token ids match those of the ``sentencepiece`` library, which is only used to read the model file.
Neither operation shuffles. The model is loaded on the driver and serialized with the tasks.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.llm.corpus import text_or_empty
from loadloom.llm.packing import iter_text_slices
from loadloom.llm.piece_model import SPACE_MARK, PieceModel

BATCH_BYTES = 4 << 20
_SURROGATE_ESCAPE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_documents(
    documents: DataFrame,
    model: PieceModel,
    keep_cols: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Tokenize each row and return ``keep_cols`` plus ``ids``, including the BOS and EOS ids.

    With ``verify``, the same task decodes the ids and adds ``is_lossless``, which is true if the
    text round-trips. Texts that contain the SentencePiece space marker do not.

    Null text is treated as empty and yields only BOS and EOS. Texts and words are never truncated.
    Pairs of equal rank merge leftmost first. Document ids may be null, duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, BATCH_BYTES):
            ids = encode_texts(batch["text"], model)
            checks = [pc.equal(decode_ids(ids, model), batch["text"])] if verify else []
            yield pa.record_batch([*batch.columns[:-1], ids, *checks], schema.names)

    text = F.make_valid_utf8(text_or_empty()).alias("text")
    schema = documents.select(
        *keep_cols, F.lit(None).cast("array<int>").alias("ids")
    ).schema
    if verify:
        schema.add("is_lossless", "boolean")
    return documents.select(*keep_cols, text).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, replacing any existing column of that name.

    A null list is treated as empty. Null and out-of-vocabulary ids decode to the unknown piece,
    and each invalid UTF-8 byte decodes to U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [decode_ids(chunk, model) for chunk in _split_id_batch(ids)]
        )

    return encoded.withColumn(
        "text", decode(F.coalesce("ids", F.array().cast("array<int>")))
    )


def encode_texts(texts: pa.Array, model: PieceModel) -> pa.ListArray:
    """Encode non-null texts, running BPE once per distinct word."""
    words, word_offsets = _split_words(texts.cast(pa.string()))
    dict_encoded = words.dictionary_encode()
    ids_by_word = _encode_words(dict_encoded.dictionary, model).take(
        dict_encoded.indices
    )
    offsets = ids_by_word.offsets.to_numpy()[word_offsets]
    insert_positions = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
    special_ids = np.tile([model.begin_id, model.end_id], len(texts))
    ids = np.insert(ids_by_word.values.to_numpy(), insert_positions, special_ids)
    return pa.ListArray.from_arrays(
        (offsets + 2 * np.arange(len(offsets))).astype(np.int32), ids
    )


def decode_ids(id_lists: pa.ListArray, model: PieceModel) -> pa.Array:
    """Decode non-null lists of token ids."""
    vocab_size = len(model.surfaces)
    offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
    ids = id_lists.flatten().fill_null(model.unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < vocab_size), ids, model.unknown_id)
    is_control = model.is_control[ids]
    is_byte = model.is_byte[ids]

    # Strip the dummy prefix space that encoding added to each text's first piece.
    non_control_idx = np.append(np.flatnonzero(~is_control), len(ids))
    first_idx = non_control_idx[np.searchsorted(non_control_idx, offsets[:-1])]
    first_idx = first_idx[first_idx < offsets[1:]]
    first_idx = first_idx[~is_byte[first_idx] & (ids[first_idx] != model.unknown_id)]
    stripped_pieces = [
        model.surfaces[piece_id].removeprefix(b" ") for piece_id in ids[first_idx]
    ]
    ids[first_idx] = vocab_size + np.arange(len(first_idx))
    pieces = pa.array(model.surfaces + stripped_pieces, pa.binary()).take(ids)

    if not (is_control[:-1] & is_byte[1:]).any():
        try:
            return _resplit_strings(pieces, _offsets(pieces)[offsets]).cast(pa.string())
        except pa.ArrowInvalid:
            pass
    spans = map(slice, offsets[:-1], offsets[1:])
    return pa.array(
        [_decode_with_replacement(pieces[span], is_byte[span]) for span in spans],
        pa.string(),
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each run of spaces. Return the words and each text's offsets into them."""
    normalized = pc.replace_substring(texts, SPACE_MARK, " ")
    prefix = pc.if_else(pc.equal(normalized, ""), "", " ")
    prefixed = pc.binary_join_element_wise(prefix, normalized, "")
    text_offsets = _offsets(prefixed)
    is_space = np.frombuffer(prefixed.buffers()[2], np.uint8, text_offsets[-1]) == ord(
        " "
    )
    is_boundary = np.zeros(text_offsets[-1] + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _resplit_strings(prefixed, boundaries), np.searchsorted(
        boundaries, text_offsets
    )


def _encode_words(words: pa.Array, model: PieceModel) -> pa.ListArray:
    chars = "".join(words.to_numpy(zero_copy_only=False))
    symbols, word_ids = model.merge(
        model.symbols(chars), pc.utf8_length(words).to_numpy()
    )

    # Byte fallback: encode out-of-vocabulary characters as their UTF-8 byte pieces.
    oov_code_points = ~symbols[symbols < 0]
    widths = np.ones(len(symbols), np.int64)
    widths[symbols < 0] += np.searchsorted(
        [0x80, 0x800, 0x10000], oov_code_points, side="right"
    )
    ids = np.repeat(symbols, widths)
    word_ids = np.repeat(word_ids, widths)
    oov_bytes = oov_code_points.astype("<i4").tobytes().decode("utf-32-le").encode()
    ids[ids < 0] = model.byte_ids[np.frombuffer(oov_bytes, np.uint8)]
    offsets = np.searchsorted(word_ids, np.arange(len(words) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _offsets(strings: pa.Array) -> np.ndarray:
    return np.frombuffer(
        strings.buffers()[1], np.int32, len(strings) + 1, 4 * strings.offset
    )


def _resplit_strings(strings: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Return an array over the same data buffer, split at the given offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), strings.buffers()[2]]
    return pa.Array.from_buffers(strings.type, len(offsets) - 1, buffers)


def _split_id_batch(id_lists: pa.ListArray) -> list[pa.ListArray]:
    """Split a batch into chunks to keep intermediate arrays small."""
    offsets = id_lists.offsets.to_numpy()
    target_offsets = np.arange(offsets[0], offsets[-1], BATCH_BYTES // 4)[1:]
    boundaries = [0, *np.searchsorted(offsets, target_offsets), len(id_lists)]
    return [id_lists[start:stop] for start, stop in zip(boundaries, boundaries[1:])]


def _decode_with_replacement(pieces: pa.Array, is_byte: np.ndarray) -> str:
    runs = groupby(zip(pieces.to_pylist(), is_byte), key=lambda piece: piece[1])
    joined = (b"".join(surface for surface, _ in run) for _, run in runs)
    return _SURROGATE_ESCAPE_PATTERN.sub(
        "�", "".join(run.decode(errors="surrogateescape") for run in joined)
    )
