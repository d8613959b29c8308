"""Utilities for serializing NumPy arrays to binary columns and limiting Arrow batch sizes.

Each Spark row adds about 20 bytes of shuffle overhead, regardless of its contents. Operators that
shuffle per-token data therefore pack it into arrays with thousands of values per row.
"""

import ctypes
import io
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType


def to_spark_schema(schema: pa.Schema) -> StructType:
    """Convert an Arrow schema to a Spark schema."""
    return from_arrow_schema(schema)


def batch_udf(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    """Wrap a Python function as an Arrow UDF for columns where each value packs many records."""

    @F.arrow_udf(from_arrow_type(return_type))
    def wrapper(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *[column.to_pylist() for column in columns]), return_type
        )

    return wrapper


def pack(values: np.ndarray) -> bytes:
    """Compress counts or 64-bit integers with Zstandard after splitting them into byte planes."""
    unsigned = np.ascontiguousarray(values).view(f"<u{values.itemsize}")
    byte_width = max(1, (int(unsigned.max(initial=0)).bit_length() + 7) // 8)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=byte_width * len(unsigned)
    )
    chunks = [bytes([byte_width])]
    for byte_index in reversed(range(byte_width)):
        plane = (unsigned >> 8 * byte_index).astype(np.uint8)
        chunks += [
            compressor.compress(plane),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, compressor.flush()])


def unpack(cell: bytes) -> np.ndarray:
    """Decode the output of :func:`pack` into signed 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(cell[1:]), np.uint8).reshape(
        cell[0], -1
    )
    values = planes[0].astype(np.int64)
    for plane in planes[1:]:
        values <<= 8
        values |= plane
    return values


def pack_deltas(values: np.ndarray) -> bytes:
    """Delta-encode and compress a mostly increasing sequence of integers."""
    unsigned = values.astype(np.uint64, copy=False)
    return pack(np.diff(unsigned, prepend=np.uint64(0)))


def unpack_deltas(cell: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_deltas` into unsigned 64-bit integers."""
    return np.cumsum(unpack(cell).view(np.uint64))


def to_bytes(array: np.ndarray) -> bytes:
    """Serialize an array without compression, preserving its shape and dtype."""
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def from_bytes(cell: bytes) -> np.ndarray:
    """Deserialize an array written by :func:`to_bytes`."""
    return np.load(io.BytesIO(cell))


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as Python dicts, converting one at a time because rows can be large."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]
    release_memory()


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly by ``text`` size; a slice exceeds ``max_bytes`` by at most one text."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + 1, dtype=np.int64
        )
        bounds = np.linspace(
            0, end_offsets[-1], -(-int(end_offsets[-1]) // max_bytes) + 1
        )
        for start, stop in pairwise(
            np.unique(np.searchsorted(end_offsets, bounds, side="right"))
        ):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS, since Python workers stay alive long after a task ends."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is specific to glibc; other C libraries do not need it.
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)
