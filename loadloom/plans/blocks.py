"""Store large tables as columnar Arrow blocks for reuse across vectorized computations.

Converting rows to Arrow columns costs more than most of the computations that follow. The
conversion is done once here, and later passes read whole blocks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadloom.plans.workspace import materialize

BLOCK_ROWS = 120_000
# Approximate maximum rows per task. Groups are distributed across full waves of tasks.
TASK_ROWS = 500_000

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_NO_LIMIT = str(2**31 - 1)

Batches = Iterator[pa.RecordBatch]


class Blocks(NamedTuple):
    """A table stored as serialized Arrow blocks.

    Each row of ``stored`` holds a ``block`` of rows that match ``schema`` and share one ``part``.
    """

    stored: DataFrame
    schema: StructType

    @classmethod
    def of(cls, rows: DataFrame, part: str) -> "Blocks":
        """Materialize narrow rows as blocks, partitioned by the integer column ``part``."""
        sc = rows.sparkSession.sparkContext
        serialized = rows.mapInArrow(
            partial(_serialize_partitions, part), "part long, block binary"
        )
        # With a byte limit, Spark measures the batch after every row. The row limit is enough here,
        # so disable the byte limit for this thread's job, unless the session sets it explicitly.
        previous_limit = sc.getLocalProperty(_BATCH_BYTES)
        sc.setLocalProperty(_BATCH_BYTES, _NO_LIMIT)
        try:
            return cls(materialize(serialized), rows.schema)
        finally:
            sc.setLocalProperty(_BATCH_BYTES, previous_limit)

    def map(
        self, func: Callable[[Batches], Batches], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to the deserialized batches, like ``mapInArrow`` on the original rows."""

        def deserialize(batches: Batches) -> Batches:
            for batch in batches:
                for block in batch["block"]:
                    yield from pa.ipc.open_stream(block.as_buffer())

        return self.stored.select("block").mapInArrow(
            lambda it: func(deserialize(it)), schema
        )

    def fields(self, *names: str) -> StructType:
        """Return the schema of the named columns."""
        return StructType([self.schema[name] for name in names])

    def select(self, *names: str) -> DataFrame:
        """Return the named columns as a regular DataFrame."""
        return self.map(
            lambda it: (batch.select(names) for batch in it), self.fields(*names)
        )


def map_sorted_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to batches of whole groups, sorted by ``keys`` and ``order`` with nulls last.

    Each group must fit in one task. Task count scales with ``row_count`` to keep task size bounded.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    min_tasks = max(row_count, 1) / TASK_ROWS
    num_tasks = min(math.ceil(min_tasks * cores), cores * math.ceil(min_tasks / cores))
    columns = rows.columns
    sort_keys = [(name, "ascending") for name in (*keys, *order)]

    def process_partition(batches: Batches) -> Batches:
        if buffered := list(batches):
            result = func(
                pa.concat_batches(buffered).select(columns).sort_by(sort_keys)
            )
            yield from pa.table(result).to_batches(BLOCK_ROWS)

    bucketed = rows.withColumn(
        "_task", F.pmod(F.xxhash64(*keys), F.lit(num_tasks)).cast("int")
    )
    blocks = Blocks.of(bucketed, "_task")
    repartitioned = blocks.stored.repartitionById(num_tasks, F.col("part").cast("int"))
    return blocks._replace(stored=repartitioned).map(process_partition, schema)


def coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    """Combine batches into tables of about :data:`BLOCK_ROWS` rows to amortize per-call costs."""
    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(map(len, buffered)) >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def mark_group_starts(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Flag the first row and each row whose ``keys`` differ from the previous row's."""
    codes = [
        rows[key].dictionary_encode(null_encoding="encode").indices for key in keys
    ]
    return np.any([np.diff(code.to_numpy(), prepend=-1) for code in codes], axis=0)


def _serialize_partitions(part: str, batches: Batches) -> Batches:
    for table in coalesce_batches(batches):
        table = table.combine_chunks().sort_by(part)
        part_ids, starts, sizes = np.unique(
            table[part], return_index=True, return_counts=True
        )
        blocks = [
            _serialize_table(table.slice(start, size))
            for start, size in zip(starts, sizes)
        ]
        yield pa.record_batch({"part": part_ids.astype(np.int64), "block": blocks})


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
