"""Versioned Parquet tables with exactly-once writes, without a table format on the classpath.

Each write goes to a new subdirectory named after its version and is committed once Spark writes its
``_SUCCESS`` marker. Failed writes are therefore invisible, and retrying a committed version is a
no-op. Files are never modified, moved or deleted. A table supports only one writer at a time.

Subdirectories are grouped into *version buckets*, each named after its first version. Only buckets
that contain a required subdirectory are listed, so batches do not slow down as the history grows.
"""

import math
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadloom.plans.ordered import deduplicate_by_precedence
from loadloom.plans.workspace import file_system
from loadloom.sources.tables import empty_table


class _Part(NamedTuple):
    """A subdirectory that holds versions ``first`` through ``last``."""

    last: int
    generation: int
    first: int
    path: str


class VersionedTable:
    """Base class for :class:`AppendTable` and :class:`UpsertTable`."""

    # Compaction threshold: this many parts of one generation are merged into one part of the next.
    # This limits a read to a few dozen directories, however long a stream has been running.
    parts_per_generation = 16
    versions_per_shelf = 1024

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names

    def next_version(self) -> int:
        """Return the version after the last committed one, or 0 if there are no commits."""
        latest_part = next(self._parts(), None)
        return 0 if latest_part is None else latest_part.last + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot prior to version ``before``."""
        return self._rows(self._parts(before), F.col("_live"))

    def _rows(self, parts: Iterable[_Part], condition: Column) -> DataFrame:
        parts = list(parts)
        if not parts:
            return empty_table(self.spark, self.schema)
        return self._combine(parts).filter(condition).select(*self.columns)

    def _combine(self, parts: Sequence[_Part]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _live boolean, _version bigint"
        )
        return reader.parquet(*[part.path for part in parts])

    def _commit(
        self, rows: DataFrame, version: int, retired: DataFrame | None = None
    ) -> None:
        if version < self.next_version():
            return
        changes_df = rows.select(*self.columns, F.lit(True).alias("_live"))
        if retired is not None:
            changes_df = changes_df.union(retired.select(*self.columns, F.lit(False)))
        self._write(
            changes_df.withColumn("_version", F.lit(version).cast("long")),
            version,
            version,
        )
        self._compact()

    def _compact(self) -> None:
        parts = list(islice(self._parts(), self.parts_per_generation))
        newest, oldest = parts[0], parts[-1]
        if (
            len(parts) == self.parts_per_generation
            and oldest.generation <= newest.generation
        ):
            self._write(
                self._combine(parts), oldest.first, newest.last, newest.generation + 1
            )
            self._compact()

    def _write(
        self, rows: DataFrame, first: int, last: int, generation: int = 0
    ) -> None:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        bucket_dir = f"{self.path}/{last - last % self.versions_per_shelf:010d}"
        writer.parquet(
            f"{bucket_dir}/{last:010d}-{generation:02d}-{first}-{uuid.uuid4().hex}"
        )

    def _parts(self, before: int | None = None) -> Iterator[_Part]:
        """Yield the fewest committed parts that cover each version exactly once, newest first."""
        fs, hadoop_path = file_system(self.spark, self.path)
        version_limit = math.inf if before is None else before

        def iter_paths_below_limit(parent_dir: str) -> Iterator[str]:
            # Hadoop sorts the listing by name, and thus by version and then by generation.
            statuses = fs.globStatus(hadoop_path(f"{parent_dir}/[0-9]*")) or []

            def get_version(index: int) -> int:
                return int(statuses[index].getPath().getName().partition("-")[0])

            remaining = len(statuses)
            while remaining := bisect_left(
                range(remaining), version_limit, key=get_version
            ):
                remaining -= 1
                yield statuses[remaining].getPath().toString()

        for bucket_dir in iter_paths_below_limit(self.path):
            for path in iter_paths_below_limit(bucket_dir):
                if fs.exists(hadoop_path(path, "_SUCCESS")):
                    part = _Part(*map(int, path.rsplit("/", 1)[1].split("-")[:3]), path)
                    version_limit = part.first
                    yield part


class AppendTable(VersionedTable):
    """An append-only versioned table."""

    def append(self, rows: DataFrame, version: int) -> None:
        """Append ``rows`` as ``version``; a no-op if the table has already reached that version."""
        self._commit(rows, version)

    def added_since(self, version: int) -> DataFrame:
        """Return the rows added in ``version`` or later, without scanning older directories."""
        recent_parts = takewhile(lambda part: part.last >= version, self._parts())
        return self._rows(recent_parts, F.col("_version") >= version)


class UpsertTable(VersionedTable):
    """A merge-on-read table with one row per key. Each write stores only its changes.

    Rows with the same key are deduplicated by highest ``precedence``, then latest version. If
    ``merges`` maps every non-key column to an aggregate function, they are aggregated instead. In
    that mode, writes store only increments without reading the table, and rows cannot be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        merges: Mapping[str, Callable[[str], Column]] | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.precedence = list(precedence)
        self.merges = merges

    def upsert(
        self, rows: DataFrame, version: int, retired: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, one per key, as ``version``; a no-op if that version has been reached.

        The ``retired`` rows are soft-deleted in the same commit, unless ``rows`` reinserts them.
        """
        self._commit(rows, version, retired)

    def merged(self, increments_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Aggregate increments to one row per key using the table's merge functions."""
        merges = [agg_func(name).alias(name) for name, agg_func in self.merges.items()]
        return increments_df.groupBy(*self.keys).agg(*merges, *extra_aggs)

    def retired(self, before: int | None = None) -> DataFrame:
        """Return the soft-deleted rows, either currently or prior to version ``before``."""
        return self._rows(self._parts(before), ~F.col("_live"))

    def _combine(self, parts: Sequence[_Part]) -> DataFrame:
        rows = super()._combine(parts)
        if len(parts) == 1:
            return rows
        if self.merges is None:
            return deduplicate_by_precedence(
                rows, self.keys, [*self.precedence, "_version", "_live"]
            )
        return self.merged(
            rows, *[F.max(name).alias(name) for name in ("_live", "_version")]
        )
