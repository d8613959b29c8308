"""A time-partitioned keyed table, stored as a few Parquet folders per day or other period."""

import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from loadloom.functions.times import DAY, floor_div, to_micros
from loadloom.plans.skew import lookup_join, sparse_join
from loadloom.plans.threads import run_concurrently
from loadloom.plans.workspace import materialize
from loadloom.sources.tables import empty_table
from loadloom.sources.versioned import UpsertTable

_FOLDER_COLUMN = "_folder"


class DatedTable:
    """A time-partitioned table with upserts on ``keys``, which must include the ``time`` column.

    New rows are written to new folders and become visible once committed to a small log. An
    existing folder is rewritten only to remove a replaced row, or to compact it with others of the
    same period and size tier, and its rows are never shuffled. No key spans two folders, so a read
    is a plain scan. With ``precedence``, each key has one row, which is replaced only by a row
    that compares greater on those columns. Only a single writer is supported.
    """

    # Compact once a period has this many folders in one size tier. Also the row count ratio
    # between tiers.
    folders_per_size = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time: str,
        precedence: Sequence[str] = (),
        period: timedelta = DAY,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        fields = StructType.fromDDL(schema)
        self.columns = fields.names
        self.keys = list(keys)
        self.precedence = list(precedence)
        is_date = fields[time].dataType == DateType()
        time_micros = (
            F.unix_date(time).cast("long") * to_micros(DAY)
            if is_date
            else F.unix_micros(time)
        )
        self._period = floor_div(time_micros, to_micros(period)).alias("period")
        self._span = F.min(time_micros).alias("first"), F.max(time_micros).alias("last")
        log_schema = f"{_FOLDER_COLUMN} string, period bigint, first bigint, last bigint, rows bigint"
        self._log = UpsertTable(spark, f"{path}/log", log_schema, [_FOLDER_COLUMN])

    def next_version(self) -> int:
        """Return the version after the last committed one, or 0 for a new table."""
        return self._log.next_version()

    def read(
        self, before: int | None = None, dates_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the snapshot preceding version ``before``, pruned to the periods in ``dates_of``."""
        log = self._log.read(before)
        if dates_of is not None:
            log = log.join(
                dates_of.select(self._period).distinct(), "period", "left_semi"
            )
        return self._scan([entry[_FOLDER_COLUMN] for entry in log.collect()]).select(
            *self.columns
        )

    def upsert(
        self,
        updates: DataFrame,
        version: int,
        on_replace: Mapping[str, Column] | None = None,
    ) -> None:
        """Upsert ``updates`` as ``version``; a no-op if the table has already reached it.

        Rows that replace an existing row get the column values in ``on_replace``. Input that the
        caller has already materialized is not copied again.
        """
        next_version = self.next_version()
        if version < next_version:
            return
        if updates.columns != self.columns:
            updates = updates.select(*self.columns)
        log_entries, overlapping_folders = [], []
        if next_version:
            updates = materialize(updates)
            log_entries, overlapping_folders = self._folders_around(updates)
        conflicts, stale_folders = None, []
        if overlapping_folders:
            conflicts = self._clashes(updates, overlapping_folders)
            updates, stale_folders = run_concurrently(
                self.spark,
                partial(self._winners, updates, conflicts, on_replace or {}),
                lambda: conflicts.filter("_wins")
                .agg(F.collect_set(_FOLDER_COLUMN))
                .first()[0],
            )

        output_df = updates.withColumn("piece", self._piece(F.lit(0))).hint(
            "rebalance", "piece"
        )
        rewrite_plan = self._moves(log_entries, stale_folders)
        retired_entries = None
        if rewrite_plan:
            group_by_folder = F.map_from_arrays(
                F.lit(list(rewrite_plan)), F.lit(list(rewrite_plan.values()))
            )
            partition_col = self._piece(group_by_folder[F.col(_FOLDER_COLUMN)]).alias(
                "piece"
            )
            retained_df = self._scan(rewrite_plan).select(*self.columns, partition_col)
            if stale_folders:
                retained_df = sparse_join(retained_df, conflicts, self.keys).filter(
                    "_wins IS NOT TRUE"
                )
            output_df = output_df.union(retained_df.select(*self.columns, "piece"))
            retired_entries = self._log.read().filter(
                F.col(_FOLDER_COLUMN).isin(list(rewrite_plan))
            )
        self._log.upsert(self._write(output_df, version), version, retired_entries)

    def superseded_folders(self) -> DataFrame:
        """List each ``folder`` no longer needed for reads or for a retry of the last write."""
        retired_entries = self._log.retired(before=self.next_version() - 1)
        return retired_entries.select(
            F.concat(F.lit(f"{self.path}/"), _FOLDER_COLUMN).alias("folder")
        )

    def _folders_around(self, updates: DataFrame) -> tuple[list[Row], list[str]]:
        """Return the affected periods' log entries and the folders overlapping ``updates`` in time."""
        update_ranges = updates.groupBy(self._period).agg(
            F.struct(*self._span).alias("new")
        )
        log_entries = self._log.read().join(update_ranges, "period").collect()
        return log_entries, [
            entry[_FOLDER_COLUMN]
            for entry in log_entries
            if _ranges_overlap(entry, entry.new)
        ]

    def _clashes(self, updates: DataFrame, folders: Sequence[str]) -> DataFrame:
        """Return conflicting keys, with their folder and whether the update takes precedence."""
        existing_df = self._scan(folders)
        if not self.precedence:
            update_keys = updates.select(*self.keys).distinct()
            matched_df = sparse_join(
                existing_df.select(*self.keys, _FOLDER_COLUMN),
                update_keys,
                self.keys,
                "left_semi",
            )
            return materialize(matched_df.distinct().withColumn("_wins", F.lit(True)))
        precedence_key = F.struct(*self.precedence)
        existing_df = existing_df.select(
            *self.keys, _FOLDER_COLUMN, precedence_key.alias("_held")
        )
        matched_df = sparse_join(
            existing_df,
            updates.select(*self.keys, precedence_key.alias("_new")),
            self.keys,
            "inner",
        )
        return materialize(
            matched_df.select(
                *self.keys, _FOLDER_COLUMN, F.expr("_new > _held AS _wins")
            )
        )

    def _winners(
        self, updates: DataFrame, conflicts: DataFrame, on_replace: Mapping[str, Column]
    ) -> DataFrame:
        accepted_df = lookup_join(updates, conflicts, self.keys).filter(
            "_wins IS NOT FALSE"
        )
        for name, value in on_replace.items():
            accepted_df = accepted_df.withColumn(
                name, F.when(F.col("_wins"), value).otherwise(F.col(name))
            )
        return accepted_df.select(*self.columns)

    def _moves(
        self, log_entries: Sequence[Row], stale_folders: Collection[str]
    ) -> dict[str, int]:
        """Map each folder that needs rewriting or compaction to a 1-based output group ID."""
        folders_by_tier = defaultdict(list)
        for entry in log_entries:
            size_tier = (entry.rows.bit_length() - 1) // (
                self.folders_per_size.bit_length() - 1
            )
            folders_by_tier[entry.period, size_tier].append(entry[_FOLDER_COLUMN])
        compaction_groups = [
            names
            for names in folders_by_tier.values()
            if len(names) >= self.folders_per_size
        ]
        rewrite_groups = [[name] for name in stale_folders] + compaction_groups
        return {
            name: group_id
            for group_id, names in enumerate(rewrite_groups, 1)
            for name in names
        }

    def _piece(self, group_id: Column) -> Column:
        return F.concat_ws("_", self._period, group_id)

    def _write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` partitioned by ``piece``, and return a log entry for each new folder."""
        path = f"{self.path}/{version:010d}-{uuid.uuid4().hex}"
        df.sortWithinPartitions("piece", *self.keys).write.partitionBy("piece").parquet(
            path
        )
        folders = self._files([path]).groupBy(_FOLDER_COLUMN, self._period)
        return folders.agg(*self._span, F.count("*").alias("rows"))

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, f"{self.schema}, {_FOLDER_COLUMN} string")
        return self._files([f"{self.path}/{name}" for name in folders])

    def _files(self, paths: Sequence[str]) -> DataFrame:
        folder_col = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -3), "/", 2
        )
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df.select(*self.columns, folder_col.alias(_FOLDER_COLUMN))


def _ranges_overlap(left: Row, right: Row) -> bool:
    return left.first <= right.last and right.first <= left.last
