"""Incrementally maintained state for the robust forecast.

Each batch touches only its own records, the adjacent segments, a bounded lookback of earlier rows,
and its meters' aggregates. This works because segments only grow, so a usable row stays usable,
and because lags depend on neither the intervals nor the threshold. Older rows are read only to
train the tree models, or when late records invalidate an hour's latest feature row.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadloom.forecasting import running
from loadloom.forecasting.features import build_features_from_lagged, with_lags
from loadloom.forecasting.peak_model import ForecastSettings
from loadloom.functions.times import (
    DAY,
    HOUR,
    WEEK,
    floor_div,
    to_micros,
    floor_slot,
    slot_start,
    utc_hour,
)
from loadloom.operators.segments import (
    MAX_GAP,
    MIN_USABLE_ROWS,
    SEGMENT_SCHEMA,
    merge_spans,
    filter_readings_by_segments,
    filter_mergeable_segments,
    slot_spans,
    usable_segments,
)
from loadloom.operators.weather import with_latest_temperature
from loadloom.plans.ordered import (
    POSITION_TYPE,
    top_n_per_group,
    deduplicate_by_precedence,
)
from loadloom.plans.quantiles import (
    FREQUENCY_COLUMN,
    quantiles_from_counts,
    running_median,
    value_counts,
)
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize
from loadloom.schemas import HOURLY_LOAD, double_columns_ddl
from loadloom.sources.dated import DatedTable
from loadloom.sources.tables import Input, parquet_input
from loadloom.sources.versioned import UpsertTable

_RECORD_COLUMNS = [*HOURLY_LOAD.names, "since"]
_RECORD_FIELDS = "start_time timestamp, energy_import double, since bigint"
_SEGMENT_KEYS = ["meter_id", "segment_id"]


class SegmentBuffer:
    """Buffers records until their segment is long enough for training.

    A short segment's records are buffered in its own row of the ``segments`` table.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SEGMENT_SCHEMA}, waiting array<struct<{_RECORD_FIELDS}>>"
        self.segments = UpsertTable(spark, path, schema, ["meter_id", "first_time"])

    def usable_with(self, records: DataFrame, version: int) -> DataFrame:
        """Return the usable segments that ``records`` would create or extend, without writing."""
        return usable_segments(self._merge(records, version)[1])

    def admit(self, records: DataFrame, version: int) -> DataFrame:
        """Add records and return all newly usable ones; ``since`` is their first usable step."""
        stored, merged = self._merge(records, version)
        candidates = records.select(*_RECORD_COLUMNS).union(
            stored.select("meter_id", F.inline("waiting"))
        )
        segmented = materialize(filter_readings_by_segments(candidates, merged))
        is_short = F.col("segment_rows") < MIN_USABLE_ROWS
        buffers = materialize(
            segmented.groupBy(*_SEGMENT_KEYS).agg(
                F.collect_list(F.when(is_short, F.struct(*_RECORD_COLUMNS[1:]))).alias(
                    "waiting"
                ),
                (F.count("*") < F.max("segment_rows")).alias("was_usable"),
            )
        )
        self.segments.upsert(
            merged.join(buffers, _SEGMENT_KEYS, "left"), version, retired=stored
        )

        earliest_rows = top_n_per_group(
            segmented, _SEGMENT_KEYS, ["since"], MIN_USABLE_ROWS, "rank"
        )
        usable_since = F.max(
            F.when(F.col("rank") == MIN_USABLE_ROWS, F.col("since"))
        ).alias("opened")
        usable_steps = earliest_rows.groupBy(*_SEGMENT_KEYS).agg(usable_since)
        usable_steps = usable_steps.join(
            buffers.filter("was_usable"), _SEGMENT_KEYS, "left_anti"
        )
        usable = lookup_join(segmented.filter(~is_short), usable_steps, _SEGMENT_KEYS)
        return usable.withColumn("since", F.greatest("since", "opened")).select(
            *_RECORD_COLUMNS
        )

    def _merge(self, records: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the stored segments mergeable with ``records``, and the merged segments."""
        spans = materialize(slot_spans(records))
        stored = materialize(
            filter_mergeable_segments(self.segments.read(version), spans)
        )
        return stored, materialize(
            merge_spans(stored.drop("waiting").unionByName(spans))
        )


class ForecastState:
    """Maintains usable ``rows`` with lags, and each meter's hourly stats, loads and threshold.

    If ``meters`` and ``weather`` are paths, they are reloaded for every batch. A row's temperature
    lags reflect the data available when it was last rebuilt.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        meters: Input,
        weather: Input,
        settings: ForecastSettings,
    ):
        if settings.pooled:
            raise ValueError("a robust forecast needs each meter's own intervals")
        self.spark = spark
        self.meters = meters
        self.weather = weather
        self.settings = settings
        self.gate = SegmentBuffer(spark, f"{folder}/segments")
        self.rows = DatedTable(
            spark,
            f"{folder}/rows",
            f"meter_id string, {_RECORD_FIELDS}, {double_columns_ddl(settings.lags)}, place {POSITION_TYPE}",
            ["meter_id", "start_time"],
            "start_time",
            period=WEEK,
        )
        self.hours = UpsertTable(
            spark,
            f"{folder}/hours",
            running.hourly_stats_schema(settings.lags),
            running.HOUR_KEY,
            merges=running.HOURLY_STATS_MERGE_FUNCS,
        )
        self.loads = UpsertTable(
            spark,
            f"{folder}/loads",
            f"meter_id string, energy_import double, {FREQUENCY_COLUMN} bigint",
            ["meter_id", "energy_import"],
            merges={FREQUENCY_COLUMN: F.sum},
        )
        self.thresholds = UpsertTable(
            spark,
            f"{folder}/thresholds",
            "meter_id string, base_threshold double",
            ["meter_id"],
        )

    def next_version(self) -> int:
        """Return the version after the last one committed to all tables."""
        return self.thresholds.next_version()

    def add(self, records: DataFrame, steps: range, version: int) -> DataFrame:
        """Idempotently add records whose ``since`` step is within or before ``steps``.

        Returns all meters' forecasts for these steps; see :func:`running.build_running_forecasts`.
        ``is_renewed`` is false for forecasts carried over from earlier steps.
        """
        clamped_since = F.greatest("since", F.lit(steps.start))
        usable = materialize(
            self.gate.admit(records, version).withColumn("since", clamped_since)
        )
        rebuilt = materialize(self._rebuilt_rows(usable, version))
        self.rows.upsert(rebuilt, version)

        lagged = rebuilt.withColumn("since", clamped_since)
        stats = materialize(
            running.aggregate_hourly_stats(usable, lagged, self.settings.lags, version)
        )
        stats = self._with_withdrawals(stats, rebuilt, steps.start, version)
        self.hours.upsert(self.hours.merged(stats), version)
        thresholds = materialize(self._medians(usable, steps, version))
        self.thresholds.upsert(
            deduplicate_by_precedence(thresholds, ["meter_id"], ["since"]), version
        )

        def union_with_stored(table: UpsertTable, changes: DataFrame) -> DataFrame:
            return (
                table.read(version)
                .select("*", _since_column(steps.start - 1))
                .unionByName(changes)
            )

        forecasts = running.build_running_forecasts(
            union_with_stored(self.hours, stats),
            union_with_stored(self.thresholds, thresholds),
            self.settings.day_end,
        )
        is_renewed = F.col("since") >= steps.start
        return running.clip_to_steps(
            forecasts.withColumn("is_renewed", is_renewed), steps
        )

    def features(self, intervals: DataFrame, step: int) -> DataFrame:
        """Build the training table for ``intervals`` from the rows usable as of ``step``."""
        usable = self.rows.read().filter(F.col("since") <= step).drop("since")
        return build_features_from_lagged(usable, intervals, self.settings.lags)

    def _rebuilt_rows(self, usable: DataFrame, version: int) -> DataFrame:
        """Recompute lag features from each meter's earliest new row onward."""
        new_rows = usable.filter(utc_hour("start_time") < self.settings.day_end)
        starts = materialize(
            new_rows.groupBy("meter_id").agg(F.min("start_time").alias("from_time"))
        )
        spans = materialize(self._spans_to_read(starts, version))
        days = F.explode(
            F.sequence(floor_slot("first_time", DAY), floor_slot("last_time", DAY))
        )
        dates = spans.select(days.alias("day")).select(
            slot_start("day", DAY).alias("start_time")
        )
        lookback = spans.groupBy("meter_id").agg(F.min("first_time").alias("from_time"))

        def filter_from(df: DataFrame, lower_bounds: DataFrame) -> DataFrame:
            is_in_range = F.col("start_time") >= F.col("from_time")
            return lookup_join(df, lower_bounds, ["meter_id"], "left_semi", is_in_range)

        stored = filter_from(
            self.rows.read(version, dates_of=dates).select(*_RECORD_COLUMNS), lookback
        )
        with_weather = with_latest_temperature(
            materialize(stored.union(new_rows)),
            parquet_input(self.spark, self.meters, "meters"),
            parquet_input(self.spark, self.weather, "weather_readings"),
        )
        lagged = with_lags(with_weather.drop("observed_at"), self.settings.lags)
        return filter_from(lagged, starts).select(*self.rows.columns)

    def _with_withdrawals(
        self, stats: DataFrame, rebuilt: DataFrame, step: int, version: int
    ) -> DataFrame:
        """Add a retraction for each hour whose ``latest`` row was rebuilt and now has a null lag.

        A late record shifts the lags of all later rows and may introduce a null. An affected hour
        falls back to its last complete row before the rebuilt range, or to none if there is none.
        """
        keys, lags = running.HOUR_KEY, self.settings.lags
        starts = rebuilt.groupBy("meter_id").agg(F.min("start_time").alias("from_time"))
        refreshed = stats.filter((F.col("since") == step) & F.col("latest").isNotNull())
        stale = materialize(
            self.hours.read(version)
            .join(starts, "meter_id")
            .filter(F.col("latest.row.start_time") >= F.col("from_time"))
            .join(refreshed, keys, "left_anti")
            .select(*keys, "from_time")
        )
        if stale.isEmpty():
            return stats
        complete = self.rows.read(version).dropna(subset=list(lags))
        by_hour = complete.withColumn("hour_of_day", utc_hour("start_time"))
        is_unaffected = F.col("start_time") < F.col("from_time")
        fallback_rows = lookup_join(by_hour, stale, keys, "left_semi", is_unaffected)
        retractions = (
            fallback_rows.unionByName(stale, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(running.latest_row_agg(lags, version), _since_column(step))
        )
        return stats.unionByName(materialize(retractions), allowMissingColumns=True)

    def _spans_to_read(self, starts: DataFrame, version: int) -> DataFrame:
        """Return usable spans from ``from_time`` onward, plus enough lookback for the longest lag.

        Gaps within a segment are bounded, so each full day has a guaranteed minimum row count.
        """
        rows_per_day = max(self.settings.day_end * HOUR // MAX_GAP - 1, 0)
        max_lag = max(lag.rows for lag in self.settings.lags.values())
        first = F.unix_micros("first_time")
        end = F.unix_micros(F.least("last_time", "from_time"))
        min_rows = (
            F.greatest(floor_div(end - first, to_micros(DAY)), F.lit(0)) * rows_per_day
        )
        newest_first = Window.partitionBy("meter_id").orderBy(F.desc("first_time"))
        rows_needed = max_lag - (F.sum(min_rows).over(newest_first) - min_rows)
        days = F.ceil(F.try_divide("lacking", F.lit(rows_per_day)))
        start = F.timestamp_micros(F.greatest(first, end - days * to_micros(DAY)))
        return (
            usable_segments(self.gate.segments.read(version + 1))
            .join(starts, "meter_id")
            .withColumn("lacking", rows_needed)
            .filter(F.col("lacking") > 0)
            .withColumn("first_time", start)
        )

    def _medians(self, usable: DataFrame, steps: range, version: int) -> DataFrame:
        """Update the load value counts and return each affected meter's exact median per step."""
        counts = value_counts(usable, ["meter_id", "since"], "energy_import")
        self.loads.upsert(self.loads.merged(counts), version)
        meters = counts.select("meter_id").distinct()
        stored = lookup_join(
            self.loads.read(version), meters, ["meter_id"], "left_semi"
        )
        counts = materialize(
            stored.select("*", _since_column(steps.start)).unionByName(counts)
        )
        if len(steps) > 1:
            return running_median(
                counts, ["meter_id"], "since", "energy_import", "base_threshold"
            )
        quantiles = {"base_threshold": 0.5}
        return quantiles_from_counts(
            counts, ["meter_id", "since"], "energy_import", quantiles
        )


def _since_column(step: int) -> Column:
    return F.lit(step).cast("long").alias("since")
