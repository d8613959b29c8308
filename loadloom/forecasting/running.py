"""Incremental forecasts after each new record, computed from running aggregates per hour of day.

Time advances in numbered steps, and ``since`` is the step at which a row takes effect. Load valleys
and the statistical fallback are derived from 24 hourly aggregates per meter, so they can be updated
at every step without rescanning the history. Window partitions hold one row per step and hour of
day, regardless of how often a meter reports.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.forecasting.peak_model import PeakModel
from loadloom.functions.columns import alias_columns
from loadloom.functions.numbers import peak_sort_key, positive_part
from loadloom.functions.times import utc_hour
from loadloom.operators.intervals import interval_bounds
from loadloom.operators.profiles import COMPARISON_DECIMALS
from loadloom.plans.skew import lookup_join
from loadloom.schemas import double_columns_ddl

HOUR_KEY = ["meter_id", "hour_of_day"]
# Aggregate function per column for merging stats of the same meter and hour of day.
HOURLY_STATS_MERGE_FUNCS = {
    "loads": F.sum,
    "total": F.sum,
    "lowest": F.min,
    "peak": F.min,
    "as_of": F.max,
    "latest": F.max,
}


def hourly_stats_schema(lags: Collection[str]) -> str:
    """Return the DDL schema of :func:`aggregate_hourly_stats`, without the ``since`` column."""
    return (
        "meter_id string, hour_of_day int, loads bigint, total double, lowest double, "
        "peak struct<depth: double, time: timestamp>, as_of timestamp, "
        f"latest struct<built: bigint, row: struct<start_time timestamp, {double_columns_ddl(lags)}>>"
    )


def aggregate_hourly_stats(
    readings: DataFrame, lagged: DataFrame, lags: Collection[str], version: int
) -> DataFrame:
    """Aggregate new readings by meter, hour of day and step.

    ``latest`` holds the last row of ``lagged`` with no missing lags. When stats are merged, the
    row built with the higher ``version`` takes precedence.
    """
    keys = "meter_id", utc_hour("start_time").alias("hour_of_day"), "since"
    load_stats = readings.groupBy(*keys).agg(
        F.count("energy_import").alias("loads"),
        F.sum("energy_import").alias("total"),
        F.min("energy_import").alias("lowest"),
        F.min(peak_sort_key("energy_import", "start_time")).alias("peak"),
        F.max("start_time").alias("as_of"),
    )
    latest_lags = (
        lagged.dropna(subset=list(lags))
        .groupBy(*keys)
        .agg(latest_row_agg(lags, version))
    )
    return load_stats.join(latest_lags, [*HOUR_KEY, "since"], "full")


def latest_row_agg(lags: Collection[str], version: int) -> Column:
    """Aggregate lagged rows into ``latest``. Its ``row`` is null if every ``place`` is null."""
    row = F.max_by(F.struct("start_time", *lags), "place").alias("row")
    return F.struct(F.lit(version).cast("long").alias("built"), row).alias("latest")


def build_running_forecasts(
    hourly_stats: DataFrame, thresholds: DataFrame, day_end: int
) -> DataFrame:
    """Compute the whole day's intervals and their fallback forecasts for each meter and step.

    Each forecast is valid from ``since`` up to ``until``, the meter's next step, which is null
    for the last step. ``latest`` is the interval's latest feature row, if any.
    """
    hour_window = Window.partitionBy(*HOUR_KEY).orderBy("since")
    running_aggs = {
        name: merge(name).over(hour_window)
        for name, merge in HOURLY_STATS_MERGE_FUNCS.items()
    }
    mean = F.round(F.try_divide("total", "loads"), COMPARISON_DECIMALS).alias("mean")
    stats = F.struct(
        "loads", "total", "lowest", "peak", F.col("latest.row").alias("latest"), mean
    )

    meter_window = Window.partitionBy("meter_id").orderBy("since", "hour_of_day")
    running_window = meter_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stats_by_hour = [
        F.when(F.col("hour_of_day") == hour, F.col("tally")) for hour in range(24)
    ]
    profile = F.array(
        *[F.last(col, ignorenulls=True).over(running_window) for col in stats_by_hour]
    )
    profiles = (
        hourly_stats.join(thresholds, ["meter_id", "since"], "left")
        .repartition("meter_id")
        .withColumns(running_aggs)
        .withColumn("tally", stats)
        .select(
            "meter_id",
            "since",
            F.lead("since").over(meter_window).alias("until"),
            F.max("as_of").over(running_window).alias("as_of"),
            F.last("base_threshold", ignorenulls=True)
            .over(running_window)
            .alias("base_threshold"),
            profile.alias("day"),
        )
        .filter(~F.col("until").eqNullSafe(F.col("since")))
    )
    return _explode_intervals(profiles, day_end)


def clip_to_steps(forecasts: DataFrame, steps: range) -> DataFrame:
    """Keep the forecasts whose validity range overlaps ``steps``, clipped to the overlap."""
    since = F.greatest("since", F.lit(steps.start))
    until = F.least("until", F.lit(steps.stop))
    # Also filter on literal bounds so that predicate pushdown can skip pages.
    ends_after_start = F.col("until").isNull() | (F.col("until") > steps.start)
    overlapping = forecasts.filter((F.col("since") < steps.stop) & ends_after_start)
    return overlapping.filter(since < until).withColumns(
        {"since": since, "until": until}
    )


def with_model_predictions(forecasts: DataFrame, model: PeakModel | None) -> DataFrame:
    """Replace fallback forecasts with ``high``-reliability model predictions where available.

    A model applies to an interval only while its bounds match those at training time. It predicts
    the excess over the training-time threshold, which is rebased to the current threshold.
    """
    if model is None or not model.regressors:
        return forecasts
    join_keys = ["meter_id", "start_hour", "end_hour"]
    fitted = F.struct("interval_index", "base_threshold").alias("fitted")
    joined = lookup_join(
        forecasts, model.modelled_intervals().select(*join_keys, fitted), join_keys
    )
    is_scorable = F.col("fitted").isNotNull() & F.col("latest").isNotNull()
    fallback_struct = F.struct(*forecasts.columns).alias("outlook")
    features = joined.filter(is_scorable).select(
        "meter_id", "fitted.*", "latest.*", fallback_struct
    )
    scored = model.score(features)

    threshold = F.col("outlook.base_threshold")
    amount = positive_part(
        F.col("predicted_amount") + (F.col("base_threshold") - threshold)
    )
    columns = {name: F.col("outlook")[name] for name in forecasts.columns} | {
        "predicted_amount": amount,
        "predicted_hour": F.col("predicted_hour"),
        "total_predicted_peak": threshold + amount,
        "reliability": F.lit("high"),
    }
    return scored.select(*alias_columns(columns)).union(
        joined.filter(~is_scorable).select(*columns)
    )


def _explode_intervals(profiles: DataFrame, day_end: int) -> DataFrame:
    profile = F.col("day")
    hourly_stats = F.col("interval.hours")

    def with_hourly_stats(bounds: Column) -> Column:
        start = bounds["start_hour"] + 1
        length = bounds["end_hour"] - bounds["start_hour"]
        return bounds.withField("hours", F.slice(profile, start, length))

    def sum_field(name: str) -> Column:
        return F.aggregate(
            hourly_stats[name], F.lit(0.0), lambda acc, x: acc + F.zeroifnull(x)
        )

    intervals = F.transform(
        interval_bounds(lambda hour: profile[hour]["mean"], day_end), with_hourly_stats
    )
    peak = F.array_min(hourly_stats["peak"])
    min_load = F.array_min(hourly_stats["lowest"])
    mean_load = F.try_divide(sum_field("total"), sum_field("loads"))
    return (
        profiles.select(
            "*", F.posexplode(intervals).alias("interval_index", "interval")
        )
        .withColumn(
            "mean", F.when(min_load == -peak["depth"], min_load).otherwise(mean_load)
        )
        .filter(min_load.isNotNull())
        .select(
            *["meter_id", "interval_index", "interval.start_hour", "interval.end_hour"],
            *["since", "until", "as_of", "base_threshold"],
            positive_part(F.col("mean") - F.col("base_threshold")).alias(
                "predicted_amount"
            ),
            utc_hour(peak["time"]).cast("double").alias("predicted_hour"),
            F.col("mean").alias("total_predicted_peak"),
            F.lit("low").alias("reliability"),
            F.array_max(hourly_stats["latest"]).alias("latest"),
        )
    )
