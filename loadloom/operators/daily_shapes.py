"""Daily load profiles (24 hourly means per complete day), their extrema, and base and peak load."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.functions.times import HOUR, floor_div, utc_date, utc_hour
from loadloom.operators.coverage import COMPLETE_DAY_ROWS
from loadloom.operators.resampling import slot_means
from loadloom.schemas import MINUTE_POWER

HOURS = range(24)
# Round normalized means before comparing them, so results do not depend on summation order.
COMPARISON_DECIMALS = 9


def aggregate_by_day(hourly_means: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate hourly :func:`slot_means` into one row per meter and date.

    Each row has the ``reading_count``, a ``profile`` of 24 mean power values (null for hours
    without data), and any ``extra_aggs`` computed over the hourly rows.
    """
    hour = utc_hour("slot_start")
    power = F.col(MINUTE_POWER.value)
    return (
        hourly_means.withColumn("hour", hour)
        .groupBy("meter_id", utc_date("slot_start").alias("reading_date"))
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.array(*[F.max(F.when(F.col("hour") == h, power)) for h in HOURS]).alias(
                "profile"
            ),
            *extra_aggs,
        )
    )


def filter_complete_profiles(
    daily_df: DataFrame, min_rows: int = COMPLETE_DAY_ROWS
) -> DataFrame:
    """Keep :func:`aggregate_by_day` rows with at least ``min_rows`` readings and any non-null power."""
    is_valid = (F.col("reading_count") >= min_rows) & F.array_max("profile").isNotNull()
    return daily_df.filter(is_valid).select("meter_id", "reading_date", "profile")


def daily_profiles(readings: DataFrame, min_rows: int = COMPLETE_DAY_ROWS) -> DataFrame:
    """Build a ``profile`` for each meter and complete UTC date from minute readings."""
    hourly_means = slot_means(readings, HOUR, [MINUTE_POWER.value])
    return filter_complete_profiles(aggregate_by_day(hourly_means), min_rows)


def as_hour_columns(profiles: DataFrame) -> DataFrame:
    """Expand the ``profile`` array into columns ``hour_0`` to ``hour_23``."""
    return profiles.withColumns({f"hour_{h}": F.col("profile")[h] for h in HOURS}).drop(
        "profile"
    )


def normalize(profiles: DataFrame) -> DataFrame:
    """Divide each profile by its maximum, leaving it unchanged if the maximum is not positive."""
    max_power = F.array_max("profile")
    return (
        profiles.withColumn("_scale", F.when(max_power > 0, max_power).otherwise(1.0))
        .withColumn(
            "profile", F.transform("profile", lambda power: power / F.col("_scale"))
        )
        .drop("_scale")
    )


def decompose(normalized: DataFrame) -> DataFrame:
    """Split each profile at its median into ``total_base_load`` and ``total_peak_load``.

    ``peak_load_hour`` is the first hour at the maximum, or 0 if no hour exceeds the median. All
    three columns are null if the profile has a missing hour.
    """
    profile = F.col("profile")
    median = F.col("_median")
    max_power = F.array_max("profile")
    sorted_profile = F.array_sort(profile)
    base_load = F.aggregate(
        profile, F.lit(0.0), lambda acc, x: acc + F.least(x, median)
    )
    peak_load = F.aggregate(
        profile, F.lit(0.0), lambda acc, x: acc + (x - F.least(x, median))
    )
    peak_hour = (
        F.when(max_power > median, F.array_position(profile, max_power) - 1)
        .otherwise(0)
        .cast("int")
    )
    has_all_hours = F.forall(profile, F.isnotnull)
    return normalized.withColumn(
        "_median", (sorted_profile[11] + sorted_profile[12]) / 2
    ).select(
        "meter_id",
        "reading_date",
        F.when(has_all_hours, base_load).alias("total_base_load"),
        F.when(has_all_hours, peak_load).alias("total_peak_load"),
        F.when(has_all_hours, peak_hour).alias("peak_load_hour"),
    )


def mean_profile(normalized: DataFrame) -> DataFrame:
    """Average each meter's profiles by hour of day, ignoring nulls."""
    return (
        normalized.select(
            "meter_id", F.posexplode_outer("profile").alias("hour_of_day", "value")
        )
        .filter(F.col("value").isNotNull())
        .groupBy("meter_id", "hour_of_day")
        .agg(F.avg("value").alias("mean_normalized"))
    )


def with_extrema(mean_profiles: DataFrame) -> DataFrame:
    """Label each hour of a :func:`mean_profile` as ``peak``, ``valley`` or ``none``.

    A plateau is labeled once, at its midpoint. An extremum needs a neighbour on both sides, with
    no wraparound at midnight. Window partitions hold at most 24 rows per meter.
    """
    hour = F.col("hour_of_day")
    level = F.col("_level")
    hour_window = Window.partitionBy("meter_id").orderBy(hour)
    run_window = Window.partitionBy("meter_id", "_run")
    runs = (
        mean_profiles.withColumn(
            "_level", F.round("mean_normalized", COMPARISON_DECIMALS)
        )
        .withColumn("_before", F.max(level).over(hour_window.rangeBetween(-1, -1)))
        .withColumn("_after", F.max(level).over(hour_window.rangeBetween(1, 1)))
        .withColumn(
            "_run", F.count_if(~level.eqNullSafe(F.col("_before"))).over(hour_window)
        )
    )
    prev_level = F.min_by("_before", hour).over(run_window)
    next_level = F.max_by("_after", hour).over(run_window)
    is_midpoint = hour == floor_div(
        F.min(hour).over(run_window) + F.max(hour).over(run_window), 2
    )
    extremum = (
        F.when(is_midpoint & (prev_level < level) & (next_level < level), "peak")
        .when(is_midpoint & (prev_level > level) & (next_level > level), "valley")
        .otherwise("none")
    )
    return runs.select(*mean_profiles.columns, extremum.alias("extremum"))
