"""Outlier detection using rolling statistics and quantile thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from loadloom.functions.numbers import exceeds, percentage
from loadloom.functions.times import DAY, day_type, floor_slot, utc_date, utc_hour
from loadloom.operators.distribution import SKETCH_ACCURACY
from loadloom.plans.ordered import top_n_per_group, with_lookback
from loadloom.plans.quantiles import quantiles_from_counts, value_counts, with_quantile
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize
from loadloom.schemas import FLEET_ID, MINUTE_POWER, SeriesColumns

# Maps each outlier type to its flag column.
FLAGS = {
    "sigma": "is_sigma_outlier",
    "mild": "is_mild",
    "extreme": "is_extreme",
    "increase": "is_rapid_increase",
    "change": "is_rapid_change",
}
RAPID_CHANGE_QUANTILE = 0.99


@dataclass(frozen=True)
class OutlierRules:
    """Window sizes in rows, and thresholds in sample standard deviations above the window mean.

    The rolling window includes the current row. The tier window excludes it by default, because
    no value in a sample of five can be two standard deviations above that sample's mean.
    """

    rolling_rows: int = 30
    rolling_sigmas: float = 3.0
    tier_rows: int = 5
    tier_includes_reading: bool = False
    mild_sigmas: float = 2.0
    extreme_sigmas: float = 3.0


DEFAULT_RULES = OutlierRules()


def with_rolling_flags(
    readings: DataFrame,
    rules: OutlierRules = DEFAULT_RULES,
    series: SeriesColumns = MINUTE_POWER,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flag outliers using trailing row-based windows that span time gaps and day boundaries.

    Adds ``rolling_mean``, ``upper_bound`` and ``is_sigma_outlier``; ``mild_bound``,
    ``extreme_bound``, ``is_mild`` and ``is_extreme``; and ``power_change`` since the previous row.
    All share a single shuffle, and Spark prunes any that are not selected. Extra input columns
    are passed through only if listed in ``keep``.
    """
    key, time, value = series.names

    def build_window_stats(window: WindowSpec) -> dict[str, Column]:
        rolling_frame = window.rowsBetween(1 - rules.rolling_rows, 0)
        tier_end = 0 if rules.tier_includes_reading else -1
        tier_frame = window.rowsBetween(tier_end + 1 - rules.tier_rows, tier_end)

        def compute_bound(frame: WindowSpec, sigmas: float) -> Column:
            return F.avg(value).over(frame) + sigmas * F.stddev_samp(value).over(frame)

        return {
            "rolling_mean": F.avg(value).over(rolling_frame),
            "upper_bound": compute_bound(rolling_frame, rules.rolling_sigmas),
            "mild_bound": compute_bound(tier_frame, rules.mild_sigmas),
            "extreme_bound": compute_bound(tier_frame, rules.extreme_sigmas),
            "power_change": F.col(value) - F.lag(value).over(window),
        }

    return with_lookback(
        series.points(readings, *keep),
        key,
        [time, value],
        period=floor_slot(time, DAY),
        rows=max(rules.rolling_rows - 1, rules.tier_rows),
        columns=build_window_stats,
    ).withColumns(
        {
            "is_sigma_outlier": exceeds(value, "upper_bound"),
            "is_mild": exceeds(value, "mild_bound"),
            "is_extreme": exceeds(value, "extreme_bound"),
        }
    )


def with_change_flags(
    flagged: DataFrame,
    level: float = RAPID_CHANGE_QUANTILE,
    key: str = MINUTE_POWER.key,
) -> DataFrame:
    """Flag power changes above the meter's exact quantile in :func:`with_rolling_flags` output.

    ``is_rapid_increase`` compares the signed change with ``increase_threshold``, and
    ``is_rapid_change`` compares the absolute change with ``change_threshold``. The input is
    materialized to avoid recomputing its window functions, so pass only the required columns.
    """
    change = "power_change"
    flagged = materialize(flagged)
    signed = value_counts(flagged, [key], change).withColumn(
        "kind", F.lit("increase_threshold")
    )
    absolute = signed.withColumns(
        {change: F.abs(change), "kind": F.lit("change_threshold")}
    )
    thresholds = (
        quantiles_from_counts(
            signed.unionByName(absolute), [key, "kind"], change, {"bound": level}
        )
        .groupBy(key)
        .pivot("kind", ["increase_threshold", "change_threshold"])
        .max("bound")
    )
    return lookup_join(flagged, thresholds, [key]).withColumns(
        {
            "is_rapid_increase": exceeds(change, "increase_threshold"),
            "is_rapid_change": exceeds(F.abs(change), "change_threshold"),
        }
    )


def estimated_change_thresholds(
    flagged: DataFrame,
    level: float = RAPID_CHANGE_QUANTILE,
    key: str = MINUTE_POWER.key,
) -> DataFrame:
    """Return each meter's approximate rapid-change threshold and the exact count above it."""
    changes = materialize(
        flagged.select(key, F.abs("power_change").alias("size")).dropna()
    )
    estimates = changes.groupBy(key).agg(
        F.percentile_approx("size", level, SKETCH_ACCURACY).alias("estimate")
    )
    return (
        lookup_join(changes, estimates, [key])
        .groupBy(key)
        .agg(
            F.count("*").alias("change_count"),
            F.max("estimate").alias("threshold_estimate"),
            F.count_if(F.col("size") > F.col("estimate")).alias("rapid_count"),
        )
    )


def above_daily_percentile(
    readings: DataFrame, level: float = 0.95, series: SeriesColumns = MINUTE_POWER
) -> DataFrame:
    """Return readings above ``day_threshold``, the exact quantile per meter and UTC date."""
    key, time, value = series.names
    points = series.points(readings).select(
        key, utc_date(time).alias("reading_date"), time, value
    )
    with_threshold = with_quantile(
        points, [key, "reading_date"], value, level, "day_threshold"
    )
    return with_threshold.filter(exceeds(value, "day_threshold"))


def outlier_counts(
    flagged: DataFrame, series: SeriesColumns = MINUTE_POWER
) -> DataFrame:
    """Compute per-meter counts and percentages for each of the :data:`FLAGS`.

    Results are grouped by hour, by day type, by both and overall. Hour -1 and day type ``All``
    mark rolled-up dimensions.
    """
    key, time, _ = series.names
    count_cols = ["reading_count", *[f"{kind}_count" for kind in FLAGS]]
    base_counts = flagged.groupBy(
        key,
        utc_hour(time).alias("hour_of_day"),
        day_type(utc_date(time)).alias("day_type"),
    ).agg(
        F.count("*").alias("reading_count"),
        *[F.count_if(flag).alias(f"{kind}_count") for kind, flag in FLAGS.items()],
    )
    groupings = [
        [key, "hour_of_day", "day_type"],
        [key, "hour_of_day"],
        [key, "day_type"],
        [key],
    ]
    rates = {
        f"{kind}_percentage": percentage(f"{kind}_count", "reading_count")
        for kind in FLAGS
    }
    return (
        base_counts.groupingSets(groupings, *groupings[0])
        .agg(*[F.sum(name).alias(name) for name in count_cols])
        .fillna({"hour_of_day": -1, "day_type": "All"})
        .withColumns(rates)
    )


def top_outlier_days(
    flagged: DataFrame,
    meter_limit: int = 3,
    fleet_limit: int = 5,
    series: SeriesColumns = MINUTE_POWER,
) -> DataFrame:
    """Return the top dates by mild outlier count per meter and sigma outlier count fleet-wide."""
    key = series.key
    meter_days = materialize(
        flagged.groupBy(key, utc_date(series.time).alias("reading_date")).agg(
            F.count_if("is_mild").alias("mild"),
            F.count_if("is_sigma_outlier").alias("sigma"),
        )
    )
    fleet_days = (
        meter_days.filter(F.col("sigma") > 0)
        .groupBy("reading_date")
        .agg(F.sum("sigma").alias("sigma"))
        .withColumn(key, F.lit(FLEET_ID))
    )

    def rank_days(
        daily_counts: DataFrame, scope: str, count_col: str, limit: int
    ) -> DataFrame:
        order_by = [F.desc(count_col), "reading_date"]
        return top_n_per_group(daily_counts, [key], order_by, limit, "day_rank").select(
            F.lit(scope).alias("report_scope"),
            key,
            "day_rank",
            "reading_date",
            F.col(count_col).alias("outlier_count"),
        )

    return rank_days(meter_days, "meter", "mild", meter_limit).unionByName(
        rank_days(fleet_days, "fleet", "sigma", fleet_limit)
    )
