"""Two studies that predict the daily peak from lagged daily features and temperature.

The *day-ahead* study uses the peak load of each day's normalized hourly profile. The *multiscale*
study uses the morphological modes of its quarter-hour load. Lags count a meter's usable days, not
calendar days, so the window partitions hold one row per meter and date.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta
from math import ceil, nan
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.forecasting.forest import (
    DEEP_FOREST,
    ForestSettings,
    with_forest_predictions,
)
from loadloom.forecasting.training import feature_vector, build_training_set
from loadloom.functions.numbers import clamp
from loadloom.functions.times import HOUR, QUARTER_HOUR
from loadloom.operators.coverage import COMPLETE_DAY_ROWS
from loadloom.operators.daily_shapes import (
    filter_complete_profiles,
    decompose,
    aggregate_by_day,
    normalize,
)
from loadloom.operators.modes import morphological_modes
from loadloom.operators.resampling import slot_means
from loadloom.operators.weather import with_hourly_temperature
from loadloom.plans.ordered import with_row_number
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize

LAG_DAYS = (1, 2, 7)
HOLDOUT_DIVISOR = 5

_DAY_KEY = ["meter_id", "reading_date"]
_BRANCHES = ("pos1", "pos2", "pos3", "neg1", "neg2", "neg3")


class Target(NamedTuple):
    """Names of a label column and its prediction column."""

    actual: str
    predicted: str


@dataclass(frozen=True)
class DailyStudy:
    """Study configuration. ``describe`` builds daily features from slots of length ``step``."""

    name: str
    step: timedelta
    describe: Callable[[DataFrame], DataFrame]
    features: tuple[str, ...]
    targets: Mapping[str, Target]
    seed: int

    def slots(self, readings: DataFrame) -> DataFrame:
        """Resample minute readings that include ``air_temperature`` to per-slot means."""
        return slot_means(readings, self.step, ["active_power_w", "air_temperature"])

    def slots_with_weather(
        self, readings: DataFrame, meters: DataFrame, weather: DataFrame
    ) -> DataFrame:
        """Resample readings, then join temperature. Aggregating first shuffles far fewer rows."""
        slots = slot_means(readings, self.step, ["active_power_w"])
        return with_hourly_temperature(slots, meters, weather, "slot_start").drop(
            "weather_hour"
        )


def day_ahead_features(hours: DataFrame) -> DataFrame:
    """Compute the peak load, peak hour, lagged peak loads and temperature for each complete day.

    Temperature is averaged per date, over the hourly rows of all meters complete on that date.
    """
    temp_aggs = F.sum("air_temperature").alias("degrees"), F.count(
        "air_temperature"
    ).alias("hours")
    daily_df = materialize(aggregate_by_day(hours, *temp_aggs))
    temperatures = (
        daily_df.filter(F.col("reading_count") >= COMPLETE_DAY_ROWS)
        .groupBy("reading_date")
        .agg(F.try_divide(F.sum("degrees"), F.sum("hours")).alias("air_temperature"))
    )
    peaks = decompose(normalize(filter_complete_profiles(daily_df))).drop(
        "total_base_load"
    )
    return lookup_join(
        _with_lags(peaks, "total_peak_load", "peak"), temperatures, ["reading_date"]
    )


def multiscale_features(quarter_hours: DataFrame) -> DataFrame:
    """Compute branch maxima ``c0`` to ``c5``, peak time and temperature for each complete day."""

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    peak = F.coalesce(F.array_max(F.array_remove("slot_power", nan)), F.lit(nan))
    peak_slot = F.element_at(
        "slot_index", F.array_position("slot_power", peak).cast("int")
    )
    temperatures = F.col("air_temperature")
    modes = morphological_modes(quarter_hours, per_day=True)
    daily_df = modes.withColumn(
        "air_temperature", F.array_compact(temperatures)
    ).select(
        *_DAY_KEY,
        *[F.array_max(branch).alias(f"c{i}") for i, branch in enumerate(_BRANCHES)],
        array_sum(F.col(_BRANCHES[-1])).alias("base_sum"),
        (peak_slot * (QUARTER_HOUR / HOUR)).alias("peak_hr"),
        F.try_divide(array_sum(temperatures), F.size(temperatures)).alias("mean_temp"),
    )
    return _with_lags(daily_df, "c0", "c0")


DAY_AHEAD = DailyStudy(
    name="day_ahead",
    step=HOUR,
    describe=day_ahead_features,
    features=("lag1_peak", "lag2_peak", "lag7_peak", "air_temperature"),
    targets={
        "size": Target("total_peak_load", "predicted_peak_load"),
        "timing": Target("peak_load_hour", "predicted_peak_hour"),
    },
    seed=42,
)
MULTISCALE = DailyStudy(
    name="multiscale",
    step=QUARTER_HOUR,
    describe=multiscale_features,
    features=("lag1_c0", "lag2_c0", "lag7_c0", "mean_temp"),
    targets={
        "size": Target("c0", "predicted_c0"),
        "timing": Target("peak_hr", "predicted_peak_hr"),
    },
    seed=0,
)
STUDIES = {study.name: study for study in (DAY_AHEAD, MULTISCALE)}


def fit_and_predict(
    study: DailyStudy,
    daily_df: DataFrame,
    chronological: bool = False,
    settings: ForestSettings = DEEP_FOREST,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Drop days with nulls, train a random forest per target on an 80/20 split, and score both sets.

    ``is_test`` marks the 20% holdout: the first rows ordered by a seeded hash of meter and date,
    or the latest dates if ``chronological`` is set. If ``checkpoint_dir`` is given, the trees are
    saved there so that an interrupted run can be resumed.
    """
    split_hash = F.xxhash64(*_DAY_KEY, F.lit(study.seed))
    order_by = [F.desc("reading_date") if chronological else split_hash, *_DAY_KEY]
    numbered = with_row_number(materialize(daily_df.dropna()), [], order_by, "draw")
    row_count = numbered.count()
    test_count = min(ceil(row_count / HOLDOUT_DIVISOR), row_count - 1)
    split_df = materialize(numbered.withColumn("is_test", F.col("draw") <= test_count))

    label_cols, prediction_cols = zip(*study.targets.values())
    if row_count == 0:
        scored = split_df.withColumns(
            {name: F.lit(None).cast("double") for name in prediction_cols}
        )
    else:
        scored = _with_predictions(
            study, split_df, row_count - test_count, settings, checkpoint_dir
        )
    return scored.select(*_DAY_KEY, *label_cols, "is_test", *prediction_cols)


def _with_predictions(
    study: DailyStudy,
    df: DataFrame,
    train_count: int,
    settings: ForestSettings,
    checkpoint_dir: str | None,
) -> DataFrame:
    targets = dict(study.targets.values())
    train_df = df.filter(~F.col("is_test")).select(*_DAY_KEY, *study.features, *targets)
    training_set = build_training_set(
        train_df, study.features, list(targets), train_count
    )
    features = df.withColumn("features", feature_vector(study.features))
    scored = with_forest_predictions(
        features, training_set, targets, settings, study.seed, checkpoint_dir
    )
    # A forest averages its labels, so only rounding error can push a prediction out of their range.
    ranges = train_df.agg(
        *[F.array(F.min(name), F.max(name)).alias(name) for name in targets]
    ).first()
    clamped_cols = {
        name: clamp(name, *ranges[label]) for label, name in targets.items()
    }
    return scored.withColumns(clamped_cols)


def _with_lags(daily_df: DataFrame, column: str, suffix: str) -> DataFrame:
    window = Window.partitionBy("meter_id").orderBy("reading_date")
    return daily_df.withColumns(
        {f"lag{n}_{suffix}": F.lag(column, n).over(window) for n in LAG_DAYS}
    )
