"""Variability statistics for energy series, over a whole period or a rolling window."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.functions.numbers import (
    coefficient_of_variation,
    stable_stddev,
    stable_mean,
)
from loadloom.functions.times import (
    SECOND,
    WEEK,
    floor_div,
    to_micros,
    wall_clock_micros,
)
from loadloom.operators.cadence import infer_cadence
from loadloom.plans.ordered import top_n_per_group
from loadloom.plans.skew import lookup_join
from loadloom.plans.trailing import trailing_moments
from loadloom.schemas import UNIT_ENERGY

ROLLING_METRICS = ("rolling_mean", "rolling_std", "rolling_coeff_var")


def series_variability(energy: DataFrame) -> DataFrame:
    """Compute the population standard deviation, mean and coefficient of variation per series.

    Series with no non-null values are omitted.
    """
    return (
        UNIT_ENERGY.points(energy)
        .filter(F.col("energy").isNotNull())
        .groupBy("series_url")
        .agg(
            stable_stddev("energy", sample=False).alias("std_dev"),
            stable_mean("energy").alias("mean_energy"),
        )
        .withColumn("coeff_var", coefficient_of_variation("std_dev", "mean_energy"))
    )


def rolling_variability(
    energy: DataFrame, window: timedelta = 4 * WEEK, *, strict: bool = False
) -> DataFrame:
    """Compute statistics over the ``window`` ending at each distinct timestamp of a series.

    Partial windows at the start of a series are included. Unevenly spaced series are accepted
    unless ``strict`` is set, in which case they raise ``ValueError``.
    """
    if strict and (
        irregular := infer_cadence(energy).filter(~F.col("is_regular")).first()
    ):
        raise ValueError(f"the series {irregular.series_url} is not evenly spaced")
    moments = trailing_moments(
        UNIT_ENERGY.points(energy),
        UNIT_ENERGY,
        position=wall_clock_micros("start_local"),
        width=F.lit(to_micros(window)),
    )
    return _with_coefficient_of_variation(moments)


def full_window_variability(
    energy: DataFrame, cadences: DataFrame, window: timedelta = WEEK
) -> DataFrame:
    """Compute rolling statistics over full windows for series marked regular in ``cadences``.

    The statistics are null unless the window is full and every row in it has a value. Series whose
    step is longer than ``window`` are omitted.
    """
    step = F.round(F.col("step_seconds") * to_micros(SECOND)).cast("long")
    window_sizes = cadences.filter(
        F.col("is_regular") & (step <= to_micros(window))
    ).select(
        "series_url",
        step.alias("step"),
        floor_div(F.lit(to_micros(window)), step).alias("rows"),
    )
    moments = trailing_moments(
        lookup_join(UNIT_ENERGY.points(energy), window_sizes, ["series_url"], "inner"),
        UNIT_ENERGY,
        position=wall_clock_micros("start_local"),
        width=F.col("rows") * F.col("step"),
        keep=["rows"],
    )
    is_full = F.col("value_count") == F.col("rows")
    masked = {
        name: F.when(is_full, F.col(name)) for name in ("rolling_mean", "rolling_std")
    }
    return _with_coefficient_of_variation(moments.withColumns(masked)).drop(
        "rows", "value_count"
    )


def unit_variability(units: DataFrame, energy: DataFrame) -> DataFrame:
    """Add :func:`series_variability` to each catalogued unit; null if the unit has no values."""
    return lookup_join(units, series_variability(energy), ["series_url"])


def unit_rolling_variability(
    units: DataFrame, energy: DataFrame, cadences: DataFrame, window: timedelta = WEEK
) -> DataFrame:
    """Join each catalogued unit to the :func:`full_window_variability` of its series."""
    rolling_stats = full_window_variability(energy, cadences, window)
    return lookup_join(rolling_stats, units, ["series_url"], "inner").select(
        "catalog_id", "line_no", "start_local", "unit_id", "unit_name", *ROLLING_METRICS
    )


def most_variable_names(
    units: DataFrame, coefficient_col: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` unit names across all catalogs by maximum ``coefficient_col``."""
    max_by_name = (
        units.dropna(subset=["unit_name", coefficient_col])
        .groupBy("unit_name")
        .agg(F.max(coefficient_col).alias("max_coeff_var"))
    )
    order = [F.round("max_coeff_var", 6).desc(), "unit_name"]
    top_names = max_by_name.orderBy(*order).limit(n)
    return top_n_per_group(top_names, [], order, n, "name_rank").select(
        "name_rank", *max_by_name.columns
    )


def _with_coefficient_of_variation(moments: DataFrame) -> DataFrame:
    coeff_var = coefficient_of_variation("rolling_std", "rolling_mean")
    return moments.withColumn("rolling_coeff_var", coeff_var)
