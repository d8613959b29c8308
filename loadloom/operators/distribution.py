"""Power distribution metrics: summary statistics, quantiles and load duration curves."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions.numbers import stable_stddev, percentage
from loadloom.functions.times import floor_div
from loadloom.plans.ordered import with_preceding_sum
from loadloom.plans.quantiles import exact_quantiles
from loadloom.plans.skew import explode_range, lookup_join
from loadloom.schemas import MINUTE_POWER, SeriesColumns

QUARTILES = {"p25_power": 0.25, "p50_power": 0.5, "p75_power": 0.75}
# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000
# Keeps the KLL rank error within 0.02% at 99% confidence, regardless of the number of merges.
KLL_SKETCH_SIZE = 16_384
SKETCHES_PER_MERGE = 1_000


def meter_statistics(
    readings: DataFrame, series: SeriesColumns = MINUTE_POWER
) -> DataFrame:
    """Compute counts, time range, mean, stddev, min, max and exact quartiles per meter."""
    key, time, value = series.names
    points = series.points(readings)
    summary = points.groupBy(key).agg(
        F.count("*").alias("total_readings"),
        F.count(value).alias("power_count"),
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        F.avg(value).alias("mean_power"),
        stable_stddev(value, sample=True).alias("std_power"),
        F.min(value).alias("min_power"),
        F.max(value).alias("max_power"),
    )
    stats = summary.join(exact_quantiles(points, [key], value, QUARTILES), key, "left")
    return stats.select(*summary.drop("max_power").columns, *QUARTILES, "max_power")


def load_duration_curve(
    readings: DataFrame, series: SeriesColumns = MINUTE_POWER
) -> DataFrame:
    """Rank each meter's readings by descending power, nulls last, and add the 5% and 50% loads.

    Only distinct power values are ranked; the final step explodes them to one row per reading.
    """
    key, _, value = series.names
    counts = series.points(readings).groupBy(key, value).count()
    offsets = with_preceding_sum(
        counts, [key], [F.desc_nulls_last(value)], "count", "_first"
    )
    ranked = lookup_join(
        offsets, offsets.groupBy(key).agg(F.sum("count").alias("_size")), [key]
    )
    last_pos = F.col("_first") + F.col("count") - 1

    def power_at(position: Column) -> Column:
        return F.max(F.when(position.between(F.col("_first"), last_pos), F.col(value)))

    stats = ranked.groupBy(key).agg(
        F.max("_size").alias("_size"),
        power_at(floor_div("_size", 20)).alias("peak_5pct"),
        power_at(floor_div("_size", 2)).alias("load_50pct"),
    )
    time_pct = F.coalesce(percentage("curve_position", F.col("_size") - 1), F.lit(0.0))
    curve = explode_range(
        lookup_join(offsets, stats, [key]), "curve_position", "_first", last_pos
    )
    return curve.select(
        key,
        "curve_position",
        value,
        time_pct.alias("time_percentage"),
        "peak_5pct",
        "load_50pct",
    )


def estimated_quantiles(
    readings: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
    series: SeriesColumns = MINUTE_POWER,
) -> DataFrame:
    """Estimate each meter's power percentiles in a single pass using a KLL sketch."""
    key, _, value = series.names
    estimates = _sketch_quantiles([percent / 100 for percent in percentiles])
    return (
        _build_sketches(series.points(readings), [key], value)
        .withColumn("estimates", estimates)
        .select(
            key,
            "power_count",
            F.posexplode("estimates").alias("index", "power_estimate"),
        )
        .withColumn("percent_level", F.get(F.lit(list(percentiles)), "index"))
        .select(key, "percent_level", "power_count", "power_estimate")
    )


def estimated_fleet_duration_curve(
    readings: DataFrame, series: SeriesColumns = MINUTE_POWER
) -> DataFrame:
    """Estimate the power exceeded by 0%, 1%, ..., 100% of all readings; endpoints are exact."""
    quantiles = _sketch_quantiles([1 - percent / 100 for percent in range(1, 100)])
    return (
        _build_sketches(series.points(readings), [], series.value)
        .withColumn("curve", F.concat(F.array("highest"), quantiles, F.array("lowest")))
        .select(
            "power_count",
            F.posexplode("curve").alias("time_percentage", "power_estimate"),
        )
        .select("time_percentage", "power_count", "power_estimate")
    )


def _build_sketches(points: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Build KLL sketches per partition, then merge in two stages to limit the fan-in per task."""
    merge_group = floor_div(F.spark_partition_id(), SKETCHES_PER_MERGE)
    merged = (
        points.filter(F.col(value).isNotNull())
        .withColumn("_bundle", merge_group)
        .groupBy(*keys, "_bundle")
        .agg(
            F.count("*").alias("power_count"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            F.kll_sketch_agg_double(value, KLL_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("power_count").alias("power_count"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.kll_merge_agg_double("sketch", KLL_SKETCH_SIZE).alias("sketch"),
        )
    )
    return merged.filter(F.col("power_count") > 0)


def _sketch_quantiles(probabilities: list[float]) -> Column:
    return F.kll_sketch_get_quantile_double("sketch", F.lit(probabilities))
