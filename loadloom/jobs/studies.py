"""Daily forecasting studies that train on minute readings and report holdout errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.forecasting.daily import (
    DAY_AHEAD,
    MULTISCALE,
    DailyStudy,
    fit_and_predict,
)
from loadloom.forecasting.evaluation import compute_holdout_errors
from loadloom.forecasting.forest import DEEP_FOREST, ForestSettings
from loadloom.functions.times import utc_date
from loadloom.operators.coverage import day_coverage
from loadloom.plans.workspace import materialize
from loadloom.sources.delimited import write_csv
from loadloom.sources.exports import minute_input
from loadloom.sources.tables import Input


def day_ahead_study(
    spark: SparkSession,
    readings: Input,
    output: str,
    *,
    chronological: bool = False,
    forest: ForestSettings = DEEP_FOREST,
    fits: str | None = None,
) -> DataFrame:
    """Predict each day's peak load and peak hour from minute readings with temperature."""
    slots = DAY_AHEAD.slots(minute_input(spark, readings))
    return run_study(DAY_AHEAD, slots, output, chronological, forest, fits)


def multiscale_study(
    spark: SparkSession,
    readings: Input,
    output: str,
    *,
    chronological: bool = False,
    forest: ForestSettings = DEEP_FOREST,
    fits: str | None = None,
) -> DataFrame:
    """Predict each day's fastest-mode peak and peak time from minute readings with temperature."""
    slots = MULTISCALE.slots(minute_input(spark, readings))
    return run_study(MULTISCALE, slots, output, chronological, forest, fits)


def run_study(
    study: DailyStudy,
    slots: DataFrame,
    output: str,
    chronological: bool = False,
    forest: ForestSettings = DEEP_FOREST,
    fits: str | None = None,
) -> DataFrame:
    """Run a study on time slots and write ``day_coverage``, ``predictions`` and holdout ``errors``.

    If ``fits`` is set, each batch of fitted trees is checkpointed to that folder. Pass the same
    folder again to resume an interrupted run.
    """
    slots = materialize(slots)
    daily_counts = slots.groupBy("meter_id", utc_date("slot_start")).agg(
        F.sum("reading_count").alias("reading_count")
    )
    write_csv(day_coverage(daily_counts), f"{output}/day_coverage")
    features = study.describe(slots)
    predictions = materialize(
        fit_and_predict(study, features, chronological, forest, fits)
    )
    write_csv(predictions, f"{output}/predictions")
    write_csv(compute_holdout_errors(study, predictions), f"{output}/errors")
    return predictions
