"""Training and forecasting jobs, including the full pipeline from API responses to peak warnings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.forecasting import robust
from loadloom.forecasting.backtest import compute_backtest_errors, warning_backtest
from loadloom.forecasting.peak_model import SHORT_HISTORY, STANDARD, ForecastSettings
from loadloom.forecasting.peaks import PeakForecaster
from loadloom.jobs.preparation import clean_hourly_files
from loadloom.operators import segments
from loadloom.operators.weather import with_latest_temperature
from loadloom.plans.workspace import materialize
from loadloom.schemas import HOURLY_LOAD
from loadloom.sources import payloads
from loadloom.sources.delimited import write_csv
from loadloom.sources.exports import hourly_input
from loadloom.sources.history import HourlyHistory
from loadloom.sources.hourly_files import SERVICE_EXPORT_FORMAT, HourlyExportFormat
from loadloom.sources.tables import Input, parquet_input
from loadloom.sources.versioned import UpsertTable


def train_peak_models(
    spark: SparkSession,
    history: Input,
    output: str,
    *,
    settings: ForecastSettings = STANDARD,
    fits: str | None = None,
) -> DataFrame:
    """Fit on hourly history; write the ``model`` and its ``skipped_intervals``.

    Returns the training rows with their in-sample predictions. If ``fits`` is set, each cohort's
    models are cached in that folder as they finish, and a rerun fits only the missing ones.
    """
    forecaster = PeakForecaster(settings).fit(hourly_input(spark, history), fits)
    forecaster.model.save(f"{output}/model")
    write_csv(forecaster.model.skipped_intervals(), f"{output}/skipped_intervals")
    return forecaster.training_fit()


def predict_peaks(
    spark: SparkSession,
    model: str,
    history: Input,
    output: str,
    *,
    current: Input | None = None,
    show_lags: bool = False,
) -> DataFrame:
    """Apply a saved model to recent hourly history and write the ``forecasts``.

    If ``current`` records are given, only their meters are forecast. They may overlap the history.
    """
    forecaster = PeakForecaster.load(spark, model)
    current_df = None if current is None else hourly_input(spark, current)
    forecasts = forecaster.predict(
        hourly_input(spark, history), current_df, show_lags=show_lags
    )
    forecasts = materialize(forecasts)
    write_csv(forecasts, f"{output}/forecasts")
    return forecasts


def backtest_warnings(
    spark: SparkSession,
    history: Input,
    output: str,
    *,
    held_out_from: date,
    settings: ForecastSettings = STANDARD,
) -> DataFrame:
    """Backtest the forecaster from ``held_out_from`` onward; write ``forecasts`` and ``errors``."""
    forecasts = materialize(
        warning_backtest(hourly_input(spark, history), held_out_from, settings)
    )
    write_csv(forecasts, f"{output}/forecasts")
    write_csv(compute_backtest_errors(forecasts), f"{output}/errors")
    return forecasts


def robust_forecast(
    spark: SparkSession,
    history: Input,
    output: str,
    *,
    settings: ForecastSettings = SHORT_HISTORY,
) -> DataFrame:
    """Forecast from hourly history with gaps; write ``forecasts`` and ``intervals``.

    The intervals include their thresholds. ``is_best_covered`` flags the meter with the most usable
    history. If no meter has usable history, the result is empty and a warning is emitted.
    """
    usable = robust.extract_usable_history(hourly_input(spark, history))
    best_meter_ids = [
        row.meter_id for row in segments.best_covered_meter(usable.segments).take(1)
    ]
    result = robust.robust_forecast(usable.readings, settings)
    is_best_covered = F.col("meter_id").isin(best_meter_ids)
    forecasts = result.forecasts.withColumn("is_best_covered", is_best_covered)
    write_csv(forecasts, f"{output}/forecasts")
    write_csv(result.model.intervals, f"{output}/intervals")
    return forecasts


def forecast_from_files(
    spark: SparkSession,
    files: str,
    output: str,
    *,
    export: HourlyExportFormat = SERVICE_EXPORT_FORMAT,
    settings: ForecastSettings = STANDARD,
) -> DataFrame:
    """Clean hourly exports and forecast each meter using only its longest contiguous segment.

    Meters with too little history for a model fall back to their historical peak hour. Temperature
    is used as a feature only if the files include it. Writes the cleaning job's output, all
    ``segments`` with their meter's gap totals and an ``is_used`` flag, and the ``forecasts``.
    """
    readings = clean_hourly_files(spark, files, output, export=export)
    all_segments = materialize(
        segments.with_gap_totals(segments.find_segments(readings))
    )
    longest_segments = materialize(segments.largest_segments(all_segments))
    flags = longest_segments.select(
        "meter_id", "segment_id", F.lit(True).alias("is_used")
    )
    report = all_segments.join(flags, ["meter_id", "segment_id"], "left").fillna(
        False, ["is_used"]
    )
    write_csv(report, f"{output}/segments", sort_by=["meter_id", "segment_id"])

    segment_readings = segments.filter_readings_by_segments(
        readings, longest_segments
    ).select(*readings.columns)
    predictions = robust.forecast_with_history_fallback(
        materialize(segment_readings), settings
    )
    leading_cols = [
        "meter_id",
        "interval_index",
        "forecast_source",
        "gap_count",
        "segment_rows",
    ]
    enriched = predictions.join(
        longest_segments.select("meter_id", *leading_cols[-2:]), "meter_id"
    )
    forecasts = materialize(
        enriched.select(*leading_cols, *enriched.drop(*leading_cols).columns)
    )
    write_csv(forecasts, f"{output}/forecasts")
    return forecasts


def collect_to_forecast(
    spark: SparkSession,
    responses: Input,
    stored: Input,
    meters: Input,
    weather: Input,
    folder: str,
    *,
    settings: ForecastSettings = STANDARD,
) -> DataFrame:
    """Upsert fetched hourly and weather records into the stored tables, then fit and forecast.

    ``folder`` holds the tables ``failures``, ``hourly_records``, ``weather_records``, ``history``
    and ``forecasts``. All are upserted by key, so the job can be rerun after an interruption or
    with new responses. Models are cached in ``fits`` and refitted only if their training rows change.
    """

    def get_table(name: str, df: DataFrame, *keys: str) -> UpsertTable:
        schema = ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)
        return UpsertTable(spark, f"{folder}/{name}", schema, keys)

    def upsert(name: str, df: DataFrame, *keys: str) -> DataFrame:
        target = get_table(name, df, *keys)
        target.upsert(df, target.next_version())
        return target.read()

    responses = parquet_input(spark, responses, "api_responses")
    record_keys = ["response_id", "item_index"]
    fetched_hourly = materialize(payloads.hourly_records(responses))
    upsert(
        "failures",
        payloads.failed_responses(responses, "hourly", "weather"),
        "response_id",
    )
    upsert("hourly_records", fetched_hourly, *record_keys)
    fetched_weather = upsert(
        "weather_records", payloads.weather_records(responses), *record_keys
    )

    history = HourlyHistory(spark, f"{folder}/history")
    history.merge(fetched_hourly, parquet_input(spark, stored, "hourly_readings"))

    stored_weather = parquet_input(spark, weather, "weather_readings")
    readings = with_latest_temperature(
        materialize(HOURLY_LOAD.points(history.read())),
        parquet_input(spark, meters, "meters"),
        stored_weather.unionByName(fetched_weather, allowMissingColumns=True),
        precedence=[*record_keys, "observation_id"],
    )
    forecasts = PeakForecaster(settings).fit(readings, f"{folder}/fits").predict()
    forecast_table = get_table("forecasts", forecasts, "meter_id", "interval_index")
    forecast_table.upsert(
        forecasts, forecast_table.next_version(), retired=forecast_table.read()
    )
    return forecast_table.read()
