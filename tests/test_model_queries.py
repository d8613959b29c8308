"""Compare model-fitting query output with the reference SQL and sanity-check the predictions."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadloom.forecasting.daily import DAY_AHEAD, STUDIES, fit_and_predict
from loadloom.forecasting.evaluation import compute_holdout_errors
from loadloom.forecasting.features import build_row_lags
from loadloom.forecasting.rules import INTERVAL_COLUMNS, PREDICTED_COLUMNS
from loadloom.queries.parameters import HOLDOUT_START
from tests.support import as_pandas, run_reference_sql, collect_tuples

GROUP_KEYS = ["meter_id", "interval_index"]
DETERMINISTIC_COLUMNS = [*INTERVAL_COLUMNS, "as_of", "base_threshold"]
MODEL_QUERIES = (
    "stream_refit_and_alert",
    "pooled_peak_forecast",
    "collect_to_forecast",
    "train_interval_models",
    "peak_forecast",
    "cohort_peak_forecast",
    "saved_model_forecast",
    "peak_warning_backtest",
    "stream_forecast_refresh",
    "robust_forecast",
    "holdout_evaluation",
    "day_ahead_forecast",
    "multiscale_forecast",
)
pytestmark = [pytest.mark.runs("sample", name) for name in MODEL_QUERIES]


@pytest.fixture(scope="module")
def outputs(results):
    return {name: as_pandas(results["sample", name].result()) for name in MODEL_QUERIES}


@pytest.fixture(scope="module")
def defined(sample_folder):
    def run_reference(name, history=None):
        """Run a reference query, using the `history` query's result as hourly_readings if given."""
        overrides = (
            {"hourly_readings": run_reference_sql(sample_folder, history)}
            if history
            else {}
        )
        return as_pandas(run_reference_sql(sample_folder, name, **overrides))

    return run_reference


def run_reference_with_history(folder, name, loads):
    """Run a reference query with `loads` in place of the hourly_readings table."""
    history = loads[["meter_id", "energy_import"]].assign(
        start_time=loads.start_time.dt.tz_localize("UTC")
    )
    table = pa.Table.from_pandas(history, preserve_index=False)
    return as_pandas(run_reference_sql(folder, name, hourly_readings=table))


def assert_equal_in(columns, actual, expected):
    left, right = (
        df[columns].sort_values(columns, ignore_index=True) for df in (actual, expected)
    )
    assert len(left) > 0
    pd.testing.assert_frame_equal(left, right, check_dtype=False)


def training_rows(features, min_rows):
    return (
        features.dropna(subset="peak_hour")
        .groupby(GROUP_KEYS)
        .filter(lambda g: len(g) >= min_rows)
    )


def assert_valid_warnings(forecasts):
    assert np.isfinite(forecasts[list(PREDICTED_COLUMNS)]).all(axis=None)
    assert (
        forecasts.predicted_hour.between(
            forecasts.start_hour - 1, forecasts.end_hour
        ).mean()
        >= 0.8
    )
    excess = forecasts.predicted_amount.clip(lower=0)
    assert np.allclose(
        forecasts.total_predicted_peak, forecasts.base_threshold + excess
    )
    for row in forecasts.itertuples():
        peak_ts = row.as_of.replace(
            hour=min(max(int(row.predicted_hour), 0), 23), minute=0
        )
        minutes = (peak_ts - row.as_of).total_seconds() / 60 + (
            1440 if peak_ts < row.as_of else 0
        )
        assert row.minutes_until_peak == minutes
        in_interval = row.start_hour <= row.predicted_hour < row.end_hour
        assert row.is_warning == (minutes >= 30 and in_interval)


def test_interval_models_fit_better_than_group_mean_baseline(outputs, defined):
    fitted = outputs["train_interval_models"]
    expected = training_rows(defined("interval_features"), 10)
    assert_equal_in(
        [*GROUP_KEYS, "start_time", "peak_amount", "peak_hour"], fitted, expected
    )
    for target, prediction in [
        ("peak_amount", "fitted_amount"),
        ("peak_hour", "fitted_hour"),
    ]:
        mean = fitted.groupby(GROUP_KEYS)[target].transform("mean")
        assert sum((fitted[target] - fitted[prediction]) ** 2) < sum(
            (fitted[target] - mean) ** 2
        )


@pytest.mark.parametrize(
    ("name", "history"),
    [
        ("peak_forecast", None),
        ("cohort_peak_forecast", None),
        ("collect_to_forecast", "upsert_hourly_history"),
    ],
)
def test_peak_forecasts_cover_upcoming_modelled_intervals(
    outputs, defined, name, history
):
    model_keys = training_rows(defined("interval_features", history), 10)[
        GROUP_KEYS
    ].drop_duplicates()
    bounds = defined("valley_intervals", history).merge(
        defined("meter_levels", history)
    )
    upcoming = bounds[bounds.end_hour > bounds.as_of.dt.hour]
    assert_equal_in(DETERMINISTIC_COLUMNS, outputs[name], upcoming.merge(model_keys))
    assert_valid_warnings(outputs[name])


def test_pooled_forecast_shares_intervals_and_threshold(outputs, defined):
    forecasts = outputs["pooled_peak_forecast"]
    loads = defined("hourly_loads")
    mean = loads.groupby(loads.start_time.dt.hour).energy_import.mean()
    bounds = [
        0,
        *[h for h in range(1, 23) if mean[h] < min(mean[h - 1], mean[h + 1])],
        23,
    ]
    assert list(forecasts.start_hour) == [
        bounds[index] for index in forecasts.interval_index
    ]
    assert list(forecasts.end_hour) == [
        bounds[index + 1] for index in forecasts.interval_index
    ]
    assert set(forecasts.base_threshold) == {loads.energy_import.median()}
    assert_valid_warnings(forecasts)

    features = defined("interval_features").merge(defined("meter_levels"))
    features["interval_index"] = (
        np.searchsorted(bounds, features.start_time.dt.hour, "right") - 1
    )
    upcoming = features[
        np.take(bounds, features.interval_index + 1) > features.as_of.dt.hour
    ]
    assert_equal_in(GROUP_KEYS, forecasts, upcoming.drop_duplicates(GROUP_KEYS))


def test_saved_model_predicts_from_upserted_history(outputs, defined, sample_folder):
    upsert_keys = ["meter_id", "start_time"]
    updates = defined("upsert_hourly_history").query("merge_action != 'kept'")
    stored = defined("hourly_loads")
    stored = stored[
        ~stored.set_index(upsert_keys).index.isin(updates.set_index(upsert_keys).index)
    ]
    features = run_reference_with_history(
        sample_folder, "interval_features", pd.concat([stored, updates])
    )

    model_keys = training_rows(defined("interval_features"), 10)[
        GROUP_KEYS
    ].drop_duplicates()
    trained_intervals = (
        defined("valley_intervals").merge(defined("meter_levels")).merge(model_keys)
    )
    trained_intervals["as_of"] = trained_intervals.meter_id.map(
        updates.groupby("meter_id").start_time.max()
    )
    joined = features.drop(columns="interval_index").merge(
        trained_intervals, on="meter_id"
    )
    joined = joined[
        joined.start_time.dt.hour.between(joined.start_hour, joined.end_hour - 1)
    ]
    latest = joined.sort_values(["start_time", "energy_import"]).drop_duplicates(
        GROUP_KEYS, keep="last"
    )
    expected = latest[latest.end_hour > latest.as_of.dt.hour].assign(
        feature_time=latest.start_time
    )
    forecasts = outputs["saved_model_forecast"]
    assert_equal_in(
        [*DETERMINISTIC_COLUMNS, "feature_time", *build_row_lags()], forecasts, expected
    )
    assert_valid_warnings(forecasts)


def test_backtest_forecasts_every_holdout_timestamp_without_lookahead(
    outputs, defined, sample_folder
):
    forecasts = outputs["peak_warning_backtest"]
    loads = defined("hourly_loads")
    is_train = loads.start_time < pd.Timestamp(HOLDOUT_START)
    bounds, levels, features = (
        run_reference_with_history(sample_folder, name, loads[is_train])
        for name in ("valley_intervals", "meter_levels", "interval_features")
    )
    model_keys = training_rows(features, 10)[GROUP_KEYS].drop_duplicates()
    trained_intervals = bounds.merge(levels.drop(columns="as_of")).merge(model_keys)

    def join_intervals(df):
        joined = df.merge(trained_intervals, on="meter_id")
        return joined[
            joined.start_time.dt.hour.between(joined.start_hour, joined.end_hour - 1)
        ]

    holdout = loads[~is_train][["meter_id", "start_time", "energy_import"]]
    as_of_times = (
        holdout.iloc[:, :2].drop_duplicates().rename(columns={"start_time": "as_of"})
    )
    upcoming = (
        as_of_times.merge(trained_intervals)
        .query("end_hour > as_of.dt.hour")
        .sort_values("as_of")
    )
    feature_times = join_intervals(
        defined("interval_features")[["meter_id", "start_time"]]
    )
    feature_times = (
        feature_times[GROUP_KEYS]
        .assign(feature_time=feature_times.start_time)
        .sort_values("feature_time")
    )
    expected = pd.merge_asof(
        upcoming, feature_times, left_on="as_of", right_on="feature_time", by=GROUP_KEYS
    )
    actuals = join_intervals(holdout.dropna())
    actuals = actuals.sort_values(["energy_import", "start_time"], ascending=[0, 1])
    actuals = actuals[GROUP_KEYS].assign(
        day=actuals.start_time.dt.date,
        actual_peak=actuals.energy_import,
        actual_hour=actuals.start_time.dt.hour,
    )
    expected = expected.assign(day=expected.as_of.dt.date).merge(
        actuals.drop_duplicates([*GROUP_KEYS, "day"]), how="left"
    )
    assert_equal_in(
        [*DETERMINISTIC_COLUMNS, "feature_time", "actual_peak", "actual_hour"],
        forecasts,
        expected,
    )
    assert_valid_warnings(forecasts)
    abs_errors = (
        forecasts[["total_predicted_peak", "base_threshold"]]
        .sub(forecasts.actual_peak, axis=0)
        .abs()
    )
    assert abs_errors.total_predicted_peak.mean() < abs_errors.base_threshold.mean()


@pytest.mark.parametrize("name", ["robust_forecast", "stream_forecast_refresh"])
def test_robust_forecasts_fall_back_only_for_intervals_without_model(
    outputs, defined, name
):
    forecasts = outputs[name]
    fallback = defined("fallback_forecast", "continuous_segments")
    features = training_rows(defined("interval_features", "continuous_segments"), 5)
    has_model = fallback.set_index(GROUP_KEYS).index.isin(
        features.set_index(GROUP_KEYS).index
    )
    high = forecasts[forecasts.reliability == "high"]
    low = forecasts[forecasts.reliability == "low"]
    assert_equal_in(DETERMINISTIC_COLUMNS, high, fallback[has_model])
    assert_equal_in(
        [*DETERMINISTIC_COLUMNS, *PREDICTED_COLUMNS], low, fallback[~has_model]
    )
    assert (high.predicted_amount >= 0).all()
    assert np.allclose(
        high.total_predicted_peak, high.base_threshold + high.predicted_amount
    )
    assert high.predicted_hour.between(high.start_hour - 1, high.end_hour).mean() >= 0.8


def test_robust_forecast_flags_best_covered_meter(outputs, defined):
    forecasts = outputs["robust_forecast"]
    best_meter_id = defined("best_covered_meter").meter_id[0]
    assert list(forecasts.is_best_covered) == list(forecasts.meter_id == best_meter_id)


def test_service_logs_each_alert_once(outputs):
    alerts = outputs["stream_refit_and_alert"]
    assert len(alerts) > 0
    assert not alerts.duplicated([*GROUP_KEYS, "check_time"]).any()
    assert alerts.minutes_ahead.between(30, 45).all()
    assert (
        (alerts.peak_time - alerts.check_time).dt.seconds == 60 * alerts.minutes_ahead
    ).all()


def test_service_alerts_daily_from_first_forecast(outputs, defined):
    times = defined("hourly_loads").start_time
    dates = pd.date_range(times.min().ceil("D") + pd.Timedelta(days=3), times.max())
    assert set(outputs["stream_refit_and_alert"].check_time.dt.floor("D")) >= set(dates)


@pytest.mark.parametrize(
    ("name", "features"),
    [("day_ahead", "day_ahead_features"), ("multiscale", "multiscale_daily_features")],
)
def test_daily_studies_fit_training_data_and_report_holdout_errors(
    outputs, defined, name, features
):
    forecasts = outputs[f"{name}_forecast"]
    errors = outputs["holdout_evaluation"].set_index(["forecaster", "target_kind"])
    train = forecasts[~forecasts.is_test]
    holdout = forecasts[forecasts.is_test]
    assert len(holdout) == np.ceil(len(forecasts) / 5)
    for kind, (actual, predicted) in STUDIES[name].targets.items():
        assert_equal_in(
            ["meter_id", "reading_date", actual], forecasts, defined(features).dropna()
        )
        mean = train[actual].mean()
        assert (
            forecasts[predicted].between(train[actual].min(), train[actual].max()).all()
        )
        assert (train[actual] - train[predicted]).abs().mean() < (
            train[actual] - mean
        ).abs().mean()
        maes = [
            (holdout[actual] - y_pred).abs().mean()
            for y_pred in (holdout[predicted], mean)
        ]
        assert list(errors.loc[name, kind]) == pytest.approx(
            [len(forecasts), len(holdout), *maes]
        )


def make_repeating_days(spark, count):
    """Build daily rows where every feature, including the previous-day peak, equals the peak."""
    peak = (F.col("id") * 7 % 10).cast("double")
    return spark.range(count).select(
        F.lit("m").alias("meter_id"),
        F.date_from_unix_date(F.col("id").cast("int")).alias("reading_date"),
        peak.cast("int").alias("peak_load_hour"),
        *[peak.alias(name) for name in ["total_peak_load", *DAY_AHEAD.features]],
    )


def test_holdout_days_are_predicted_but_excluded_from_training(spark):
    is_holdout = F.unix_date("reading_date") >= 160
    corrupted_peak = F.when(is_holdout, 1000.0).otherwise(F.col("total_peak_load"))
    daily_df = make_repeating_days(spark, 200).withColumn(
        "total_peak_load", corrupted_peak
    )
    holdout = as_pandas(
        fit_and_predict(DAY_AHEAD, daily_df, chronological=True).where("is_test")
    )
    assert list(holdout.total_peak_load) == [1000] * 40
    assert np.allclose(holdout.predicted_peak_load, holdout.peak_load_hour, atol=0.1)


def test_holdout_mae_beats_mean_baseline_with_200_days(spark):
    noisy_peak = (
        F.col("total_peak_load") + F.pmod(F.xxhash64("reading_date"), F.lit(30)) / 10
    )
    daily_df = make_repeating_days(spark, 200).withColumn("total_peak_load", noisy_peak)
    errors = as_pandas(
        compute_holdout_errors(DAY_AHEAD, fit_and_predict(DAY_AHEAD, daily_df))
    )
    assert list(errors.test_rows) == [40, 40]
    assert (errors.mae < 0.5 * errors.baseline_mae).all()


@pytest.mark.parametrize("count", [0, 1])
def test_holdout_is_empty_with_too_few_days(spark, count):
    errors = compute_holdout_errors(
        DAY_AHEAD, fit_and_predict(DAY_AHEAD, make_repeating_days(spark, count))
    )
    assert collect_tuples(errors) == [
        ("day_ahead", "size", count, 0, None, None),
        ("day_ahead", "timing", count, 0, None, None),
    ]
