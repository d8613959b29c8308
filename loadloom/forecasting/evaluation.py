"""Error metrics and naive baselines for evaluating daily forecasts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.forecasting.daily import DAY_AHEAD, HOLDOUT_DIVISOR, DailyStudy, Target


def score_forecasts(
    df: DataFrame,
    targets: Mapping[str, Target],
    keys: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute the mean absolute error ``<kind>_mae`` and any ``extra_aggs`` for each group.

    ``df`` may be any table of actual and predicted values. Hours do not wrap around midnight.
    """
    mae_aggs = [
        _mean_absolute_error(target.actual, F.col(target.predicted)).alias(
            f"{kind}_mae"
        )
        for kind, target in targets.items()
    ]
    return df.groupBy(*keys).agg(*extra_aggs, *mae_aggs)


def compute_holdout_errors(study: DailyStudy, predictions: DataFrame) -> DataFrame:
    """Return one row per target with the holdout MAE of the model and a training-mean baseline."""
    is_test = F.col("is_test")
    train_means = (
        predictions.filter(~is_test)
        .agg(
            *[
                F.avg(target.actual).alias(kind)
                for kind, target in study.targets.items()
            ]
        )
        .first()
    )
    scores = [
        F.struct(
            F.lit(study.name).alias("forecaster"),
            F.lit(kind).alias("target_kind"),
            F.count("*").alias("model_rows"),
            F.count_if(is_test).alias("test_rows"),
            _mean_absolute_error(
                target.actual, F.when(is_test, F.col(target.predicted))
            ).alias("mae"),
            _mean_absolute_error(
                target.actual, F.when(is_test, train_means[kind])
            ).alias("baseline_mae"),
        )
        for kind, target in study.targets.items()
    ]
    return predictions.agg(F.array(*scores).alias("scores")).select(F.inline("scores"))


def persistence_backtest(
    daily_df: DataFrame, targets: Mapping[str, Target] = DAY_AHEAD.targets
) -> DataFrame:
    """Score a baseline that repeats the previous usable day, on each meter's latest 20% of days."""
    meter_window = Window.partitionBy("meter_id")
    date_window = meter_window.orderBy("reading_date")
    forecasts = daily_df.dropna(
        subset=[target.actual for target in targets.values()]
    ).withColumns(
        {
            **{
                target.predicted: F.lag(target.actual).over(date_window)
                for target in targets.values()
            },
            "forecast_days": F.count("*").over(meter_window) - 1,
            "later_days": F.count("*").over(meter_window)
            - F.row_number().over(date_window),
        }
    )
    return score_forecasts(
        forecasts.filter(
            F.col("later_days") * HOLDOUT_DIVISOR < F.col("forecast_days")
        ),
        targets,
        ["meter_id", "forecast_days"],
        F.count("*").alias("test_days"),
        F.min("reading_date").alias("first_test_date"),
    )


def _mean_absolute_error(actual: str, predicted: Column) -> Column:
    return F.avg(F.abs(F.col(actual) - predicted))
