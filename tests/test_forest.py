"""Tests that batched random forest training fits every tree, limits batch size and can resume."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import functions as F

from loadloom.forecasting import bagging
from loadloom.forecasting.forest import (
    DEEP_FOREST,
    ForestSettings,
    with_forest_predictions,
)
from loadloom.forecasting.training import feature_vector, build_training_set
from tests.support import as_pandas

SMALL_FOREST_SETTINGS = ForestSettings(trees=10, depth=4, max_batch_nodes=4 * 31)


@pytest.mark.parametrize("rows", [1, 1500, 10**5, 10**12])
def test_batches_cover_all_trees_within_node_limit(rows):
    batches = DEEP_FOREST.batches(rows)
    assert sum(batches) == 100
    assert max(batches) * (2 * min(rows, 2**16) - 1) <= DEEP_FOREST.max_batch_nodes


def test_uses_single_tree_batches_when_tree_exceeds_node_limit():
    assert replace(DEEP_FOREST, depth=30).batches(10**9) == [1] * 100


def test_prediction_averages_all_trees_after_resume(spark, tmp_path, monkeypatch):
    df = spark.range(300).select(F.col("id").alias("x"), (F.col("id") / 3).alias("y"))
    training_df = build_training_set(df, ["x"], ["y"], 300)
    fit_calls = []
    original_fit = RandomForestRegressor.fit

    def run(allowed):
        def fit_or_fail(estimator, dataset):
            if len(fit_calls) == allowed:
                raise RuntimeError("the process died")
            fit_calls.append((estimator.getNumTrees(), dataset.count()))
            return original_fit(estimator, dataset)

        monkeypatch.setattr(RandomForestRegressor, "fit", fit_or_fail)
        return with_forest_predictions(
            training_df,
            training_df,
            {"y": "guess"},
            SMALL_FOREST_SETTINGS,
            7,
            str(tmp_path),
        )

    with pytest.raises(RuntimeError, match="died"):
        run(allowed=2)
    scored_df = run(allowed=3)

    assert fit_calls == [(4, 300), (4, 300), (2, 300)]
    saved_models = [
        RandomForestRegressionModel.load(str(path)) for path in tmp_path.iterdir()
    ]
    for row in scored_df.take(3):
        predictions = [
            tree.predict(row.features)
            for forest in saved_models
            for tree in forest.trees
        ]
        assert len(set(predictions)) == 10 and row.guess == pytest.approx(
            np.mean(predictions)
        )
    actual = as_pandas(scored_df.drop("features"))
    assert (actual.guess - actual.y).abs().max() < 5


def make_noisy_days(spark, num_rows):
    """Return synthetic rows to score and a training set built from 80% of them."""
    features = {
        "a": F.randn(1),
        "b": F.greatest(F.randn(2), F.lit(0)),
        "c": F.col("id") % 7,
    }
    labels = {
        "size": F.sin("a") * F.col("c") + F.randn(3),
        "hour": F.floor(F.rand(4) * 24),
    }
    days_df = (
        spark.range(num_rows, numPartitions=3).withColumns(features).withColumns(labels)
    )
    training_df = build_training_set(
        days_df.where("id % 5 < 4"), list(features), list(labels), num_rows
    )
    return days_df.select("id", feature_vector(features).alias("features")), training_df


def fit_and_predict(df, training_df, settings, model_dir=None):
    targets = {"size": "size_guess", "hour": "hour_guess"}
    scored_df = with_forest_predictions(
        df, training_df, targets, settings, 7, model_dir
    )
    return as_pandas(scored_df.drop("features")).sort_values("id").to_numpy()


@pytest.mark.parametrize(("count", "depth"), [(1, 16), (600, 16), (13_000, 5)])
def test_unsaved_forest_matches_mllib_without_collecting_model_to_driver(
    spark, tmp_path, monkeypatch, count, depth
):
    datasets = make_noisy_days(spark, count)
    settings = ForestSettings(5, depth, max_batch_nodes=4000)
    expected = fit_and_predict(*datasets, settings, str(tmp_path))
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("trees collected")
    )
    np.testing.assert_allclose(
        fit_and_predict(*datasets, settings), expected, rtol=0, atol=1e-9
    )


def test_splitting_oversized_nodes_across_tasks_preserves_predictions(
    spark, monkeypatch
):
    datasets = make_noisy_days(spark, 900)
    settings = ForestSettings(3, 3, min_leaf_rows=20)
    expected = fit_and_predict(*datasets, settings)
    monkeypatch.setattr(bagging, "NODE_ROWS", 300)
    np.testing.assert_allclose(
        fit_and_predict(*datasets, settings), expected, rtol=0, atol=1e-9
    )
