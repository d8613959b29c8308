"""Test that boosting on packed blocks matches MLlib with far fewer Spark jobs or row scans."""

import gc

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from loadloom.forecasting import boosting
from loadloom.forecasting.boosting import BoostedTrees, HistogramBooster
from loadloom.forecasting.training import feature_array
from loadloom.plans.workspace import materialize

SETTINGS = {"maxIter": 7, "maxDepth": 3, "seed": 42, "minInstancesPerNode": 3}


def make_training_data(spark, num_rows):
    """Build training data with continuous, zero-inflated, low-cardinality and constant features."""
    columns = {
        "a": F.randn(1),
        "b": F.greatest(F.randn(2), F.lit(0)),
        "c": F.col("id") % 5,
    }
    df = spark.range(num_rows, numPartitions=3).withColumns(columns)
    label = F.sin("a") * F.col("c") + F.col("b") + F.randn(3)
    features = feature_array([*columns, F.lit(1)])
    return materialize(df.select(features.alias("features"), label.alias("label")))


def collect_predictions(model, df):
    return model.transform(df).select("prediction").toArrow()[0].to_numpy()


@pytest.mark.parametrize(
    ("count", "task_rows"), [(1, 500), (400, 500), (24_000, 10_000)]
)
def test_predictions_match_mllib(spark, monkeypatch, count, task_rows):
    monkeypatch.setattr(boosting, "TASK_ROWS", task_rows)
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 3)
    df = make_training_data(spark, count)
    vector_df = df.withColumn("features", array_to_vector("features"))
    expected = collect_predictions(GBTRegressor(**SETTINGS).fit(vector_df), vector_df)
    actual = collect_predictions(HistogramBooster(**SETTINGS).fit(df), df)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)


def test_small_dataset_avoids_per_tree_jobs_and_model_round_trips(spark, tmp_path):
    df = make_training_data(spark, 400)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "small fit")
    try:
        model = HistogramBooster(maxIter=50, maxDepth=2).fit(df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("small fit")) <= 5
    model.save(str(tmp_path / "model"))
    assert (
        model.getNumTrees == 50 and BoostedTrees.load(str(tmp_path / "model")) == model
    )


def test_most_trees_skip_full_aggregation_and_recaching(spark, monkeypatch):
    df = make_training_data(spark, 900)
    settings = {"maxIter": 11, "maxDepth": 2, "seed": 42}
    expected = collect_predictions(HistogramBooster(**settings).fit(df), df)
    persist_calls = []
    persist = RDD.persist
    roots = []
    build_tree = boosting._TreeBuilder._tree

    def persist_spy(rdd, level):
        persist_calls.append(level)
        return persist(rdd, level)

    def build_tree_spy(builder, tree_index, root, histograms):
        roots.append(root)
        return build_tree(builder, tree_index, root, histograms)

    monkeypatch.setattr(boosting, "TASK_ROWS", 500)
    monkeypatch.setattr(RDD, "persist", persist_spy)
    monkeypatch.setattr(boosting._TreeBuilder, "_tree", build_tree_spy)
    actual = collect_predictions(HistogramBooster(**settings).fit(df), df)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-9)
    assert len(persist_calls) == 3 and sum(root is None for root in roots) == 1


def test_fit_reuses_packed_data_without_rescanning_input(spark):
    df = make_training_data(spark, 400)
    booster = HistogramBooster(**SETTINGS)
    expected = booster.fit(df)
    booster.packed = booster._pack(df)
    assert (
        booster.fit(df.filter(F.raise_error("the rows were read").cast("boolean")))
        == expected
    )


def test_worker_gc_skips_imported_modules_after_histogram_pass(spark):
    builder = boosting._TreeBuilder(
        trees=1, depth=1, rate=0.1, min_leaf_rows=1, width=2
    )
    block = boosting._Block(np.zeros((2, 3), np.uint8), np.ones(3))

    def is_numpy_scanned_by_gc(block):
        builder._histograms([], [], 0, True, block)
        return any(obj is np for obj in gc.get_objects())

    assert spark.sparkContext.parallelize([block], 1).map(
        is_numpy_scanned_by_gc
    ).collect() == [False]
