"""Tests that skew-resistant plans match standard Spark results and split hot keys across tasks."""

import statistics
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadloom import SeriesColumns
from loadloom.plans import ordered, quantiles, skew
from loadloom.plans.trailing import trailing_moments
from loadloom.plans.workspace import (
    CHECKPOINT_SETTING,
    new_checkpoint_path,
    materialize,
    get_checkpoint_dir,
)
from tests.support import assert_same_rows, make_df, physical_plan, collect_tuples

SCHEMA = "key string, at long, value double"


def make_skewed_rows():
    """Build rows with hot, dense, sparse and single-row keys; a third are duplicates of one row."""
    rng = Random(1)

    def random_value():
        return rng.choice([None, 5.0, *[rng.uniform(-9, 9)] * 6])

    return [
        *[("hot", 150, 1.0)] * 500,
        *[("hot", rng.randrange(300), random_value()) for _ in range(600)],
        *[("dense", rng.randrange(-200, 200), random_value()) for _ in range(350)],
        *[("sparse", 73 * i, random_value()) for i in range(35)],
        ("single", 0, 2.0),
        ("blank", 0, None),
    ]


@pytest.fixture(params=["spark", "cramped"])
def rows(request):
    return make_df(request.getfixturevalue(request.param), SCHEMA, make_skewed_rows())


@pytest.mark.parametrize("reach", [1, 29, 400])
def test_lookback_matches_standard_window(rows, reach):
    def build_columns(window):
        frame = window.rowsBetween(-reach, 0)
        return {
            "back": F.lag("value", reach).over(window),
            "sum": F.sum("value").over(frame),
        }

    actual = ordered.with_lookback(
        rows,
        "key",
        ["at", "value"],
        period=F.floor(F.col("at") / 50),
        rows=reach,
        columns=build_columns,
    )
    series_window = Window.partitionBy("key").orderBy("at", F.asc_nulls_last("value"))
    assert_same_rows(actual, rows.withColumns(build_columns(series_window)))


def test_lookback_splits_duplicate_rows_across_blocks(cramped):
    duplicates_df = make_df(cramped, SCHEMA, [("hot", 1, 1.0)] * 2000)
    numbered = ordered.with_lookback(
        duplicates_df,
        "key",
        ["at"],
        period=F.col("at"),
        rows=1,
        columns=lambda window: {"place": ordered.position_in_series(window)},
    )
    assert numbered.select("place").distinct().count() == 2000
    assert numbered.agg(F.max("place.row")).first()[0] < 800


def test_preceding_sum_and_max_match_standard_window(rows):
    counts = rows.groupBy("key", "at").agg(
        F.count("*").alias("n"), F.max("value").alias("value")
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        ordered.with_preceding_sum(counts, ["key"], ["at"], "n", "before"),
        counts.withColumn("before", F.zeroifnull(F.sum("n").over(preceding_window))),
    )
    assert_same_rows(
        ordered.with_preceding_max(counts, ["key"], ["at"], "value", "before"),
        counts.withColumn("before", F.max("value").over(preceding_window)),
    )


def assert_quantiles_match_numpy(df):
    levels = {"least": 0.0, "low": 0.01, "median": 0.5, "high": 0.99, "greatest": 1.0}
    actual = collect_tuples(quantiles.exact_quantiles(df, ["key"], "value", levels))
    assert [key for key, *_ in actual] == ["dense", "hot", "single", "sparse"]
    for key, *quantile_values in actual:
        values = [
            value
            for k, _, value in make_skewed_rows()
            if k == key and value is not None
        ]
        assert quantile_values == pytest.approx(
            np.quantile(values, list(levels.values()))
        )


def test_quantiles_are_exact(rows):
    assert_quantiles_match_numpy(rows)


def test_quantiles_are_exact_when_skewed_group_count_exceeds_limit(
    cramped, monkeypatch
):
    monkeypatch.setattr(skew, "LISTED_GROUPS", 1)
    assert_quantiles_match_numpy(make_df(cramped, SCHEMA, make_skewed_rows()))


def test_trailing_moments_match_brute_force_for_every_frame(rows):
    series = SeriesColumns("key", "at", "value")
    actual = collect_tuples(
        trailing_moments(rows, series, position=F.col("at"), width=F.lit(146))
    )
    points = make_skewed_rows()
    assert len(actual) == len({(key, position) for key, position, _ in points})
    for key, position, count, mean, std in actual:
        values = [
            v
            for k, t, v in points
            if k == key and position - 146 < t <= position and v is not None
        ]
        assert count == len(values)
        assert mean == (pytest.approx(statistics.fmean(values)) if values else None)
        assert std == (pytest.approx(np.std(values, ddof=1)) if count > 1 else None)


def test_outlier_outside_frame_does_not_affect_trailing_moments(spark):
    points = make_df(
        spark,
        SCHEMA,
        [("s", position, 1e15 if position == 2 else 0.1) for position in range(30)],
    )
    series = SeriesColumns("key", "at", "value")
    moments = trailing_moments(points, series, position=F.col("at"), width=F.lit(7))
    assert set(
        collect_tuples(moments.filter("at >= 9"), "rolling_mean", "rolling_std")
    ) == {(0.1, 0.0)}


def test_running_median_is_exact_at_every_step(cramped):
    rng = Random(2)
    high_cardinality_rows = [
        ("wide", rng.randrange(40), rng.uniform(0, 9)) for _ in range(1500)
    ]
    rows = [
        row
        for row in [*make_skewed_rows(), *high_cardinality_rows]
        if row[2] is not None and row[1] is not None
    ]
    counts = quantiles.value_counts(
        make_df(cramped, SCHEMA, rows), ["key", "at"], "value"
    )
    expected = [
        (key, step, statistics.median(v for k, t, v in rows if k == key and t <= step))
        for key, step in sorted({row[:2] for row in rows})
    ]
    assert (
        collect_tuples(
            quantiles.running_median(counts, ["key"], "at", "value", "median")
        )
        == expected
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(rows, how):
    rows = rows.withColumn("at", F.nullif("at", F.lit(7)))
    lookup_rows = [
        (join_key, f"note {copy}") for join_key in range(0, 300, 3) for copy in range(2)
    ]
    lookup = make_df(rows.sparkSession, "at int, note string", lookup_rows)
    joined = skew.lookup_join(rows, lookup, ["at"], how)
    assert_same_rows(joined, rows.join(lookup, "at", how).select(*joined.columns))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_join_matches_standard_join(rows, how):
    rows = rows.withColumn("at", F.nullif("at", F.lit(7)))
    lookup_rows = [
        (join_key, f"note {copy}") for join_key in range(0, 300, 5) for copy in range(2)
    ]
    lookup = make_df(rows.sparkSession, "at int, note string", lookup_rows)
    joined = skew.sparse_join(rows, lookup, ["at"], how)
    assert_same_rows(joined, rows.join(lookup, "at", how).select(*joined.columns))


def test_lookup_is_broadcast_only_below_size_threshold(cramped):
    df = make_df(cramped, SCHEMA, [("a", 1, 1.0)])

    def get_join_plan(note):
        lookup = make_df(cramped, "key string, note string", [("a", note)])
        return physical_plan(skew.lookup_join(df, lookup, ["key"]))

    assert "Broadcast" in get_join_plan("short")
    assert "Broadcast" not in get_join_plan("long" * 1000)


def test_salted_sort_distributes_duplicates_across_partitions(cramped):
    df = make_df(
        cramped, SCHEMA, [(None, 0, 0.0), *[("b", 1, 1.0)] * 2000, ("a", 2, 2.0)]
    )
    sorted_rows = (
        skew.sort_with_salting(df, ["key"])
        .select("key", F.spark_partition_id())
        .collect()
    )
    assert [key for key, _ in sorted_rows] == ["a", *["b"] * 2000, None]
    assert max(Counter(partition_id for _, partition_id in sorted_rows).values()) < 800


def test_large_range_is_exploded_across_partitions(spark):
    ranges = make_df(spark, "first long, last long", [(1, 200_000), (5, 4), (None, 3)])
    numbers = skew.explode_range(ranges, "n", "first", "last")
    assert tuple(
        numbers.agg(F.count("*"), F.count_distinct("n"), F.max("n")).first()
    ) == ((200_000,) * 3)
    assert numbers.select(F.spark_partition_id()).distinct().count() > 1


def test_intermediate_results_are_materialized_once_in_checkpoint_dir(spark):
    assert (
        spark.conf.get(CHECKPOINT_SETTING, None) or "loadloom-"
    ) in get_checkpoint_dir(spark)
    assert new_checkpoint_path(spark, "report") != new_checkpoint_path(spark, "report")
    materialized_df = materialize(spark.range(3))
    assert materialize(materialized_df) is materialized_df
