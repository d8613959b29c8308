"""Exact, linearly interpolated quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.plans.ordered import with_preceding_sum
from loadloom.plans.skew import apply_by_group_size, lookup_join
from loadloom.plans.workspace import materialize

FREQUENCY_COLUMN = "copies"
# Each node of the running-median tree has 2 ** _CHILD_BITS children.
_CHILD_BITS = 5


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return materialized per-group counts of each non-null value in :data:`FREQUENCY_COLUMN`."""
    non_null = df.filter(F.col(value).isNotNull())
    return materialize(
        non_null.groupBy(*keys, value).agg(F.count("*").alias(FREQUENCY_COLUMN))
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, levels: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with non-null values, with a column per named quantile level."""
    return quantiles_from_counts(value_counts(df, keys, value), keys, value, levels)


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Compute the same median as :func:`exact_quantiles`, for a table that is cheap to scan twice.

    Groups that fit in one task are sorted as arrays, skipping the value count aggregation.
    """

    def median_from_array(rows: DataFrame) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0, matching the grouping in value_counts.
        values = F.sort_array(F.collect_list(F.col(value).cast("double") + 0.0))
        lower, upper = (
            F.expr(f"_values[(size(_values) - {offset}) div 2]") for offset in (1, 0)
        )
        median = F.when(lower == upper, lower).otherwise(lower / 2 + upper / 2)
        return (
            rows.groupBy(*keys)
            .agg(values.alias("_values"))
            .select(*keys, median.alias(name))
        )

    def median_from_counts(rows: DataFrame) -> DataFrame:
        return exact_quantiles(rows, keys, value, {name: 0.5})

    non_null = df.filter(F.col(value).isNotNull())
    return apply_by_group_size(
        non_null, keys, ordinary=median_from_array, crowded=median_from_counts
    )


def quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], value: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute :func:`exact_quantiles` from the output of :func:`value_counts`.

    Spark's ``percentile`` holds a group's distinct values in memory, so it is only used for
    low-cardinality groups. The rest are ranked across tasks and interpolated at the target ranks.
    """

    def compute_in_memory(rows: DataFrame) -> DataFrame:
        quantiles = F.percentile(value, list(levels.values()), F.col(FREQUENCY_COLUMN))
        return rows.groupBy(*keys).agg(
            *[quantiles[i].alias(name) for i, name in enumerate(levels)]
        )

    def compute_by_rank(rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy(*keys).agg(F.sum(FREQUENCY_COLUMN).alias("_size"))
        ranked = lookup_join(
            with_preceding_sum(rows, keys, [value], FREQUENCY_COLUMN, "_below"),
            sizes,
            keys,
        )
        return ranked.groupBy(*keys).agg(
            *[
                _interpolate_quantile(value, level).alias(name)
                for name, level in levels.items()
            ]
        )

    return apply_by_group_size(
        counts, keys, ordinary=compute_in_memory, crowded=compute_by_rank
    )


def with_quantile(
    df: DataFrame, keys: Sequence[str], value: str, level: float, name: str
) -> DataFrame:
    """Add the group's quantile to each row. Intended for many small groups, such as meter days."""

    def add_via_window(rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            name, F.percentile(value, level).over(Window.partitionBy(*keys))
        )

    def add_via_join(rows: DataFrame) -> DataFrame:
        return lookup_join(
            rows, exact_quantiles(rows, keys, value, {name: level}), keys
        )

    return apply_by_group_size(df, keys, ordinary=add_via_window, crowded=add_via_join)


def running_median(
    counts: DataFrame, keys: Sequence[str], step: str, value: str, name: str
) -> DataFrame:
    """Compute each group's exact cumulative median at every ``step``.

    ``counts`` is the output of :func:`value_counts` grouped by ``keys`` and ``step``. A group's
    sorted values form the leaves of an order-statistic tree. Each step searches for its two middle
    values using the cumulative count under each child at that step. Windows hold only a few rows
    per step, so a group may have any number of values, at a cost of O(log n) per value.
    """
    leaves = materialize(
        with_preceding_sum(counts, keys, [value, step], F.lit(1), "_node")
    )
    max_leaf_id = leaves.agg(F.max("_node")).first()[0] or 0
    step_counts = leaves.groupBy(*keys, step).agg(
        F.sum(FREQUENCY_COLUMN).alias("_added")
    )
    running_count = (
        F.sum("_added").over(Window.partitionBy(*keys).orderBy(step)).alias("_size")
    )
    median_rank = F.explode(F.expr("array((_size - 1) div 2, _size div 2)")).alias(
        "_rank"
    )
    searches = step_counts.select(*keys, step, running_count).select(
        *keys, step, F.lit(0).alias("_node"), median_rank
    )
    for shift in reversed(range(0, max_leaf_id.bit_length(), _CHILD_BITS)):
        children = leaves.withColumn("_node", F.shiftright("_node", shift))
        searches = _descend_one_level(searches, children, keys, step)
    middle_values = searches.join(
        leaves.select(*keys, "_node", value), [*keys, "_node"]
    )
    return middle_values.groupBy(*keys, step).agg(F.sum(F.col(value) / 2).alias(name))


def _descend_one_level(
    searches: DataFrame, children: DataFrame, keys: Sequence[str], step: str
) -> DataFrame:
    """Move each search to the child containing its ``_rank``, and rebase the rank to that child."""
    fanout, node = 1 << _CHILD_BITS, F.col("_node")
    prefix_columns = {child: f"_before{child}" for child in range(1, fanout)}
    prefix_counts = children.groupBy(
        *keys, step, F.shiftright(node, _CHILD_BITS).alias("_parent")
    ).agg(
        *[
            F.expr(
                f"sum(if(_node % {fanout} < {n}, {FREQUENCY_COLUMN}, 0)) AS {prefix_columns[n]}"
            )
            for n in prefix_columns
        ]
    )
    combined = prefix_counts.withColumnRenamed("_parent", "_node").unionByName(
        searches, allowMissingColumns=True
    )
    running_window = Window.partitionBy(*keys, node).orderBy(step)
    skipped_counts = F.filter("_before", lambda count: count <= F.col("_rank"))
    child_rank = (F.col("_rank") - F.zeroifnull(F.array_max("_passed"))).alias("_rank")
    return (
        combined.withColumn(
            "_before",
            F.array(
                *[F.sum(name).over(running_window) for name in prefix_columns.values()]
            ),
        )
        .filter(F.col("_rank").isNotNull())
        .withColumn("_passed", skipped_counts)
        .select(
            *keys, step, (node * fanout + F.size("_passed")).alias("_node"), child_rank
        )
    )


def _interpolate_quantile(value: str, level: float) -> Column:
    position = (F.col("_size") - 1) * level
    lower = F.max(F.when(F.col("_below") <= F.floor(position), F.col(value)))
    upper = F.max(F.when(F.col("_below") <= F.ceil(position), F.col(value)))
    return lower + (upper - lower) * F.max(position - F.floor(position))
