"""Random forests that stay on the executors, or are fitted and checkpointed in batches of trees.

MLlib keeps the entire model on the driver and sends it to every scoring task, and the size of deep
trees grows with the training set. Trees are therefore trained on the executors that apply them,
unless they need to be saved. A forest averages independent trees, so a saved forest is composed of
smaller MLlib forests, each trained on all rows and released after scoring.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadloom.forecasting.bagging import with_bagged_predictions
from loadloom.forecasting.training import fit_or_load
from loadloom.plans.threads import map_concurrently
from loadloom.plans.workspace import materialize

# MLlib increments the seed per partition, so batch seeds must be far apart to avoid overlap.
_SEED_STRIDE = 1_000_003


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. MLlib supports a maximum ``depth`` of 30.

    A batch holds as many trees as are guaranteed to fit in ``max_batch_nodes``, but at least one.
    """

    trees: int = 100
    depth: int = 16
    min_leaf_rows: int = 1
    max_batch_nodes: int = 500_000

    def batches(self, train_count: int) -> list[int]:
        """Return the number of trees in each batch, given the number of training rows."""
        max_leaves = min(2**self.depth, max(train_count // self.min_leaf_rows, 1))
        batch_size = max(self.max_batch_nodes // (2 * max_leaves - 1), 1)
        return [
            min(batch_size, self.trees - start)
            for start in range(0, self.trees, batch_size)
        ]


DEEP_FOREST = ForestSettings()


def with_forest_predictions(
    df: DataFrame,
    training_set: DataFrame,
    targets: Mapping[str, str],
    settings: ForestSettings = DEEP_FOREST,
    seed: int = 0,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Train a forest per label in ``targets`` and add its predictions under the mapped column name.

    ``df`` must have a ``features`` vector column. If ``checkpoint_dir`` is given, every batch is
    saved there, and a later call on the same training set fits only the missing batches.
    """
    batch_sizes = settings.batches(training_set.count())
    seeds = [seed + i * _SEED_STRIDE for i in range(len(batch_sizes))]
    if checkpoint_dir is None:
        tree_ranges = [
            range(*bounds) for bounds in pairwise(accumulate(batch_sizes, initial=0))
        ]
        tree_params = settings.depth, settings.min_leaf_rows
        return with_bagged_predictions(
            df, training_set, targets, dict(zip(seeds, tree_ranges)), *tree_params
        )

    def add_batch_predictions(
        scored: DataFrame, batch_seed: int, num_trees: int
    ) -> DataFrame:
        def fit(label: str) -> RandomForestRegressionModel:
            estimator = RandomForestRegressor(
                labelCol=label,
                predictionCol="_vote",
                numTrees=num_trees,
                maxDepth=settings.depth,
                minInstancesPerNode=settings.min_leaf_rows,
                featureSubsetStrategy="all",
                seed=batch_seed,
            )
            return fit_or_load(
                estimator, training_set, RandomForestRegressionModel, checkpoint_dir
            )

        for label, forest in map_concurrently(
            df.sparkSession, fit, list(targets)
        ).items():
            weighted_sum = F.col(targets[label]) + F.col("_vote") * (
                num_trees / settings.trees
            )
            scored = (
                forest.transform(scored)
                .withColumn(targets[label], weighted_sum)
                .drop("_vote")
            )
        return materialize(scored)

    predictions = df.withColumns(dict.fromkeys(targets.values(), F.lit(0.0)))
    for batch in zip(seeds, batch_sizes):
        predictions = add_batch_predictions(predictions, *batch)
    return predictions
