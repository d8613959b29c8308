"""Gradient-boosted regression trees, trained on histograms aggregated over packed row blocks.

Boosting scans all rows once per level of every tree. MLlib processes one row object at a time.
Here a row is one byte per feature plus its residual, so the cache is small and each pass is
vectorized. Binning, splitting and tree weights match MLlib, so the resulting trees are identical.
"""

import gc
import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loadloom.forecasting.training import drawn_by_position
from loadloom.plans.blocks import Batches, coalesce_batches

# Approximate sample size for computing bin edges. The trees are trained on all rows.
BIN_EDGE_SAMPLE_ROWS = 10_000
PACKED_SCHEMA = "bins binary, labels binary"
# Bin indices must fit in a byte, and sampling can produce slightly more bins than requested.
MAX_BINS = 128
# Rows per task, about 60 MB packed. A dataset that fits in one task avoids a Spark job per pass.
TASK_ROWS = 3_000_000
# Intervals, in trees, for re-caching the residuals and for checkpointing to truncate lineage.
TREES_PER_CACHE = 5
TREES_PER_CHECKPOINT = 25
# Interval, in trees, for recomputing the root histogram so rounding errors do not accumulate.
_TREES_PER_ROOT = 20
# Above this many partitions, histograms are first merged on the executors with treeReduce.
_MAX_DRIVER_HISTOGRAMS = 256
# Gains within this relative tolerance are tied, and the first candidate split is selected.
_TIE_TOLERANCE = 1e-10


class Split(NamedTuple):
    """Moves rows from ``leaf`` to a new leaf: bins > ``last_bin`` if ``above``, else the rest."""

    leaf: int
    feature: int
    last_bin: int
    above: bool


class Tree(NamedTuple):
    """The n-th split creates leaf n. ``values`` holds each leaf's weighted prediction."""

    splits: list[Split]
    values: list[float]


class PackedTrainingSet(NamedTuple):
    """A training set's row count, bin edges, and the blocks produced by :func:`packed`."""

    rows: int
    borders: list[list[float]]
    blocks: DataFrame


class _Block(NamedTuple):
    bins: np.ndarray
    residuals: np.ndarray


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model implementing the subset of the MLlib model API that forecasters use."""

    borders: list[list[float]]
    trees: list[Tree]
    prediction: str

    @property
    def numFeatures(self) -> int:
        """The length of the arrays in ``features``."""
        return len(self.borders)

    @property
    def getNumTrees(self) -> int:
        """The number of trees."""
        return len(self.trees)

    def predict(self, features: pa.Array) -> np.ndarray:
        """Return a prediction for each feature array."""
        return self.predict_binned(bin_features(features, self.borders))

    def predict_binned(self, bins: np.ndarray) -> np.ndarray:
        """Predict from features binned by :func:`bin_features` with this model's bin edges."""
        return sum(_predict_tree(tree, bins) for tree in self.trees)

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add a prediction column computed from the ``features`` array column."""

        @F.arrow_udf("double")
        def predict_udf(features: pa.Array) -> pa.Array:
            return pa.array(self.predict(features))

        return rows.withColumn(self.prediction, predict_udf("features"))

    def save(self, path: str) -> None:
        """Write the model as JSON to a new directory."""
        model_json = F.lit(json.dumps(vars(self)))
        SparkSession.active().range(1, numPartitions=1).select(model_json).write.text(
            path
        )

    @classmethod
    def load(cls, path: str) -> "BoostedTrees":
        """Read a model written by :meth:`save`."""
        saved = json.loads(SparkSession.active().read.text(path).first()[0])
        trees = [
            Tree(list(map(Split._make, splits)), values)
            for splits, values in saved["trees"]
        ]
        return cls(saved["borders"], trees, saved["prediction"])


class HistogramBooster(GBTRegressor):
    """Fits :class:`BoostedTrees` with squared loss on materialized data with a ``features`` array.

    Supported MLlib params are the label and prediction columns, ``maxIter``, ``maxDepth``,
    ``maxBins``, ``stepSize``, ``minInstancesPerNode`` and ``seed``. Callers that already have
    packed blocks can also set ``packed`` to avoid reading the dataset row by row.
    """

    packed: PackedTrainingSet | None = None

    def _fit(self, dataset: DataFrame) -> BoostedTrees:
        if self.getLossType() != "squared" or self.getMaxBins() > MAX_BINS:
            raise ValueError(
                f"only the squared error and up to {MAX_BINS} bins are supported"
            )
        count, borders, packed_df = self.packed or self._pack(dataset)
        builder = _TreeBuilder(
            trees=self.getMaxIter(),
            depth=self.getMaxDepth(),
            rate=self.getStepSize(),
            min_leaf_rows=self.getMinInstancesPerNode(),
            width=max(map(len, borders)) + 1,
        )

        def partition_blocks(num_partitions: int) -> RDD:
            repartitioned = packed_df.repartition(num_partitions).sortWithinPartitions(
                *packed_df.columns
            )
            return repartitioned.rdd.map(_unpacked)

        if count <= TASK_ROWS:
            trees = partition_blocks(1).mapPartitions(builder.in_task).collect()
        else:
            # Models are fitted in pairs, so partition for full task waves on half the cores.
            task_slots = math.ceil(
                dataset.sparkSession.sparkContext.defaultParallelism / 2
            )
            trees = builder.across_tasks(
                partition_blocks(task_slots * math.ceil(count / TASK_ROWS / task_slots))
            )
        return BoostedTrees(borders, trees, self.getPredictionCol())

    def _pack(self, dataset: DataFrame) -> PackedTrainingSet:
        count = dataset.count()
        borders = bin_borders(dataset, count, self.getMaxBins(), self.getSeed())
        features = [F.col("features")[i] for i in range(len(borders))]
        examples = dataset.select(*features, F.col(self.getLabelCol()).cast("double"))
        return PackedTrainingSet(
            count, borders, examples.mapInArrow(partial(packed, borders), PACKED_SCHEMA)
        )


@dataclass(frozen=True)
class _TreeBuilder:
    trees: int
    depth: int
    rate: float
    min_leaf_rows: int
    width: int

    def in_task(self, blocks: Iterator[_Block]) -> list[Tree]:
        local_blocks, trees, root_hist = list(blocks), [], None

        def aggregate_histograms(*args) -> np.ndarray:
            return sum(self._histograms([], *args, block) for block in local_blocks)

        for tree_idx in range(self.trees):
            tree, root_hist = self._tree(tree_idx, root_hist, aggregate_histograms)
            trees.append(tree)
            local_blocks = [_after([tree], block) for block in local_blocks]
        return trees

    def across_tasks(self, blocks: RDD) -> list[Tree]:
        cached_rdds, trees, pending_trees, root_hist = [], [], [], None

        def aggregate_histograms(*args) -> np.ndarray:
            block_hists = cached_rdds[-1].map(
                partial(self._histograms, pending_trees, *args)
            )
            use_tree_reduce = block_hists.getNumPartitions() > _MAX_DRIVER_HISTOGRAMS
            return (
                block_hists.treeReduce(np.add)
                if use_tree_reduce
                else block_hists.reduce(np.add)
            )

        try:
            for tree_idx in range(self.trees):
                should_checkpoint = (
                    tree_idx > 0 and tree_idx % TREES_PER_CHECKPOINT == 0
                )
                if should_checkpoint or tree_idx % TREES_PER_CACHE == 0:
                    current = (
                        cached_rdds[-1].map(partial(_after, pending_trees))
                        if trees
                        else blocks
                    )
                    cached_rdds.append(
                        current.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                    )
                    pending_trees = []
                if should_checkpoint:
                    cached_rdds[-1].checkpoint()
                tree, root_hist = self._tree(tree_idx, root_hist, aggregate_histograms)
                trees, pending_trees = [*trees, tree], [*pending_trees, tree]
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return trees

    def _tree(
        self,
        number: int,
        root_hist: np.ndarray | None,
        aggregate_histograms: Callable[..., np.ndarray],
    ) -> tuple[Tree, np.ndarray | None]:
        """Build a tree in one pass per level, using histogram subtraction for the larger child.

        All residuals in a leaf shift by the same amount, so the next tree's root histogram can be
        derived from the leaf counts. It is returned with the tree, or None if it needs recomputing.
        """
        if root_hist is None:
            root_hist = aggregate_histograms([], 0, True)[0]
        reuse_root = number + 1 < self.trees and (number + 1) % _TREES_PER_ROOT > 0
        splits, leaf_hists, leaf_counts = [], {0: root_hist}, {0: root_hist[0]}
        totals = [root_hist[:, 0].sum(axis=1)]
        for level in range(1, self.depth + 1):
            first_leaf = len(totals)
            is_last_level = level == self.depth
            for leaf, histogram in leaf_hists.items():
                if best := self._best_split(leaf, histogram):
                    split, new_leaf_totals = best
                    splits.append(split)
                    totals[leaf] = totals[leaf] - new_leaf_totals
                    totals.append(new_leaf_totals)
            if len(totals) == first_leaf or (is_last_level and not reuse_root):
                break
            parent_hists, leaf_hists = leaf_hists, {}
            for new_leaf, histogram in enumerate(
                aggregate_histograms(splits, first_leaf, not is_last_level), first_leaf
            ):
                parent = splits[new_leaf - 1].leaf
                leaf_hists |= {
                    parent: parent_hists[parent][: len(histogram)] - histogram,
                    new_leaf: histogram,
                }
            leaf_counts |= {
                leaf: histogram[0] for leaf, histogram in leaf_hists.items()
            }
        # The first tree has weight 1, and the squared-error gradient is twice the residual.
        weight = 2 * self.rate if number else 1.0
        tree = Tree(splits, [float(weight * total / count) for count, total in totals])
        if not (reuse_root and splits):
            return tree, None
        prediction_sums = sum(
            value * leaf_counts[leaf] for leaf, value in enumerate(tree.values)
        )
        return tree, np.stack([root_hist[0], root_hist[1] - prediction_sums])

    def _best_split(
        self, leaf: int, histogram: np.ndarray
    ) -> tuple[Split, np.ndarray] | None:
        """Return the split that most reduces squared error, with the new leaf's count and sum."""
        left = histogram.cumsum(axis=2)
        right = left[:, :, -1:] - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = left[0] * right[0] * (left[1] / left[0] - right[1] / right[0]) ** 2
        gains[np.minimum(left[0], right[0]) < self.min_leaf_rows] = 0
        if not gains.max() > 0:
            return None
        feature, last_bin = divmod(
            int(np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))), self.width
        )
        left_totals = left[:, feature, last_bin]
        right_totals = right[:, feature, last_bin]
        is_right_smaller = bool(right_totals[0] < left_totals[0])
        return Split(leaf, feature, last_bin, is_right_smaller), (
            right_totals if is_right_smaller else left_totals
        )

    def _histograms(
        self,
        pending_trees: list[Tree],
        splits: list[Split],
        first: int,
        with_sums: bool,
        block: _Block,
    ) -> np.ndarray:
        """Compute counts and optional residual sums by feature and bin for leaves >= ``first``.

        Predictions from ``pending_trees`` have not yet been subtracted from the block's residuals.
        """
        _freeze_gc()
        (bins, residuals), num_leaves = block, len(splits) + 1 - first
        leaves = _assign_leaves(splits, bins)
        rows = slice(None)
        if first:
            rows = np.flatnonzero(leaves >= first)
            bins = bins.take(rows, axis=1)
            leaves = leaves.take(rows)
        weights = [None]
        if with_sums:
            weights.append(
                _after(pending_trees, _Block(bins, residuals[rows])).residuals
            )
        # Aggregate two features at once in a 2D histogram; its marginals are their 1D histograms.
        shape = num_leaves, self.width, self.width
        size = math.prod(shape)
        offsets = (leaves - first).astype(np.min_scalar_type(size)) * self.width**2
        joint_hists = np.empty((len(weights), (len(bins) + 1) // 2, size))
        for pair in range(joint_hists.shape[1]):
            pair_bins = bins[2 * pair : 2 * pair + 2]
            flat_idx = (
                offsets + (pair_bins[0] * np.uint16(self.width) + pair_bins[-1])
            ).astype(np.intp)
            for stat_idx, weight in enumerate(weights):
                joint_hists[stat_idx, pair] = np.bincount(
                    flat_idx, weight, minlength=size
                )
        joint_hists = joint_hists.reshape(len(weights), -1, *shape)
        marginals = np.stack(
            [np.einsum(f"...ij->...{dim}", joint_hists) for dim in "ij"], axis=2
        )
        marginals = marginals.reshape(len(weights), -1, num_leaves, self.width)
        return marginals[:, : len(bins)].transpose(2, 0, 1, 3)


@cache
def _freeze_gc() -> None:
    """Exempt live objects from the worker's per-task GC, which can cost as much as a data pass."""
    gc.collect()
    gc.freeze()


def _assign_leaves(splits: Sequence[Split], bins: np.ndarray) -> np.ndarray:
    leaves = np.zeros(bins.shape[1], np.min_scalar_type(len(splits)))
    for new_leaf, (parent, feature, last_bin, above) in enumerate(splits, 1):
        mask = bins[feature] > last_bin if above else bins[feature] <= last_bin
        leaves += (mask & (leaves == parent)).view(np.uint8) * leaves.dtype.type(
            new_leaf - parent
        )
    return leaves


def _predict_tree(tree: Tree, bins: np.ndarray) -> np.ndarray:
    return np.array(tree.values).take(_assign_leaves(tree.splits, bins))


def _after(trees: Sequence[Tree], block: _Block) -> _Block:
    bins, residuals = block
    for tree in trees:
        residuals = residuals - _predict_tree(tree, bins)
    return _Block(bins, residuals)


def bin_features(features: pa.Array, borders: list[list[float]]) -> np.ndarray:
    """Return one row of bin indices per feature; a value on a bin edge falls in the lower bin."""
    return bin_columns(
        features.flatten().to_numpy().reshape(-1, len(borders)).T, borders
    )


def bin_columns(columns: Iterable, borders: list[list[float]]) -> np.ndarray:
    """Like :func:`bin_features`, but with one input column per feature."""
    arrays = (np.ascontiguousarray(column, float) for column in columns)
    above_edge_masks = (
        column > np.array(edges)[:, None] for column, edges in zip(arrays, borders)
    )
    return np.stack(
        [mask.view(np.uint8).sum(axis=0, dtype=np.uint8) for mask in above_edge_masks]
    )


def packed(borders: list[list[float]], batches: Batches) -> Batches:
    """Pack feature columns and a trailing label column into :data:`PACKED_SCHEMA` blocks."""
    for block in coalesce_batches(batches):
        *features, labels = block.columns
        fields = bin_columns(features, borders), labels.to_numpy().astype(float)
        yield pa.record_batch(
            [[field.tobytes()] for field in fields], names=["bins", "labels"]
        )


def _unpacked(row: Row) -> _Block:
    labels = np.frombuffer(row.labels)
    return _Block(np.frombuffer(row.bins, np.uint8).reshape(-1, len(labels)), labels)


def bin_borders(
    dataset: DataFrame,
    count: int,
    bins: int,
    seed: int,
    draw: Callable[[float, int], DataFrame] | None = None,
) -> list[list[float]]:
    """Compute each feature's bin edges for a dataset of ``count`` rows.

    ``draw(fraction, seed)`` returns the sample to use and defaults to :func:`drawn_by_position`.
    """
    draw = draw or partial(drawn_by_position, dataset)
    fraction = min(max(bins**2, BIN_EDGE_SAMPLE_ROWS) / count, 1.0)
    sample_df = draw(fraction, seed) if fraction < 1 else dataset
    sample = sample_df.select("features").toArrow()["features"].combine_chunks()
    columns = sample.flatten().to_numpy().reshape(len(sample), -1).T.astype(float)
    return [
        _compute_bin_edges(column, fraction * count, min(bins, count))
        for column in columns
    ]


def _compute_bin_edges(
    sample: np.ndarray, expected_size: float, bins: int
) -> list[float]:
    """Compute approximate equal-frequency bin edges, zero-padding a sample to ``expected_size``."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (num_zeros := expected_size - counts.sum()) > 1e-9:
        zero_idx = np.searchsorted(values, 0)
        values = np.insert(values, zero_idx, 0)
        counts = np.insert(counts.astype(float), zero_idx, num_zeros)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(midpoints) < bins:
        return midpoints
    edges = []
    target_count = expected_size / bins
    cumulative_counts = counts.cumsum().tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
            target_count += expected_size / bins
    return edges
