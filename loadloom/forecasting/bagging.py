"""Bagged regression trees, trained and applied on executors and never collected to the driver.

Spark groups each tree's bootstrap sample and the rows to score by tree and node. If a node fits in
one task, that task builds its whole subtree and emits only predictions (votes). Larger nodes are
first split using distributed histogram aggregation. Sampling, binning and splitting match MLlib.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loadloom.forecasting.boosting import bin_borders, bin_features
from loadloom.plans.threads import map_concurrently
from loadloom.plans.workspace import materialize

NUM_BINS = 32
# Maximum rows (training plus scoring) in a node whose subtree is built in a single task.
NODE_ROWS = 1_000_000
# Votes are aggregated in buckets of this many row ids.
ROWS_PER_VOTE_BUCKET = 10_000
# Maximum number of nodes whose histograms are held in memory at once.
_NODE_BATCH_SIZE = 256


class _Node(NamedTuple):
    """Key of a tree node. The root has ``number`` 1, and the children of n are 2n and 2n + 1."""

    label: int
    tree: int
    number: int


class _BestSplits(NamedTuple):
    """Each node's best split. Moments are the count, sum and sum of squares of the labels."""

    is_split: np.ndarray
    feature: np.ndarray
    last_bin: np.ndarray
    moments_below: np.ndarray
    moments_above: np.ndarray


def with_bagged_predictions(
    rows: DataFrame,
    train_df: DataFrame,
    targets: Mapping[str, str],
    trees_by_seed: Mapping[int, range],
    depth: int,
    min_leaf_rows: int,
) -> DataFrame:
    """Add the mean prediction of all trees; ``targets`` maps label columns to output columns.

    Both DataFrames need a ``features`` vector column, and ``train_df`` must be materialized. Trees
    with the same seed share their bin edges.
    """
    spark = rows.sparkSession
    row_id = F.monotonically_increasing_id()
    features = vector_to_array("features").alias("features")
    labels = F.array(*targets).cast("array<double>").alias("labels")
    rows = materialize(rows.withColumn("_row", row_id))
    labeled = train_df.select(row_id.alias("_row"), features, labels)
    count = train_df.count()
    borders = map_concurrently(
        spark, partial(bin_borders, labeled, count, NUM_BINS), list(trees_by_seed)
    )
    packed_dfs = []
    schema = "tree int, row_ids binary, bins binary, labels binary"
    for seed, trees in trees_by_seed.items():
        pack = partial(_pack_tree_blocks, borders[seed], trees)
        packed_dfs.append(
            _bootstrap_sample(labeled, trees, seed).mapInArrow(pack, schema)
        )
        packed_dfs.append(rows.select("_row", features).mapInArrow(pack, schema))
    blocks = (
        reduce(DataFrame.union, packed_dfs)
        .coalesce(spark.sparkContext.defaultParallelism)
        .rdd
    )

    num_bins = 1 + max(
        len(edges) for seed_edges in borders.values() for edges in seed_edges
    )
    num_trees = sum(map(len, trees_by_seed.values()))
    builder = _ForestBuilder(num_trees, len(targets), depth, min_leaf_rows, num_bins)
    num_root_rows = count + rows.count()
    if num_root_rows > NODE_ROWS:
        blocks.persist(StorageLevel.DISK_ONLY)
    try:
        means = spark.createDataFrame(
            builder.mean_votes(blocks, num_root_rows), "_row long, _means array<double>"
        )
        predictions = {
            name: F.col("_means")[i] for i, name in enumerate(targets.values())
        }
        return materialize(
            rows.join(means, "_row").withColumns(predictions).drop("_row", "_means")
        )
    finally:
        blocks.unpersist()


@dataclass(frozen=True)
class _ForestBuilder:
    trees: int
    labels: int
    depth: int
    min_leaf_rows: int
    width: int

    def mean_votes(self, packed_rdd: RDD, num_root_rows: int) -> RDD:
        """Return ``(row id, mean prediction per label)`` for each scoring row."""
        sc = packed_rdd.context
        blocks = packed_rdd.flatMap(self._unpacked)
        vote_rdds = []
        total_rows = num_root_rows * self.trees * self.labels
        num_partitions = max(sc.defaultParallelism, math.ceil(total_rows / NODE_ROWS))
        while num_root_rows > NODE_ROWS and (
            splits := self._crowded(blocks, num_partitions, NODE_ROWS)
        ):
            if not all(split.is_split for split in splits.values()):
                vote_rdds.append(blocks.flatMap(partial(_emit_leaf_votes, splits)))
            blocks = blocks.flatMap(partial(_split_block, splits))
        vote_rdds.append(blocks.groupByKey(num_partitions).flatMap(self._subtree_votes))
        return (
            sc.union(vote_rdds)
            .groupByKey(num_partitions)
            .values()
            .flatMap(self._tallied)
        )

    def _unpacked(self, row: Row) -> Iterator[tuple[_Node, np.ndarray]]:
        ids = np.frombuffer(row.row_ids, np.int64)
        bins = np.frombuffer(row.bins, np.uint8).reshape(len(ids), -1)
        fields = [
            ("id", "i8"),
            ("bins", "u1", bins.shape[1:]),
            ("label", "f8"),
            ("is_drawn", "?"),
        ]
        for label_idx in range(self.labels):
            block = np.zeros(len(ids), fields)
            block["id"], block["bins"] = ids, bins
            if row.labels:
                block["label"] = np.frombuffer(row.labels)[label_idx :: self.labels]
                block["is_drawn"] = True
            yield _Node(label_idx, row.tree, 1), block

    def _crowded(
        self, blocks: RDD, num_partitions: int, max_rows: int
    ) -> dict[_Node, _BestSplits]:
        """Find the best split for each node with more than ``max_rows`` rows."""

        def aggregate_block(block: np.ndarray) -> tuple[int, np.ndarray]:
            train_rows = block[block["is_drawn"]]
            node_idx = np.zeros(len(train_rows), int)
            moments = train_rows["label"] ** np.arange(3)[:, None]
            return len(block), self._histograms(
                node_idx, 1, train_rows["bins"], moments
            )

        def find_split(
            item: tuple[_Node, tuple[int, np.ndarray]],
        ) -> tuple[_Node, _BestSplits]:
            node, (_, histograms) = item
            split = self._best_splits(histograms, None)
            return node, split._replace(
                is_split=split.is_split & (node.number < 2**self.depth)
            )

        node_stats = blocks.mapValues(aggregate_block).reduceByKey(
            lambda a, b: (a[0] + b[0], a[1] + b[1]), num_partitions
        )
        return (
            node_stats.filter(lambda item: item[1][0] > max_rows)
            .map(find_split)
            .collectAsMap()
        )

    def _subtree_votes(
        self, item: tuple[_Node, Iterable[np.ndarray]]
    ) -> Iterator[tuple]:
        """Build a node's subtree level by level and return its votes for the scoring rows."""
        node = item[0]
        rows = np.concatenate(list(item[1]))
        train_rows = rows[rows["is_drawn"]]
        scoring_rows = rows[~rows["is_drawn"]]
        _, unique_idx, weights = np.unique(
            train_rows["id"], return_index=True, return_counts=True
        )
        bins = train_rows["bins"][unique_idx]
        labels = train_rows["label"][unique_idx]
        moments = np.stack([weights, weights * labels, weights * labels * labels])
        node_idx = np.zeros(len(bins), int)
        totals = moments.sum(axis=1, keepdims=True)
        votes = np.repeat(_mean(totals), len(scoring_rows))
        pending = np.arange(len(scoring_rows))
        pending_nodes = np.zeros(len(scoring_rows), int)
        for level in range(node.number.bit_length() - 1, self.depth):
            if not len(node_idx):
                break
            order = np.argsort(node_idx, kind="stable")
            node_idx = node_idx[order]
            bins = bins.take(order, 0)
            moments = moments.take(order, 1)
            splits = self._level(
                node_idx, bins, moments, _variance(totals) if level else None
            )
            totals = np.stack(
                [splits.moments_below, splits.moments_above], axis=2
            ).reshape(3, -1)
            child_exists = splits.is_split.repeat(2)
            is_active = child_exists & (
                np.abs(_variance(totals)) >= np.finfo(float).eps
            )
            active_idx = is_active.cumsum() - 1

            child = _route_to_children(
                splits, pending_nodes, scoring_rows["bins"].take(pending, 0)
            )
            votes[pending] = np.where(
                child_exists[child], _mean(totals)[child], votes[pending]
            )
            pending = pending[is_active[child]]
            pending_nodes = active_idx[child[is_active[child]]]

            child = _route_to_children(splits, node_idx, bins)
            active_rows = np.flatnonzero(is_active[child])
            totals = totals[:, is_active]
            node_idx = active_idx[child[active_rows]]
            bins = bins.take(active_rows, 0)
            moments = moments.take(active_rows, 1)
        return _partition_votes(node, scoring_rows["id"], votes)

    def _level(
        self,
        node_idx: np.ndarray,
        bins: np.ndarray,
        moments: np.ndarray,
        impurity: np.ndarray | None,
    ) -> _BestSplits:
        """Find the best splits for one tree level. Rows must be sorted by ``node_idx``."""
        batch_splits, num_nodes = [], node_idx[-1] + 1
        for start in range(0, num_nodes, _NODE_BATCH_SIZE):
            end = min(start + _NODE_BATCH_SIZE, num_nodes)
            batch = slice(*np.searchsorted(node_idx, [start, end]))
            histograms = self._histograms(
                node_idx[batch] - start, end - start, bins[batch], moments[:, batch]
            )
            batch_splits.append(
                self._best_splits(
                    histograms, None if impurity is None else impurity[start:end]
                )
            )
        return _BestSplits(
            *[np.concatenate(parts, axis=-1) for parts in zip(*batch_splits)]
        )

    def _histograms(
        self,
        node_idx: np.ndarray,
        num_nodes: int,
        bins: np.ndarray,
        moments: np.ndarray,
    ) -> np.ndarray:
        """Sum each moment by node, feature and bin."""
        shape = num_nodes, bins.shape[1], self.width
        flat_idx = (
            (node_idx[:, None] * shape[1] + np.arange(shape[1])) * self.width + bins
        ).ravel()
        sums = [
            np.bincount(flat_idx, moment.repeat(shape[1]), math.prod(shape))
            for moment in moments
        ]
        return np.reshape(sums, (3, *shape))

    def _best_splits(
        self, histograms: np.ndarray, impurity: np.ndarray | None
    ) -> _BestSplits:
        """Find each node's first maximum-gain split; ``impurity`` is its variance, if known."""
        left = histograms.cumsum(axis=3)
        right = left[..., -1:] - left
        left, right = (side.reshape(*side.shape[:2], -1) for side in (left, right))
        parent = left[..., :1] + right[..., :1]
        gains = _variance(parent) if impurity is None else impurity[:, None]
        count = parent[0].clip(1)
        gains = (
            gains
            - left[0] / count * _variance(left)
            - right[0] / count * _variance(right)
        )
        gains[np.minimum(left[0], right[0]) < self.min_leaf_rows] = 0
        nodes = np.arange(len(gains))
        best = gains.argmax(axis=1)
        child_moments = left[:, nodes, best], right[:, nodes, best]
        return _BestSplits(
            gains[nodes, best] > 0, *np.divmod(best, self.width), *child_moments
        )

    def _tallied(
        self, vote_batches: Iterable[tuple]
    ) -> Iterator[tuple[int, list[float]]]:
        """Average one bucket's votes, summing in tree order so that results are deterministic."""
        sums = np.zeros((ROWS_PER_VOTE_BUCKET, self.labels))
        has_votes = np.zeros(ROWS_PER_VOTE_BUCKET, bool)
        for node, ids, votes in sorted(vote_batches, key=lambda batch: batch[0]):
            sums[ids % ROWS_PER_VOTE_BUCKET, node.label] += votes
            has_votes[ids % ROWS_PER_VOTE_BUCKET] = True
        row_ids = (
            np.flatnonzero(has_votes)
            + ids[0] // ROWS_PER_VOTE_BUCKET * ROWS_PER_VOTE_BUCKET
        )
        return zip(row_ids.tolist(), (sums[has_votes] / self.trees).tolist())


def _mean(moments: np.ndarray) -> np.ndarray:
    return moments[1] / np.maximum(moments[0], 1)


def _variance(moments: np.ndarray) -> np.ndarray:
    count = np.maximum(moments[0], 1)
    return (moments[2] - moments[1] * moments[1] / count) / count


def _route_to_children(
    splits: _BestSplits, node_idx: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    feature_bins = bins[np.arange(len(bins)), splits.feature[node_idx]]
    return 2 * node_idx + (feature_bins > splits.last_bin[node_idx])


def _partition_votes(
    node: _Node, ids: np.ndarray, votes: np.ndarray
) -> Iterator[tuple]:
    """Key a node's votes by row id bucket for aggregation."""
    order = np.argsort(ids)
    buckets, starts = np.unique(ids[order] // ROWS_PER_VOTE_BUCKET, return_index=True)
    for bucket, rows in zip(buckets.tolist(), np.split(order, starts[1:])):
        yield bucket, (node, ids[rows], votes[rows])


def _emit_leaf_votes(
    crowded: dict[_Node, _BestSplits], item: tuple[_Node, np.ndarray]
) -> Iterator[tuple]:
    node, block = item
    if (split := crowded.get(node)) and not split.is_split:
        ids = block["id"][~block["is_drawn"]]
        vote = _mean(split.moments_below + split.moments_above)
        yield from _partition_votes(node, ids, vote.repeat(len(ids)))


def _split_block(
    crowded: dict[_Node, _BestSplits], item: tuple[_Node, np.ndarray]
) -> Iterator[tuple]:
    node, block = item
    if (split := crowded.get(node)) is None:
        yield item
    elif split.is_split:
        sides = _route_to_children(split, np.zeros(len(block), int), block["bins"])
        for side in np.unique(sides).tolist():
            yield node._replace(number=2 * node.number + side), block[sides == side]


def _bootstrap_sample(train_df: DataFrame, trees: range, seed: int) -> DataFrame:
    """Sample rows with replacement for each tree, identified by the added ``tree`` column."""
    spark = train_df.sparkSession
    exploded = train_df.withColumn(
        "tree", F.explode(F.sequence(F.lit(trees[0]), F.lit(trees[-1])))
    )
    # The JVM stratified sampler is the only Spark sampler that selects the same rows as MLlib.
    int_encoder = spark._jvm.org.apache.spark.sql.Encoders.INT()
    strata = getattr(exploded.select(F.lit(0))._jdf, "as")(int_encoder).javaRDD()
    sampled = (
        strata.zip(exploded._jdf.javaRDD())
        .sampleByKey(True, {0: 1.0}, seed + 1)
        .values()
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled, exploded._jdf.schema()), spark
    )


def _pack_tree_blocks(
    borders: list[list[float]], trees: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one block per tree: its sampled training rows, or all scoring rows."""
    for batch in filter(len, batches):
        ids = batch["_row"].to_numpy()
        bins = bin_features(batch["features"], borders).T
        is_training = "tree" in batch.schema.names
        labels = batch["labels"].flatten().to_numpy() if is_training else np.empty(0)
        for tree in trees:
            mask = (
                batch["tree"].to_numpy() == tree
                if is_training
                else np.ones(len(ids), bool)
            )
            if mask.any():
                arrays = ids, bins, labels.reshape(len(ids), -1)
                fields = [[array[mask].tobytes()] for array in arrays]
                names = ["tree", "row_ids", "bins", "labels"]
                yield pa.record_batch(
                    [pa.array([tree], pa.int32()), *fields], names=names
                )
