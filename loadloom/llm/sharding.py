"""Sharding by vector bin packing: bytes, tokens and rows are balanced together.

Groups of identical texts are assigned in descending order of their largest share of any measure.
Each goes to the shard whose remaining capacity has the highest dot product with its demand
(Panigrahy et al., 2011). Groups of similar size form a tier. Each tier is hash-partitioned, and
each partition packs its share of the capacity in a separate task. Unused capacity carries over to
the next tier.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.corpus import ROW_KEY, text_or_empty, join_decisions, word_count
from loadloom.plans.ordered import with_row_number
from loadloom.plans.skew import sort_with_salting
from loadloom.plans.workspace import materialize
from loadloom.sources.tables import empty_table

MEASURES = ("bytes", "tokens", "rows")
# Maximum size ratio between groups in a tier, so each is small relative to a full partition.
TIER_RATIO = 64.0
GROUPS_PER_PARTITION = 20_000


def assign_shards(
    documents: DataFrame, num_shards: int, lane_groups: int = GROUPS_PER_PARTITION
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus one) and a zero-based ``shard`` to every document.

    Identical texts share a shard. A group goes to a shard with enough byte capacity, or else to the
    one with the most free bytes, so bytes stay balanced even when all three measures cannot. Ties
    go to the lowest shard. The result depends only on the texts, not their order or partitioning.

    Null text is treated as empty, so it has size 1 and is grouped with empty texts. Texts and
    groups are never split. Ids are not used, duplicate rows are each counted, and empty input
    returns no rows. Other columns pass through unless they share a name with an output column.
    """
    if num_shards < 1:
        raise ValueError("at least one shard is needed")
    text = text_or_empty()
    key = F.xxhash64(text)
    size = F.octet_length(text).cast("long") + 1
    demands = documents.select(key, size, word_count(text), F.lit(1))
    groups = materialize(
        demands.toDF(ROW_KEY, *MEASURES).groupBy(ROW_KEY).agg(*_sum_measures())
    )
    totals = np.array(
        [max(total or 0, 1) for total in groups.agg(*_sum_measures()).first()], float
    )
    max_share = F.greatest(
        *[F.col(name) / float(total) for name, total in zip(MEASURES, totals)]
    )
    groups = groups.withColumn(
        "tier", F.floor(F.log(TIER_RATIO, 1 / (max_share * num_shards)))
    )

    capacity = np.tile(
        _compute_shard_capacity(groups.filter("tier <= 0"), totals, num_shards),
        (num_shards, 1),
    )
    assignments = [empty_table(documents.sparkSession, f"{ROW_KEY} long, shard int")]
    tiers = groups.groupBy("tier").agg(F.count("*"), *_sum_measures())
    for tier, num_groups, *tier_demand in sorted(tiers.collect()):
        num_partitions = num_groups // max(lane_groups, 16 * num_shards) + 1
        tier_groups = groups.filter(F.col("tier") == tier).withColumn(
            "lane", F.pmod(ROW_KEY, F.lit(num_partitions))
        )
        packed = _bin_pack_partitions(
            tier_groups, np.array(tier_demand), capacity, totals
        )
        for shard, *load in packed.groupBy("shard").agg(*_sum_measures()).collect():
            capacity[shard] -= load
        assignments.append(packed.select(ROW_KEY, "shard"))
    return join_decisions(
        documents.withColumn("size", size), key, reduce(DataFrame.union, assignments)
    )


def with_slots(df: DataFrame) -> DataFrame:
    """Add ``slot``, a zero-based row number per ``shard``, ordered by ``doc_id`` with nulls first.

    Tied rows get consecutive slots. All columns are shuffled, so pass only those needed.
    """
    content = F.struct("*").alias("content")
    tagged = df.drop("slot").select("shard", "doc_id", content)
    tagged = materialize(tagged.withColumn("tag", F.monotonically_increasing_id()))
    numbered = with_row_number(tagged, ["shard"], ["doc_id", "tag"], "number")
    return numbered.select("content.*", (F.col("number") - 1).alias("slot"))


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new Parquet table partitioned by shard, each sorted by ``doc_id`` across files."""
    sort_with_salting(sharded, ["doc_id"], ["shard"]).write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in MEASURES]


def _compute_shard_capacity(
    largest_groups: DataFrame, totals: np.ndarray, num_shards: int
) -> np.ndarray:
    """Return the shard capacity for each measure, after oversized groups get dedicated shards.

    This collects the top tiers to the driver; they contain fewer than 200 groups per shard.
    """
    sizes = -np.sort(-_demand_matrix(largest_groups.toArrow()), axis=0)[
        : num_shards - 1
    ]
    remaining = totals - np.cumsum(np.vstack([np.zeros(len(totals)), sizes]), axis=0)
    return np.ceil(
        (remaining / (num_shards - np.arange(len(remaining)))[:, None]).min(axis=0)
    )


def _demand_matrix(groups: pa.Table) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in MEASURES])


def _bin_pack_partitions(
    tier_groups: DataFrame,
    tier_demand: np.ndarray,
    capacity: np.ndarray,
    totals: np.ndarray,
) -> DataFrame:
    """Assign each group a ``shard``, splitting capacity among partitions by share of demand."""

    def pack_partition(partition: pa.Table) -> pa.Table:
        keys = partition[ROW_KEY].to_numpy()
        demands = _demand_matrix(partition)
        residual = capacity * (demands.sum(axis=0) / np.maximum(tier_demand, 1))
        shard_ids = np.zeros(len(keys), np.int32)
        for group in np.lexsort((keys, -(demands / totals).max(axis=1))):
            fits = residual[:, 0] >= min(demands[group, 0], residual[:, 0].max())
            dot_products = (residual * (demands[group] / totals**2)).sum(axis=1)
            shard_ids[group] = np.where(fits, dot_products, -np.inf).argmax()
            residual[shard_ids[group]] -= demands[group]
        return partition.append_column("shard", pa.array(shard_ids))

    schema = tier_groups.withColumn("shard", F.lit(0)).schema
    return materialize(tier_groups.groupBy("lane").applyInArrow(pack_partition, schema))
