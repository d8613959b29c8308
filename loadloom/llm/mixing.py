"""Mix sources to target weights by allocating token budgets by domain, language and source."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadloom.llm.corpus import (
    ROW_KEY,
    row_key,
    text_or_empty,
    join_decisions,
    word_count,
)
from loadloom.plans.ordered import with_preceding_sum
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize

HIERARCHY_LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a data mixture.

    ``domains`` maps sources to domains; unmapped sources use ``default_domain``. Weights are
    relative to the siblings present in the data. Unlisted names use ``default_weight``, and a
    weight of 0 excludes the entire subtree. The budget is ``tokens`` if set, otherwise
    ``corpus_share`` of the total token count. Each document is used at most ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    default_domain: str = "other"
    default_weight: float = 1.0
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        explicit_weights = [
            weight for level in self.weights for weight in level.values()
        ]
        values = [
            *explicit_weights,
            self.default_weight,
            self.tokens or 0,
            self.corpus_share,
        ]
        if (
            not all(isfinite(value) and value >= 0 for value in values)
            or self.max_epochs < 1
        ):
            raise ValueError(
                "weights and budgets must not be negative, and max_epochs at least 1"
            )

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        """The weight mappings, in :data:`HIERARCHY_LEVELS` order."""
        return self.domain_weights, self.language_weights, self.source_weights


def mix_sources(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per sampled document and epoch, with ``domain``, ``n_tokens`` and ``epoch``.

    Tokens are counted as words. Each leaf from :func:`compute_leaf_budgets` is repeated for as many
    full epochs as its budget allows, numbered from 0. The final partial epoch takes documents in
    seeded random order until the budget is met, so a leaf exceeds its budget by less than the size
    of its last document.

    Null and empty texts have zero tokens and are sampled with their leaf; a leaf with no tokens
    produces no rows. Texts are never truncated. A null language or source uses the default weight,
    and IDs may be null. Rows with the same ID, text, language and source are counted separately but
    selected together. Empty input returns no rows. Other columns pass through unless their names
    conflict with the output columns.
    """
    epoch_counts = _compute_epoch_counts(documents, config).filter(F.col("uses") > 0)
    last_epoch = (F.col("uses") - 1).alias("epoch")
    sampled = epoch_counts.select(
        ROW_KEY, F.col("path")[0].alias("domain"), "n_tokens", last_epoch
    )
    epochs = F.explode(F.sequence(F.lit(0), "epoch"))
    return join_decisions(documents, _document_key(), sampled, "inner").withColumn(
        "epoch", epochs
    )


def drop_unused(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the input rows selected by :func:`mix_sources`, unchanged and without upsampling."""
    unused_keys = (
        _compute_epoch_counts(documents, config)
        .filter(F.col("uses") == 0)
        .select(ROW_KEY)
    )
    return join_decisions(
        documents, _document_key(), unused_keys, "left_anti", sparse=True
    )


def compute_leaf_budgets(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the token ``supply`` and ``budget`` for each ``domain``, ``lang`` and ``source``.

    A node's budget is split among its children by weight. Budget that exceeds a child's capacity is
    redistributed to its siblings first, and moves up the hierarchy only when all of them are at
    capacity. The budgets sum to the configured budget or the total capacity, whichever is smaller.
    """
    budgets = _allocate_budgets(_aggregate_document_tokens(documents, config), config)
    level_cols = [
        F.col("path")[depth].alias(name) for depth, name in enumerate(HIERARCHY_LEVELS)
    ]
    return budgets.select(*level_cols, "supply", "budget")


def _document_key() -> Column:
    return row_key("text", "lang", "source")


def _compute_epoch_counts(documents: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute the number of epochs that include each distinct row."""
    doc_tokens = _aggregate_document_tokens(documents, config)
    leaf_epochs = _allocate_budgets(doc_tokens, config).select(
        "path",
        F.expr("budget div greatest(supply, 1)").cast("int").alias("whole_epochs"),
        F.expr("budget % greatest(supply, 1)").alias("rest"),
    )
    sort_key = F.xxhash64(F.lit(config.seed), "whole_epochs", ROW_KEY)
    joined = lookup_join(doc_tokens, leaf_epochs, ["path"], "inner").withColumn(
        "draw", sort_key
    )
    ordered = with_preceding_sum(
        joined, ["path"], ["draw", ROW_KEY], "tokens", "tokens_before"
    )
    in_partial_epoch = F.col("tokens_before") < F.col("rest")
    return ordered.withColumn(
        "uses", F.col("whole_epochs") + in_partial_epoch.cast("int")
    )


def _aggregate_document_tokens(
    documents: DataFrame, config: MixtureConfig
) -> DataFrame:
    domain = _lookup_or_default(config.domains, F.col("source"), config.default_domain)
    counts = documents.select(
        _document_key().alias(ROW_KEY),
        F.array(domain, F.col("lang"), F.col("source")).alias("path"),
        word_count(text_or_empty()).alias("n_tokens"),
    )
    return materialize(
        counts.groupBy(*counts.columns).agg(F.sum("n_tokens").alias("tokens"))
    )


def _allocate_budgets(doc_tokens: DataFrame, config: MixtureConfig) -> DataFrame:
    """Aggregate capacities bottom-up, then allocate the budget top-down."""
    weights = [
        _lookup_or_default(level, F.col("path")[depth], config.default_weight).cast(
            "double"
        )
        for depth, level in enumerate(config.weights)
    ]
    capacity = F.when(
        F.least(*weights) > 0, F.col("supply") * config.max_epochs
    ).otherwise(0)
    leaf_tokens = doc_tokens.groupBy("path").agg(F.sum("tokens").alias("supply"))
    leaves = materialize(leaf_tokens.withColumn("capacity", capacity))
    total_budget = config.tokens
    if total_budget is None:
        total_budget = round(
            (leaves.agg(F.sum("supply")).first()[0] or 0) * config.corpus_share
        )

    parents = None
    for depth, weight in enumerate(weights):
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg(F.sum("capacity").alias("capacity"), F.sum("supply").alias("supply"))
            .withColumns({"parent": F.slice("path", 1, depth), "weight": weight})
        )
        if parents is None:
            nodes = nodes.withColumn("available", F.lit(total_budget).cast("long"))
        else:
            parent_budgets = parents.select("path", "budget").toDF(
                "parent", "available"
            )
            nodes = lookup_join(nodes, parent_budgets, ["parent"])
        parents = _allocate_among_siblings(nodes)
    return parents


def _allocate_among_siblings(nodes: DataFrame) -> DataFrame:
    """Allocate by water-filling: equal tokens per unit weight, up to each sibling's capacity."""
    siblings = Window.partitionBy("parent")
    by_capacity_ratio = siblings.orderBy(F.try_divide("capacity", "weight"), "path")
    preceding = by_capacity_ratio.rowsBetween(Window.unboundedPreceding, -1)
    remaining = siblings.orderBy(
        F.try_divide("capacity", "weight").desc(), F.desc("path")
    )
    # Each candidate fill level assumes that exactly the preceding siblings are at capacity. The
    # actual level is the maximum candidate.
    remaining_budget = F.col("available") - F.coalesce(
        F.sum("capacity").over(preceding), F.lit(0)
    )
    fill_level = F.try_divide(remaining_budget, F.sum("weight").over(remaining))
    share = F.coalesce(F.max("level").over(siblings) * F.col("weight"), F.lit(0.0))
    base_allocation = F.least(F.floor("share"), F.col("capacity"))
    has_capacity = F.col("whole") < F.col("capacity")
    largest_remainder = siblings.orderBy(
        ~has_capacity, F.col("whole") - F.col("share"), "path"
    )
    unallocated = F.col("available") - F.sum("whole").over(siblings)
    should_round_up = has_capacity & (
        F.row_number().over(largest_remainder) <= unallocated
    )
    return (
        nodes.withColumn("level", fill_level)
        .withColumn("share", share)
        .withColumn("whole", base_allocation)
        .select(
            "path",
            "supply",
            (F.col("whole") + should_round_up.cast("long")).alias("budget"),
        )
    )


def _lookup_or_default(mapping: Mapping, name: Column, default: str | float) -> Column:
    if not mapping:
        return F.lit(default)
    map_col = F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair])
    return F.coalesce(F.try_element_at(map_col, name), F.lit(default))
