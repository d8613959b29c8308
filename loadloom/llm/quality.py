"""Quality classification by perplexity under a language model trained on trusted text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.llm.corpus import (
    ROW_KEY,
    materialize_and_release,
    text_or_empty,
    join_decisions,
)
from loadloom.llm.perplexity import fit_sharded_model, compute_perplexities
from loadloom.plans.quantiles import exact_quantiles
from loadloom.plans.skew import lookup_join
from loadloom.plans.workspace import materialize

# Bytes of text scored against each replica of the model's shards.
BYTES_PER_PARTITION = 1 << 29


@dataclass(frozen=True)
class QualitySettings:
    """The n-gram ``order``, training size and threshold (``tolerance`` times a ``quantile``).

    Two options each add a column for custom filtering rules; neither affects ``is_kept``.
    ``length_bands`` lists each band's maximum token count and adds ``band_max_perplexity``: the
    threshold from trusted texts of the same language and band, or null if there are none.
    ``repeat_reach`` adds ``repeat_share``: the fraction of tokens that end an n-gram seen at most
    that many tokens earlier. It detects repetition of common words, which has low perplexity.
    """

    order: int = 3
    max_training_texts: int = 8_000
    quantile: float = 0.99
    tolerance: float = 2.0
    length_bands: tuple[int, ...] = ()
    repeat_reach: int = 0


DEFAULT_SETTINGS = QualitySettings()


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of documents labelled as high quality and not labelled as toxic."""
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def classify_quality(
    documents: DataFrame,
    trusted: DataFrame,
    settings: QualitySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add ``perplexity``, ``max_perplexity``, ``threshold_from`` and ``is_kept`` to each document.

    ``trusted`` lists the ``doc_id`` of high-quality documents. An interpolated modified Kneser-Ney
    model is fitted to half of their distinct texts, sampled by hash and capped at
    ``max_training_texts``. Thresholds come from the exact perplexity quantile of the held-out
    trusted texts in each ``language``. Languages with none fall back to the ``pooled`` quantile.

    Null text is scored as empty text, and texts are never truncated. A null language forms its own
    group. The threshold is inclusive, and all documents are kept if there are no held-out texts.
    Duplicate rows get identical results, a null id is never trusted, and empty input returns no
    rows. Other columns pass through unless they share a name with an output column.
    """
    return join_decisions(
        documents, _join_key(), _classify_texts(documents, trusted, settings)
    )


def drop_rejected(
    documents: DataFrame,
    trusted: DataFrame,
    settings: QualitySettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the documents that pass :func:`classify_quality`, with their columns unchanged."""
    rejected = (
        _classify_texts(documents, trusted, settings)
        .filter(~F.col("is_kept"))
        .select(ROW_KEY)
    )
    return join_decisions(documents, _join_key(), rejected, "left_anti", sparse=True)


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def _join_key() -> Column:
    return F.struct(_text_hash().alias("digest"), F.struct("lang").alias("language"))


def _classify_texts(
    documents: DataFrame, trusted: DataFrame, settings: QualitySettings
) -> DataFrame:
    texts = _distinct_texts(documents, trusted)
    sample = _training_sample(texts, settings.max_training_texts)
    model = fit_sharded_model(_get_sample_texts(documents, sample), settings.order)

    num_partitions = (
        texts.agg(F.sum("bytes")).first()[0] or 0
    ) // BYTES_PER_PARTITION + 1
    scores = compute_perplexities(
        documents, _text_hash(), model, num_partitions, settings.repeat_reach
    )
    scores = materialize_and_release(scores.withColumnRenamed(ROW_KEY, "digest"))
    band = sum(
        ((F.col("n_tokens") > end).cast("int") for end in settings.length_bands),
        F.lit(0),
    )
    scored = materialize(
        lookup_join(texts, scores, ["digest"]).withColumn("band", band)
    )
    held_out = lookup_join(scored.filter("is_trusted"), sample, ["digest"], "left_anti")

    def compute_thresholds(output_col: str, *keys: str) -> DataFrame:
        quantiles = exact_quantiles(
            held_out, keys, "perplexity", {output_col: settings.quantile}
        )
        return quantiles.withColumn(output_col, F.col(output_col) * settings.tolerance)

    # Every held-out text is trusted, so grouping by is_trusted yields a single global group.
    pooled = compute_thresholds("pooled", "is_trusted").agg(F.max("pooled")).first()[0]
    threshold = F.coalesce("own", F.lit(pooled))
    threshold_from = F.when(F.col("own").isNotNull(), "language").when(
        threshold.isNotNull(), "pooled"
    )
    with_thresholds = lookup_join(
        scored, compute_thresholds("own", "language"), ["language"]
    )
    optional_cols = []
    if settings.length_bands:
        band_thresholds = compute_thresholds("band_max_perplexity", "language", "band")
        with_thresholds = lookup_join(
            with_thresholds, band_thresholds, ["language", "band"]
        )
        optional_cols.append(F.col("band_max_perplexity"))
    if settings.repeat_reach:
        optional_cols.append(
            (F.col("n_repeats") / F.col("n_tokens")).alias("repeat_share")
        )
    return with_thresholds.select(
        F.struct("digest", "language").alias(ROW_KEY),
        "perplexity",
        threshold.alias("max_perplexity"),
        threshold_from.alias("threshold_from"),
        F.coalesce(F.col("perplexity") <= threshold, F.lit(True)).alias("is_kept"),
        *optional_cols,
    )


def _distinct_texts(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return one row per text and language, with total bytes and whether any copy is trusted."""
    keyed = documents.select(
        "doc_id", _join_key().alias("key"), F.octet_length("text").alias("bytes")
    )
    trusted_flags = trusted.select("doc_id").distinct().withColumn("mark", F.lit(True))
    return materialize(
        lookup_join(keyed, trusted_flags, ["doc_id"])
        .groupBy("key.digest", "key.language")
        .agg(F.sum("bytes").alias("bytes"), (F.count("mark") > 0).alias("is_trusted"))
    )


def _training_sample(texts: DataFrame, max_training_texts: int) -> DataFrame:
    candidates = texts.filter("is_trusted").select("digest").distinct()
    sample_size = min(max_training_texts, (candidates.count() + 1) // 2)
    return materialize(candidates.orderBy("digest").limit(sample_size))


def _get_sample_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the deduplicated texts in the sample, using each digest as the ``doc_id``."""
    texts = documents.select(
        _text_hash().alias("digest"), text_or_empty().alias("text")
    )
    sample_texts = lookup_join(texts, sample, ["digest"], "left_semi").distinct()
    return sample_texts.withColumnRenamed("digest", "doc_id")
