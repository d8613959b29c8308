"""Queries that run the corpus operators with standard settings on a directory of tables."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.llm.corpus import read_corpus_table, text_or_empty
from loadloom.llm.lexical_search import rank_documents
from loadloom.llm.line_dedup import remove_repeated_runs
from loadloom.llm.lm_scoring import score_documents
from loadloom.llm.mixing import MixtureConfig, mix_sources
from loadloom.llm.nearest import build_index, find_nearest_neighbours
from loadloom.llm.piece_codec import decode_documents, encode_documents
from loadloom.llm.piece_model import PieceModel
from loadloom.llm.quality import QualitySettings, classify_quality, trusted_ids
from loadloom.llm.secret_scan import RANDOM, RULES, SecretScanner, find_secrets
from loadloom.llm.sharding import assign_shards, with_slots
from loadloom.llm.simhash import simhash_groups
from loadloom.llm.top_k import quantize, top_inner_products

FOLDS, HELD_OUT_FOLD = 7, 2
QUERY_EVERY, NEIGHBOURS = 50, 5
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 2
SHARD_COUNT = 8
RANKED_DOCUMENTS = 50
REPEAT_MAX_DISTANCE = 50

MIXTURE = MixtureConfig(
    domains={
        **dict.fromkeys(["src10", "src11", "src12", "src13"], "news"),
        **dict.fromkeys(["src14", "src15", "src16"], "books"),
        **dict.fromkeys(["src17", "src18", "src19"], "science"),
    },
    default_domain="web",
    domain_weights={"web": 0.45, "news": 0.15, "books": 0.2, "science": 0.2},
    language_weights={"en": 3.0, "de": 1.0, "es": 1.0, "fr": 1.0},
    corpus_share=0.8,
    max_epochs=2,
    seed=17,
)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on six of seven folds."""
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    scores = score_documents(
        read_corpus_table(spark, data_dir, "documents"), fold != HELD_OUT_FOLD
    )
    return scores.select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        *["n_tokens", "n_known", "train_tokens", "base_score", "score"],
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines and report how much was removed per document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_runs(documents.select("doc_id", "text"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all documents, and return digests of the token ids and decoded texts."""

    @F.arrow_udf("string")
    def hash_ids(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        rows = (
            ids[start:stop].astype("<u4") for start, stop in zip(offsets, offsets[1:])
        )
        return pa.array([sha256(row).hexdigest() for row in rows], pa.string())

    model = PieceModel.load()
    encoded = encode_documents(read_corpus_table(spark, data_dir, "documents"), model)
    return decode_documents(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        hash_ids("ids").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine similarity for every fiftieth vector."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), _select_query_vectors(embeddings), NEIGHBOURS
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five inner products of quantized vectors for every fiftieth vector."""
    quantized = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(_select_query_vectors(quantized), quantized, NEIGHBOURS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id among its near duplicates."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = simhash_groups(documents, SHINGLE_WORDS, MAX_DIFFERING_BITS)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across eight shards of nearly equal byte size."""
    documents = read_corpus_table(spark, data_dir, "documents")
    with_checksum = documents.withColumn("text_crc32", F.crc32(text_or_empty()))
    sharded = assign_shards(with_checksum, SHARD_COUNT)
    manifest = sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard"
    )
    return with_slots(manifest).withColumn("grown_shard", F.lit(None).cast("int"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the standard mixture."""
    mixed = mix_sources(read_corpus_table(spark, data_dir, "documents"), MIXTURE)
    return mixed.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether it is kept."""
    trusted = trusted_ids(read_corpus_table(spark, data_dir, "labels"))
    settings = QualitySettings(repeat_reach=REPEAT_MAX_DISTANCE)
    classified = classify_quality(
        read_corpus_table(spark, data_dir, "documents"), trusted, settings
    )
    quality_cols = "perplexity", "max_perplexity", "threshold_from", "is_kept"
    return classified.select("doc_id", "lang", *quality_cols, "repeat_share")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of rule-matched secrets, plus all spans as text."""

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    scanner = SecretScanner.load(whole_matches=True)
    scanned = find_secrets(read_corpus_table(spark, data_dir, "documents"), scanner)
    rule_matches = F.filter("secrets", lambda secret: secret["kind"] != RANDOM)
    return scanned.select(
        "doc_id",
        *[count_secrets(rule.kind) for rule in RULES],
        F.sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifty documents by BM25 score for each benchmark item."""
    items = read_corpus_table(spark, data_dir, "benchmark")
    return rank_documents(
        items, read_corpus_table(spark, data_dir, "documents"), RANKED_DOCUMENTS
    )


def _select_query_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
