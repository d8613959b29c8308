"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages except the last return the ``documents`` schema.
"""

import argparse
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.llm.corpus import WORD_PATTERN, read_corpus_table
from loadloom.llm.line_dedup import remove_repeated_runs
from loadloom.llm.mixing import drop_unused
from loadloom.llm.piece_codec import encode_documents
from loadloom.llm.piece_model import PieceModel
from loadloom.llm.quality import drop_rejected, trusted_ids
from loadloom.llm.queries import MAX_DIFFERING_BITS, MIXTURE, SHINGLE_WORDS
from loadloom.llm.simhash import drop_near_duplicates
from loadloom.llm.stages import read_stage_log, run_stages
from loadloom.plans.workspace import new_checkpoint_path
from loadloom.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Documents retaining a smaller fraction of their characters after line dedup are near duplicates.
MIN_UNIQUE_RATIO = 0.2


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier; see :func:`classify_quality` for edge cases."""
    trusted = trusted_ids(read_corpus_table(spark, sf_dir, "labels"))
    return drop_rejected(docs.select(DOCUMENT_COLUMNS), trusted)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs of lines, recompute ``n_chars``, and drop leftover fragments.

    Line dedup reduces an edited copy to its edited lines. These no longer resemble the original, so
    the next stage would miss the near duplicate. Unmodified documents are always kept, even if the
    text is null or empty. See :func:`remove_repeated_runs` for other edge cases.
    """
    is_modified = F.col("removed_lines") > 0
    length = F.length("text")
    is_fragment = (length < MIN_UNIQUE_RATIO * F.col("uncut")) | ~F.col("text").rlike(
        WORD_PATTERN
    )
    deduped = remove_repeated_runs(
        docs.select(*DOCUMENT_COLUMNS, length.alias("uncut"))
    )
    recounted = deduped.withColumn(
        "n_chars", F.when(is_modified, length).otherwise(F.col("n_chars"))
    )
    return recounted.filter(~is_modified | ~is_fragment).select(DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts with no words, including nulls, form one cluster, and long texts are not truncated. A null
    id is kept only if its cluster has no other id. Duplicate rows collapse to one, extra columns
    are dropped, and empty input returns no rows.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the default source mixture, capped at one epoch to avoid reintroducing duplicates.

    See :func:`mix_sources` for edge cases.
    """
    return drop_unused(docs.select(DOCUMENT_COLUMNS), replace(MIXTURE, max_epochs=1))


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``ids`` and record a round-trip check in ``is_lossless``.

    Null text is treated as empty. See :func:`encode_documents` for other edge cases.
    """
    encoded = encode_documents(
        docs, PieceModel.load(), ["doc_id", "lang", "source"], verify=True
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece_encoding", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared checkpoint directory."""
    return run_stages(spark, STAGES, sf_dir, new_checkpoint_path(spark, "corpus"))


def main() -> None:
    """Run or resume the pipeline in the given output directory and print the completed stages."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the results; give it again to resume a run"
    )
    args = parser.parse_args()
    spark = build_session("loadloom corpus pipeline")
    run_stages(spark, STAGES, args.tables, args.output)
    read_stage_log(spark, args.output).select("stage", "rows", "result").show(
        truncate=False
    )


if __name__ == "__main__":
    main()
