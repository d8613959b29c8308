"""Corpus jobs that read Parquet and write results to a new directory, with a CLI entry point.

Each input may be a DataFrame or a path. Jobs never overwrite existing files, and each returns the
output table most useful for reviewing the run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.cli import build_parser, run_job
from loadloom.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from loadloom.llm.lexical_search import Bm25, rank_documents
from loadloom.llm.secret_scan import SecretScanner, redact_secrets
from loadloom.plans.workspace import materialize
from loadloom.schemas import require_columns
from loadloom.sources.tables import Input


def repair_chats(spark: SparkSession, conversations: Input, output: str) -> DataFrame:
    """Repair chat transcripts so that their turns alternate.

    Writes the repaired ``turns`` and a ``report`` of each conversation's issues and edits.
    """
    turns_df = _read_input(spark, conversations, "conv_id", "turn", "role", "text")
    repaired_df = materialize(repair_conversations(turns_df))
    explode_repaired_turns(repaired_df).write.parquet(f"{output}/turns")
    return _write_and_reload(build_repair_report(repaired_df), f"{output}/report")


def redact_documents(
    spark: SparkSession,
    documents: Input,
    output: str,
    *,
    vocabulary: str | None = None,
    mark: str = "[SECRET]",
) -> DataFrame:
    """Replace credentials in documents with a placeholder in a single scan.

    Writes the redacted ``documents``, with their spans in ``secrets``, and ``findings`` with one
    row per span. Neither contains the secret values. ``vocabulary`` is a tiktoken ranks file.
    """
    documents_df = _read_input(spark, documents, "doc_id", "text")
    redacted_df = redact_secrets(
        documents_df, SecretScanner.load(vocabulary), mark, spans="secrets"
    )
    reloaded_df = _write_and_reload(redacted_df, f"{output}/documents")
    return _write_and_reload(
        reloaded_df.select("doc_id", F.inline("secrets")), f"{output}/findings"
    )


def search_documents(
    spark: SparkSession,
    items: Input,
    documents: Input,
    output: str,
    *,
    k: int = 50,
    bm25: Bm25 = Bm25(),
) -> DataFrame:
    """Rank all documents for each item by BM25 and write the top ``k`` to ``rankings``."""
    items_df = _read_input(spark, items, "item_id", "text")
    documents_df = _read_input(spark, documents, "doc_id", "text")
    return _write_and_reload(
        rank_documents(items_df, documents_df, k, bm25), f"{output}/rankings"
    )


JOBS = (repair_chats, redact_documents, search_documents)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one of the :data:`JOBS`."""
    run_job(
        build_parser(JOBS, "loadloom.llm", "Prepare text for training."), argv, spark
    )


def _read_input(
    spark: SparkSession, source: Input, *required_columns: str
) -> DataFrame:
    df = source if isinstance(source, DataFrame) else spark.read.parquet(source)
    require_columns(df, required_columns)
    return df


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
