"""Resumable execution of corpus pipeline stages.

Each stage attempt writes to its own directory and is logged only after the write completes.
Nothing is overwritten or deleted, and output from failed attempts is never read.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

LOG_FOLDER = "finished"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    tables_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run the named stages on ``documents`` in ``tables_dir``, writing results to ``output_dir``.

    A stage is skipped if the log has a completed run with the same name and source path. Only names
    and paths are compared, so use a new ``output_dir`` when the tables or stage settings change.
    """
    log_path = f"{output_dir}/{LOG_FOLDER}"
    # Append zero rows to initialize the log, so the first run needs no special handling.
    _build_log_entry(spark, "", "", "", 0).limit(0).write.mode("append").parquet(
        log_path
    )
    log_entries = read_stage_log(spark, output_dir).collect()
    checkpoints = {(entry.stage, entry.source): entry.result for entry in log_entries}

    source_path = table_path(tables_dir, "documents")
    for name, stage in stages:
        result_path = checkpoints.get((name, source_path))
        if result_path is None:
            result_path = f"{output_dir}/{name}-{uuid.uuid4().hex}"
            stage(spark, spark.read.parquet(source_path), tables_dir).write.parquet(
                result_path
            )
            row_count = spark.read.parquet(result_path).count()
            _build_log_entry(
                spark, name, source_path, result_path, row_count
            ).write.mode("append").parquet(log_path)
        source_path = result_path
    return spark.read.parquet(source_path)


def read_stage_log(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the log, oldest first: ``stage``, ``source``, ``result``, ``rows``, ``finished_at``."""
    return spark.read.parquet(f"{output_dir}/{LOG_FOLDER}").orderBy("finished_at")


def _build_log_entry(
    spark: SparkSession, stage: str, source_path: str, result_path: str, row_count: int
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        F.lit(stage).alias("stage"),
        F.lit(source_path).alias("source"),
        F.lit(result_path).alias("result"),
        F.lit(row_count).cast("long").alias("rows"),
        F.current_timestamp().alias("finished_at"),
    )
