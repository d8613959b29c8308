"""Unaffected texts are not shuffled, even when the per-row decisions are too large to broadcast."""

from pathlib import Path

import corpus_pipeline
from loadloom.llm import queries
from loadloom.llm.corpus import read_corpus_table
from loadloom.plans.skew import MAX_BROADCAST_BYTES
from loadloom.sources.tables import table_path
from tests.measure import measure_queries, run_in_job_group


def without_broadcasts(spark, data_dir):
    spark.conf.set(MAX_BROADCAST_BYTES, "2000")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = read_corpus_table(spark, data_dir, "documents")
    run_in_job_group(spark, "all texts", lambda: docs_df.repartition(2))
    run_in_job_group(spark, "shards", lambda: queries.shard_manifest(spark, data_dir))
    run_in_job_group(
        spark, "lines", lambda: queries.deduplicated_lines(spark, data_dir)
    )
    run_in_job_group(
        spark,
        "mix",
        lambda: corpus_pipeline.mix_to_target_weights(spark, docs_df, data_dir),
    )


def test_shuffles_only_modified_or_dropped_texts(sample_folder, tmp_path):
    metrics = measure_queries(tmp_path, sample_folder, f"{__name__}:without_broadcasts")
    shuffle_ratios = {
        name: stats["bytes"] / metrics["all texts"]["bytes"]
        for name, stats in metrics.items()
    }
    assert (
        metrics["all texts"]["bytes"]
        > Path(table_path(sample_folder, "documents")).stat().st_size
    )
    assert (
        shuffle_ratios["shards"] < 0.15
        and shuffle_ratios["lines"] < 0.5
        and shuffle_ratios["mix"] < 0.5
    ), shuffle_ratios
