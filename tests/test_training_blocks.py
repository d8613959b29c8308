"""Training rows are joined and packed once, yielding the same sample and gains as unpacked rows."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from loadloom.plans import blocks


def test_map_sorted_groups_yields_complete_sorted_groups_in_bounded_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "TASK_ROWS", 500)
    df = spark.range(9_000).select(
        (F.col("id") % 900).alias("key"), (-F.col("id")).alias("at")
    )

    def batch_to_arrays(batch):
        return pa.record_batch(
            {name: [batch[name].to_pylist()] for name in ("key", "at")}
        )

    schema = "key array<long>, at array<long>"
    result_rows = blocks.map_sorted_groups(
        df, ["key"], ["at"], 9_000, batch_to_arrays, schema
    ).collect()
    batches = [list(zip(row.key, row.at)) for row in result_rows]
    assert all(batch == sorted(batch) and len(batch) < 1_000 for batch in batches)
    assert (
        sum(map(len, batches)) == 9_000
        and sum(len(set(row.key)) for row in result_rows) == 900
    )
