"""A pipeline resumes after a failure without rerunning completed stages."""

import pytest
from pyspark.sql import functions as F

from loadloom.llm.stages import read_stage_log, run_stages
from tests.llm.support import documents
from tests.support import collect_tuples


@pytest.fixture
def folders(spark, tmp_path):
    docs_df = documents(spark, [(n, f"text {n}") for n in range(10)])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path), str(tmp_path / "output")


def keeping(condition):
    return lambda spark, docs, tables: docs.filter(condition)


def failing(spark, docs, tables):
    return docs.filter(F.assert_true(F.col("doc_id") < 8, "broken on purpose").isNull())


def test_rerun_skips_completed_stages(spark, folders):
    with pytest.raises(Exception, match="broken on purpose"):
        run_stages(
            spark, [("even", keeping("doc_id % 2 = 0")), ("late", failing)], *folders
        )

    result_df = run_stages(
        spark, [("even", failing), ("late", keeping("doc_id > 3"))], *folders
    )

    assert collect_tuples(result_df, "doc_id") == [(4,), (6,), (8,)]
    assert collect_tuples(read_stage_log(spark, folders[1]), "stage", "rows") == [
        ("even", 5),
        ("late", 3),
    ]


def test_stage_reruns_when_upstream_stage_is_replaced(spark, folders):
    downstream_stage = "late", keeping("doc_id > 5")
    run_stages(spark, [("none", keeping("false")), downstream_stage], *folders)
    result_df = run_stages(
        spark, [("odd", keeping("doc_id % 2 = 1")), downstream_stage], *folders
    )
    assert collect_tuples(result_df, "doc_id") == [(7,), (9,)]
