"""Test the corpus jobs through the CLI. All chats and credentials are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from loadloom.llm.jobs import main, redact_documents, repair_chats, search_documents
from loadloom.schemas import MissingColumnsError
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import make_df, collect_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ITEMS_SCHEMA = "item_id long, text string"


@pytest.fixture
def run(spark, tmp_path):
    """A helper that writes inputs to Parquet, runs a job on them and returns an output reader."""

    def run_job(job, input_dfs, *options):
        paths = [str(tmp_path / f"input-{index}") for index in range(len(input_dfs))]
        for df, path in zip(input_dfs, paths):
            df.write.parquet(path)
        main([job, *paths, str(tmp_path / "out"), *options], spark)
        return lambda name: spark.read.parquet(str(tmp_path / "out" / name))

    return run_job


def test_repair_writes_turns_and_report(spark, run):
    rows = [(1, 0, "user", "Why?"), (1, 1, "user", "Just so."), (2, 0, "user", " ")]
    read_output = run("repair-chats", [make_df(spark, TURNS_SCHEMA, rows)])
    assert collect_tuples(read_output("turns")) == [
        (1, 0, "user", "Why?"),
        (1, 1, "assistant", "Just so."),
    ]
    assert collect_tuples(read_output("report"), "conv_id", "cost", "audit") == [
        (1, 2, "KR"),
        (2, 3, "D"),
    ]


def test_redaction_outputs_do_not_leak_secret(spark, run, capsys):
    documents_df = documents(
        spark, [(1, "é password = hunter22 then", "en"), *EDGE_CASE_ROWS]
    )
    read_output = run("redact-documents", [documents_df], "--mark", "#")
    expected_df = documents(spark, [(1, "é password = # then", "en"), *EDGE_CASE_ROWS])
    assert collect_tuples(read_output("documents").drop("secrets")) == collect_tuples(
        expected_df
    )
    assert collect_tuples(read_output("findings")) == [(1, "assign", 13, 21, None)]
    assert "hunter22" not in capsys.readouterr().out


@pytest.mark.parametrize(("b_percent", "best"), [("0", 1), ("100", 2)])
def test_search_applies_cli_options(spark, run, b_percent, best):
    documents_df = documents(
        spark, [(1, "peak peak" + " other" * 20), (2, "Peak"), (3, "valley")]
    )
    items_df = make_df(spark, ITEMS_SCHEMA, [(7, "peak?")])
    read_output = run(
        "search-documents",
        [items_df, documents_df],
        "--k",
        "1",
        "--b-percent",
        b_percent,
    )
    assert collect_tuples(read_output("rankings"), "item_id", "rank", "doc_id") == [
        (7, 1, best)
    ]


def test_empty_inputs_produce_empty_outputs_and_rerun_does_not_overwrite(
    spark, tmp_path
):
    empty_df = documents(spark, [])
    output_dir = str(tmp_path)
    assert repair_chats(spark, make_df(spark, TURNS_SCHEMA, []), output_dir).isEmpty()
    assert search_documents(
        spark, make_df(spark, ITEMS_SCHEMA, []), empty_df, output_dir
    ).isEmpty()
    assert redact_documents(spark, empty_df, output_dir).isEmpty()
    with pytest.raises(AnalysisException):
        redact_documents(spark, empty_df, output_dir)


def test_missing_required_column_raises(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="role"):
        repair_chats(
            spark, make_df(spark, TURNS_SCHEMA, []).drop("role"), str(tmp_path)
        )
