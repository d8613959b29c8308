"""Run standard queries in a dedicated Spark session and print their scan and shuffle metrics.

Arguments: a scratch directory, a table directory, and names. Each name is either a query or a
``module:function`` scenario that labels its own steps with :func:`run_in_job_group`. Metrics come
from Spark's event log, so they include checkpoint jobs, which no longer appear in the query plan.
"""

import json
import subprocess
import sys
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import partial
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from loadloom import build_session
from tests.conftest import FAST_STARTUP_JVM_OPTIONS
from tests.support import discover_queries


def measure_queries(
    scratch_dir: Path, folder: str, *names: str
) -> dict[str, dict[str, int]]:
    """Run this module in a subprocess and return the metrics it prints."""
    command = [sys.executable, "-m", "tests.measure", str(scratch_dir), folder, *names]
    output = subprocess.check_output(
        command, cwd=Path(__file__).parents[1], timeout=900
    )
    return json.loads(output.splitlines()[-1])


def run_in_job_group(
    spark: SparkSession, group_id: str, func: Callable[[], DataFrame | None]
) -> None:
    """Call ``func`` in the given job group and force evaluation of any DataFrame it returns."""
    spark.sparkContext.setJobGroup(group_id, group_id)
    if (result := func()) is not None:
        result.write.format("noop").mode("append").save()


def run_queries_in_job_groups(scratch_dir: Path, folder: str, names: list[str]) -> None:
    """Run each query in a job group named after it."""
    settings = {
        "spark.master": "local[2]",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "2",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": scratch_dir.as_uri(),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    with build_session("loadloom measurements", settings) as spark:
        for name in names:
            query = resolve_name(name) if ":" in name else discover_queries()[name]
            run_in_job_group(spark, name, partial(query, spark, folder))


def aggregate_metrics_by_query(event_log: Path) -> dict[str, Counter]:
    """Sum the Parquet rows scanned and the shuffle rows and bytes written for each query."""
    query_by_stage = {}
    scan_stages = set()
    totals = defaultdict(Counter)
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            stage = event["Stage Info"]
            query_by_stage[stage["Stage ID"]] = event["Properties"]["spark.jobGroup.id"]
            if any(rdd["Name"] == "FileScanRDD" for rdd in stage["RDD Info"]):
                scan_stages.add(stage["Stage ID"])
        elif event["Event"] == "SparkListenerTaskEnd":
            stage, metrics = event["Stage ID"], event["Task Metrics"]
            totals[query_by_stage[stage]].update(
                scanned=metrics["Input Metrics"]["Records Read"]
                * (stage in scan_stages),
                shuffled=metrics["Shuffle Write Metrics"]["Shuffle Records Written"],
                bytes=metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"],
            )
    return totals


if __name__ == "__main__":
    run_queries_in_job_groups(Path(sys.argv[1]), sys.argv[2], sys.argv[3:])
    print(
        json.dumps(aggregate_metrics_by_query(next(Path(sys.argv[1]).glob("local-*"))))
    )
