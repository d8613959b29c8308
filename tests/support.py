"""Shared test helpers for building small tables and comparing results."""

import inspect
import pkgutil
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from importlib import import_module
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import loadloom.queries
from loadloom.plans.skew import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from loadloom.queries.definitions import load_query_sql
from loadloom.schemas import TABLE_SCHEMAS, SeriesColumns
from loadloom.sources.tables import table_path

# Force the large-data code paths on small inputs: avoid broadcasts and split groups into chunks.
LOW_LIMIT_SETTINGS = {
    MAX_GROUP_ROWS: "40",
    MAX_BROADCAST_BYTES: "2000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

Table = DataFrame | pa.Table


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, folder)`` functions in the ``queries`` package, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(loadloom.queries.__path__, "loadloom.queries."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            has_query_signature = list(inspect.signature(function).parameters) == [
                "spark",
                "folder",
            ]
            if has_query_signature and not name.startswith("_"):
                queries[name] = function
    return queries


def utc(text: str) -> datetime:
    """Parse text like ``2025-03-03 10:00`` as UTC. The date defaults to Monday 2025-03-03."""
    timestamp_text = text if "-" in text else f"2025-03-03 {text}"
    return datetime.fromisoformat(timestamp_text).replace(tzinfo=timezone.utc)


def arrow_table(rows: list[dict], schema: str) -> pa.Table:
    """Build an Arrow table with a Spark DDL schema, filling missing fields with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame from rows and a DDL schema or table name. Missing fields are null."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    column_names = StructType.fromDDL(schema).names
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]
    return spark.createDataFrame(arrow_table(records, schema), schema)


def make_series_df(
    spark: SparkSession, series: SeriesColumns, points: Iterable[tuple], key: str = "m"
) -> DataFrame:
    """Build one time series from (time, value) pairs, parsing string times with :func:`utc`."""
    schema = f"{series.key} string, {series.time} timestamp, {series.value} double"
    rows = [
        (key, utc(time) if isinstance(time, str) else time, value)
        for time, value in points
    ]
    return make_df(spark, schema, rows)


def make_spaced_points(
    values: Iterable, step: timedelta, start: str = "00:00"
) -> list[tuple]:
    """Pair values with evenly spaced timestamps."""
    return [(utc(start) + i * step, value) for i, value in enumerate(values)]


def read_csv_lines(folder: Path) -> list[str]:
    """Read the part files of a CSV output in name order, keeping only the first header."""
    parts = [
        part.read_text("utf-8").splitlines() for part in sorted(folder.glob("part-*"))
    ]
    return [*parts[0][:1], *[line for part in parts for line in part[1:]]]


def run_reference_sql(folder: str, name: str, **overrides: pa.Table) -> pa.Table:
    """Run a query's reference SQL in DuckDB. ``overrides`` replace stored tables by name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            stored_table = connection.read_parquet(table_path(folder, table_name))
            connection.register(table_name, overrides.get(table_name, stored_table))
        return connection.sql(load_query_sql(name)).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def as_arrow(table: Table) -> pa.Table:
    """Convert a table to Arrow with timezone-naive UTC timestamps."""
    collected = table.toArrow() if isinstance(table, DataFrame) else table
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in collected.schema
    ]
    return collected.cast(pa.schema(fields))


def as_pandas(table: Table) -> pd.DataFrame:
    """Convert a table to pandas with timezone-naive UTC timestamps."""
    return as_arrow(table).to_pandas()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*(columns or df.columns))
    return [
        tuple(row.values())
        for row in selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    ]


def assert_same_rows(actual: Table, expected: Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual = as_arrow(actual)
    expected = as_arrow(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9
            )
        else:
            matches = pc.equal(left, right).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(matches | pc.and_(left.is_null(), right.is_null()).to_numpy())
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first in\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by binned floats. Bin edges are offset from round numbers."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    keys = table.drop_columns(float_columns)
    for name in float_columns:
        keys = keys.append_column(
            name, pc.floor(pc.add(pc.multiply(table[name], 1e5), 0.31831))
        )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
