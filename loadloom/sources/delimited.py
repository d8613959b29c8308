"""Read and write CSV files with a header row, for exchange with users and other tools."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loadloom.functions.text import parse_instant, parse_number, parse_wall_clock
from loadloom.plans.skew import sort_with_salting
from loadloom.schemas import require_columns
from loadloom.sources.tables import Input

_PARSERS = {
    "timestamp": parse_instant,
    "timestamp_ntz": parse_wall_clock,
    "double": parse_number,
}
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMATS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def csv_input(
    spark: SparkSession,
    source: Input,
    schema: str,
    *,
    sep: str,
    required: Sequence[str] = (),
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files that share a header, or return a DataFrame ``source`` unchanged.

    Columns are matched to ``schema`` by case-insensitive name or through ``aliases``, then cast to
    the declared type. Unparseable values become null and undeclared columns are dropped. A missing
    ``required`` column raises an error. Empty fields in required string columns are read as empty
    strings rather than null, so that readings without a meter id still form a series.
    """
    if isinstance(source, DataFrame):
        require_columns(source, required)
        return source
    raw_df = spark.read.options(**_DIALECT, sep=sep, enforceSchema=False).csv(source)
    header = raw_df.columns
    name_map = {
        name.lower(): alias
        for alias, name in (aliases or {}).items()
        if alias in header
    }
    name_map.update({name.lower(): name for name in header})
    fields = [
        field for field in StructType.fromDDL(schema) if field.name.lower() in name_map
    ]
    typed_df = raw_df.select(
        *[_cast_column(name_map[field.name.lower()], field) for field in fields]
    )
    require_columns(typed_df, required)
    return typed_df.fillna("", list(required))


def write_csv(
    df: DataFrame,
    path: str,
    *,
    sep: str = ",",
    sort_by: Sequence[str] = (),
    folder_per: Sequence[str] = (),
    compressed: bool = False,
) -> None:
    """Write CSV part files with headers and ISO 8601 timestamps to a new directory.

    ``sort_by`` sorts rows globally across the part files in file name order, with nulls last.
    ``folder_per`` lists partition columns, which are stored in directory names instead of fields.
    ``compressed`` writes gzip files, which :func:`csv_input` reads transparently.
    """
    if sort_by:
        df = sort_with_salting(df, sort_by, folder_per)
    writer = df.write.options(**_DIALECT, **_TIME_FORMATS, sep=sep)
    if compressed:
        writer = writer.options(**_FAST_GZIP_OPTIONS)
    writer.partitionBy(*folder_per).csv(path)


def _cast_column(name: str, field: StructField) -> Column:
    parser = _PARSERS.get(field.dataType.simpleString())
    raw_col = F.col(f"`{name}`")
    return (parser(raw_col) if parser else raw_col.try_cast(field.dataType)).alias(
        field.name
    )
