"""Strict string parsers for timestamps, numbers and URLs. Malformed input returns null.

Spark's built-in casts are too lenient for meter exports: they accept ``2025`` as a timestamp and
``12f`` as a number. Each parser therefore validates the format before casting.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadloom.functions.columns import ColumnOrName, as_column

_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_OFFSET = r"(?:Z|[+-]\d{2}:\d{2})"
_DECIMAL_NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string as ``timestamp_ltz``, applying its offset or defaulting to UTC."""
    text = as_column(text)
    with_offset = (
        F.when(_full_match(text, _DATE + _TIME + _OFFSET), text)
        .when(_full_match(text, _DATE + _TIME), F.concat(text, F.lit("Z")))
        .when(_full_match(text, _DATE), F.concat(text, F.lit("T00:00:00Z")))
    )
    return with_offset.try_cast("timestamp_ltz")


def parse_wall_clock(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string as local time (``timestamp_ntz``), ignoring any offset."""
    text = as_column(text)
    is_valid = _full_match(text, f"{_DATE}(?:{_TIME}{_OFFSET}?)?")
    return F.when(is_valid, text).try_cast("timestamp_ntz")


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal number; strings such as ``NaN``, ``n/a`` and ``412,5`` return null."""
    text = as_column(text)
    return F.when(_full_match(text, f" *{_DECIMAL_NUMBER} *"), text).try_cast("double")


def is_non_blank(text: ColumnOrName) -> Column:
    """Check if a string contains anything other than Unicode whitespace; false for null."""
    return F.coalesce(as_column(text).rlike(r"(?U)\S"), F.lit(False))


def split_lines(text: ColumnOrName) -> Column:
    """Split a string on LF or CRLF line endings."""
    return F.split(text, r"\r?\n|\r\z")


def split_csv_line(line: ColumnOrName, sep: str = ",") -> Column:
    """Split a CSV line on a single-character delimiter into any number of unquoted fields."""
    delim = re.escape(sep)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(sep), line),
        F.lit(rf"{delim}({_QUOTED_FIELD}(?={delim}|\z)|[^{delim}]*)"),
    )

    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(_full_match(field, _QUOTED_FIELD), unquoted).otherwise(field)

    return F.transform(raw_fields, unquote)


def to_absolute_url(href: ColumnOrName, base_url: str) -> Column:
    """Prepend ``base_url`` to a link that starts with a slash; null becomes an empty string."""
    href = F.coalesce(href, F.lit(""))
    return F.when(href.startswith("/"), F.concat(F.lit(base_url), href)).otherwise(href)
