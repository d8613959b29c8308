"""Test that every query with a SQL definition returns the same rows as that SQL.

Results are compared on the sample fleet, empty tables and edge-case (``awkward``) tables. The
edge-case run uses low session limits to force the large-data code paths.
"""

import pytest

from loadloom.queries.definitions import has_definition
from tests.support import assert_same_rows, run_reference_sql, discover_queries

CASES = [
    pytest.param(dataset, name, marks=pytest.mark.runs(dataset, name))
    for dataset in ("sample", "awkward", "empty")
    for name in filter(has_definition, discover_queries())
]


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(request, results, tables, name):
    folder = request.getfixturevalue(f"{tables}_folder")
    assert_same_rows(results[tables, name].result(), run_reference_sql(folder, name))
