"""SQL definitions of the standard queries."""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_definition(name: str) -> bool:
    """Return whether query ``name`` has a SQL definition. Model and approximate queries do not."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_query_sql(name: str) -> str:
    """Return a single DuckDB statement that computes query ``name`` from the stored tables.

    A file may declare dependencies on its first line (``-- uses: a, b``), which become CTEs.
    """
    statements: dict[str, str] = {}

    def load_with_dependencies(query_name: str) -> None:
        sql = (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
        uses_match = re.match(r"-- uses: (.*)", sql)
        for dependency in uses_match[1].split(", ") if uses_match else []:
            load_with_dependencies(dependency)
        statements.setdefault(query_name, sql)

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
