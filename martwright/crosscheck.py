"""Independent DuckDB reference SQL for cross-checking query results against a second engine.

Each statement is stored as `<name>.sql` in the `sql` directory next to the query's code. A `-- uses: a, b` line
includes `a.sql` and `b.sql` as CTEs. Input tables must be registered as views under their own names.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _collect_with_dependencies(name: str, statements: dict[str, str]) -> dict[str, str]:
    """Add the named statement and its transitive dependencies to `statements`, dependencies first."""
    if name not in statements:
        sql = _SQL_FILES[name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                _collect_with_dependencies(dependency, statements)
        statements[name] = sql
    return statements


def has_duckdb_sql(name: str) -> bool:
    """Return whether reference SQL exists for `name`. Approximate queries and models have none."""
    return name in _SQL_FILES


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained SQL statement for `name`, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _collect_with_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
