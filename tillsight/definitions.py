"""Reference SQL definitions of each job's output, for validating results on a single machine.

The queries target DuckDB, read views named after the input tables, and are stored next to the jobs
as `<name>.sql`. A `-- uses: a, b` line includes other definitions as CTEs with those names.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def list_definition_names() -> set[str]:
    """Return the names of all SQL definitions, covering both jobs and their shared steps."""
    return {path.stem for path in _PACKAGE.glob("*/*.sql")}


def load_sql_definition(name: str) -> str:
    """Return the named query with its transitive dependencies prepended as CTEs."""
    statements: dict[str, str] = {}

    def load_with_dependencies(definition_name: str) -> None:
        (path,) = _PACKAGE.glob(f"*/{definition_name}.sql")
        sql = path.read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                load_with_dependencies(dependency)
        statements.setdefault(definition_name, sql)

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
