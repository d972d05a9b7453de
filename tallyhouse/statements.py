"""Reference SQL that defines each expected result, stored in the ``sql`` folder next to its implementation.

The statements target DuckDB, favor clarity over scalability, and assume the default settings. Tests validate
the Spark jobs against them. A statement can reference another by its file name, as if it were a view.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:from|join)\s+(\w+)")


def statement(name: str) -> str:
    """Return the SQL statement ``name`` with its dependencies, ready to run against the source tables."""
    return prepend_dependencies(_load_sql_statements()[name])


def prepend_dependencies(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in _load_sql_statements() and name not in dependencies:
                collect_dependencies(_load_sql_statements()[name])
                dependencies[name] = _load_sql_statements()[name]

    collect_dependencies(query)
    ctes = ",\n".join(f"{name} as (\n{sql})" for name, sql in dependencies.items())
    return f"with {ctes}\nselect * from (\n{query})" if dependencies else query


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
