"""Reference DuckDB SQL definitions for the jobs that produce exact results.

The files in ``plans/sql`` and ``streaming/sql`` favour clarity over performance: they build the full joined
table and compare all pairs of points. They document the jobs and serve as test oracles.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's direct and transitive dependencies in topological order."""
    direct_deps = [
        table
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", _SQL_FILES[name].read_text())
        if table in _SQL_FILES
    ]
    return list(
        dict.fromkeys(
            dep
            for table in direct_deps
            for dep in (*_resolve_dependencies(table), table)
        )
    )


def build_definition_sql(name: str) -> str:
    """Build a single query with dependencies as CTEs. The source tables must be registered under their names."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_SQL_FILES[cte_name].read_text()})"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
