"""Reference SQL for the named queries, used to verify their results with DuckDB.

Each statement is stored in ``sql/<name>.sql`` next to its query's code. A first line such as
``-- uses: clean_rows, venues`` declares other SQL files as dependencies that it reads as tables.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def list_defined_queries() -> frozenset[str]:
    """Return the names that have a SQL definition."""
    return frozenset(_load_statements())


def build_query_sql(name: str) -> str:
    """Build a self-contained statement over the warehouse tables, inlining dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    ]
    return "WITH RECURSIVE " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _load_statements()[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_DIRECTIVE).split(",")
        if first_line.startswith(_USES_DIRECTIVE)
        else []
    )
    all_deps = [
        cte_name
        for dep in direct_deps
        for cte_name in _resolve_dependencies(dep.strip())
    ]
    return list(dict.fromkeys([*all_deps, name]))
