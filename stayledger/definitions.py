"""Reference SQL definitions of job results, used as documentation and as test oracles.

A job's definition is stored in the `sql` folder next to its code. It is a DuckDB query over the
input tables, written for clarity rather than scale. A `-- uses: a, b` line declares the other
definitions it depends on. Timestamps are returned in UTC without a time zone.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    uses_match = re.search(
        r"^-- uses: (.+)$", _load_sql_statements()[name], re.MULTILINE
    )
    graph = {name: uses_match[1].split(", ") if uses_match else []}
    for dependency in graph[name]:
        graph |= _build_dependency_graph(dependency)
    return graph


def has_sql_definition(name: str) -> bool:
    """Return whether the job has a SQL definition. Estimates, samples and prose outputs do not."""
    return name in _load_sql_statements()


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for the job `name`, with its dependencies as CTEs."""
    cte_names = TopologicalSorter(_build_dependency_graph(name)).static_order()
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_statements()[cte]})" for cte in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
