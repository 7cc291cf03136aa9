"""Reference SQL (DuckDB dialect) that documents the jobs and provides expected results for tests.

Each ``<name>.sql`` file alongside the jobs is a single SELECT over the input tables and other definitions. The
queries follow the specification step by step, use default settings, and are not optimized for performance.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Load all SQL definitions, keyed by name."""
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def resolve_build_order(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    graph, pending = {}, [name]
    while pending:
        current = pending.pop()
        referenced_tables = set(
            re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements()[current])
        )
        graph[current] = sorted(referenced_tables & statements().keys())
        pending.extend(
            dependency for dependency in graph[current] if dependency not in graph
        )
    return list(TopologicalSorter(graph).static_order())


def build_standalone_sql(name: str) -> str:
    """Build a query for ``name`` with its dependencies as CTEs, so it needs only the input tables."""
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{statements()[step]})"
        for step in resolve_build_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
