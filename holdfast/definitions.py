"""Reference implementations in plain DuckDB SQL, used to validate the Spark jobs independently.

Each package's ``sql`` folder has one ``SELECT`` per file, written for clarity rather than for scale. A query
references snapshot tables and other SQL files by name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

DEFINITIONS = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def load_sql_definition(name: str) -> str:
    """Load the named query as a single statement, with its dependencies as common table expressions."""
    queries, dependencies, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        if current not in queries:
            queries[current] = DEFINITIONS[current].read_text(encoding="utf-8")
            dependencies[current] = sorted(
                DEFINITIONS.keys()
                & re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", queries[current])
            )
            pending += dependencies[current]
    ctes = (
        f"{cte_name} AS (\n{queries[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
