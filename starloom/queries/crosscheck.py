"""Reference implementations of the queries in plain DuckDB SQL over the raw tables.

Each ``.sql`` file holds one SELECT, is named after its result, and may reference the others by
name. The SQL is deliberately naive (for example, it rebuilds every snapshot) so that it shares
no optimizations with the Spark code it validates.
"""

from __future__ import annotations

import re
from pathlib import Path

SELECTED_FROM = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class SqlCatalog:
    """Registry of the SQL files in this package and any additional directories."""

    def __init__(self, *folders: Path) -> None:
        sql_paths = (
            path
            for folder in (Path(__file__).parent, *folders)
            for path in folder.rglob("*.sql")
        )
        self._selects = {
            path.stem: path.read_text(encoding="utf-8") for path in sql_paths
        }

    def __contains__(self, name: str) -> bool:
        return name in self._selects

    def steps(self, name: str) -> dict[str, str]:
        """Return the SQL of a query and its transitive dependencies, keyed by name in topological order."""
        resolved: dict[str, str] = {}
        for dependency in dict.fromkeys(SELECTED_FROM.findall(self._selects[name])):
            if dependency in self and dependency not in resolved:
                resolved |= self.steps(dependency)
        return resolved | {name: self._selects[name]}

    def statement(self, name: str) -> str:
        """Build a standalone SQL statement for a query, with its dependencies as CTEs."""
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{sql})"
            for cte_name, sql in self.steps(name).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"
