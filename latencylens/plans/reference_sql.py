"""DuckDB SQL that states what a query returns, kept as ``.sql`` files beside the query's code.

Each file is named for the query it describes and runs over the input tables
registered as views under their table names.  Tests compare the Spark queries with it.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_ROOT = Path(__file__).resolve().parent.parent


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_PACKAGE_ROOT.rglob("*.sql"))}
