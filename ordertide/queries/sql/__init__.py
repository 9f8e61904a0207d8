"""Independent DuckDB SQL reference implementations of the queries, over views of the same tables.

Each query has one file, named after it. ``{{name}}`` includes the statement with that name from
this directory or from ``shared``. Load timestamps based on the current time appear as nulls.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load a query's SQL, expanding includes recursively."""
    path = _SQL_DIR / f"{name}.sql"
    template = (path if path.exists() else _SQL_DIR / "shared" / path.name).read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"\n{load_statement(match[1])}", template
    )


def uses_current_time(name: str) -> bool:
    """Return whether the query sets ``loaded_at`` to the current time."""
    return "CAST(NULL AS TIMESTAMP) AS loaded_at" in load_statement(name)
