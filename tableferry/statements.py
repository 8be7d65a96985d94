"""Reference SQL statements for verifying job output with DuckDB.

Each is stored in the ``sql`` folder next to its job. A ``{{name}}`` placeholder includes another statement.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def list_statement_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load a SQL statement, recursively expanding its includes as subqueries."""
    sql = list_statement_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
