"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements are in `sql/` next to the jobs. They implement the business rules directly and ignore performance,
so they serve both as a readable specification and as an independent check of the Spark plans.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def render_statement(name: str) -> str:
    """Load the named SQL statement, recursively replacing each `{{other}}` with that statement as a subquery."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
