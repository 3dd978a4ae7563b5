"""Reference DuckDB queries that the tests compare job outputs against.

The queries live in the ``sql`` folders next to the jobs. They favour obvious correctness on small
tables over performance. A ``{{name}}`` placeholder inlines another statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Return the SQL for ``name`` with placeholders expanded. It queries views named after the input tables."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])}\n)", sql
    )
