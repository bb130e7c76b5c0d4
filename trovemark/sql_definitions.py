"""Reference SQL queries, stored alongside the jobs, that define each job's expected output.

The queries run in DuckDB against views named after the input tables, and the tests compare job
output with their results. A ``${name}`` placeholder expands to the query in ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql_definition(name: str) -> str:
    """Load the query in ``name.sql``, recursively expanding its placeholders as subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
