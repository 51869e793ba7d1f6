"""Reference SQL definitions of the queries, used as test oracles.

Each package has one DuckDB statement per result in its `sql` directory. The statements are
written for clarity rather than scale, and no job runs them. A `$name` placeholder expands to
the statement in `name.sql`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the result has a SQL definition. Estimates and trained models have none."""
    return name in _SQL_FILES


def get_sql_definition(name: str) -> str:
    """Return a self-contained SQL statement that computes the named result from the feed tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z_]+)", lambda match: f"(\n{get_sql_definition(match[1])})", template
    )
