"""Reference SQL for the queries, in the DuckDB dialect.

Each query's SQL lives in ``sql/<query name>.sql`` next to its module. It favours obvious
correctness over performance, and the tests validate the query against it. ``@name`` is a
placeholder for the subquery in ``feeds/sql/<name>.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "feeds" / "sql"


def get_query_sql(query: Callable) -> str | None:
    """Return the query's reference SQL as one statement, or ``None`` if it has no equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return expand_subqueries(path.read_text("utf-8")) if path.exists() else None


def expand_subqueries(sql: str) -> str:
    """Recursively replace each ``@name`` placeholder with its subquery."""

    def load_subquery(match: re.Match) -> str:
        return f"(\n{expand_subqueries((_SHARED_SQL_DIR / f'{match[1]}.sql').read_text('utf-8'))})"

    return re.sub(r"@(\w+)", load_subquery, sql)
