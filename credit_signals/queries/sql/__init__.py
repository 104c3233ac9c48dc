"""Reference implementations of the queries in DuckDB SQL, over views named after the tables.

The statements favour obvious correctness over performance. Each file is named after its query.
A ``${name}`` placeholder expands to another statement, or to a fragment in ``shared``, as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Return the fully expanded SQL of each query that has a SQL file, keyed by query name."""
    return {
        file.stem: expand_query_references(_read(file.stem))
        for file in sorted(_SQL_DIR.glob("*.sql"))
    }


def expand_query_references(sql: str) -> str:
    """Recursively replace each ``${name}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{expand_query_references(_read(match[1]))})",
        sql,
    )


@cache
def _read(name: str) -> str:
    return next(_SQL_DIR.rglob(f"{name}.sql")).read_text(encoding="utf-8")
