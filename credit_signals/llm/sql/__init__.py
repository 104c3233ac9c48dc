"""DuckDB SQL reference implementations of the exact corpus queries, run against views named after the tables."""

from pathlib import Path


def get_query_sql(name: str) -> str:
    """Return the reference SQL for the query function called ``name``."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
