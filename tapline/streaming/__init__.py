"""Structured Streaming forms of the landing-zone jobs.

``sql/`` holds reference SQL (DuckDB dialect) for the streams whose final
result SQL can state.
"""

from importlib.resources import files


def reference_sql(name: str) -> str:
    """The reference SQL text named ``name`` (without ``.sql``)."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
