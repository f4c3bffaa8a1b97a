"""DataFrame operators of the landing, curate and publish jobs.

``sql/`` holds reference SQL (DuckDB dialect) stating the result of several
queries over the same tables; tests compare the Spark results with it.
"""

from importlib.resources import files


def reference_sql(name: str) -> str:
    """The reference SQL text named ``name`` (without ``.sql``)."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
