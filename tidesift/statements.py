"""Reference SQL for cross-checking query results against DuckDB on small tables.

Each package keeps its statements in a ``sql`` directory. Shared definitions are in ``definitions.sql``.
"""

from importlib.resources import files


def load_expected_sql(package: str, name: str) -> str:
    """Load ``sql/<name>.sql`` from ``package`` and prepend the shared definitions."""
    definitions = (
        files("tidesift").joinpath("definitions.sql").read_text(encoding="utf-8")
    )
    statement = files(package).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")
    return f"{definitions}\nSELECT * FROM (\n{statement})"
