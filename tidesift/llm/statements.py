"""Reference SQL implementations of the queries, for cross-checking results with DuckDB on small tables."""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Read the SQL statement from the package resource ``sql/<name>.sql``."""
    return files(__package__).joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")
