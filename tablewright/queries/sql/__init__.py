"""Reference SQL, in DuckDB's dialect, for some of the queries. The tests compare query results against it."""

from importlib.resources import files


def read_sql(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
