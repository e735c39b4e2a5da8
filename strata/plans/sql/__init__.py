"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``<job>.sql`` file reads the tables as views named after them.  The test
suite runs these statements with DuckDB over the same parquet files and
compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
