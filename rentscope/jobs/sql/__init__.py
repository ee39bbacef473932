"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named after the job it describes and reads the input tables by
their own names. The test suite runs these statements in DuckDB over the same
Parquet files and compares the answers with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for job `name`."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
