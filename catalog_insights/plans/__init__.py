"""Jobs over a folder of input tables: one function per job taking (spark, tables_dir).

Next to the job modules sit ``<job>.sql`` files: the same result written as
plain SQL for DuckDB over views named after the tables.  They serve as an
independent statement of what each job returns, and the test suite compares
the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql(name: str) -> str:
    """The SQL statement of job ``name``, for DuckDB over views of the input tables."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def duckdb_sql_names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
