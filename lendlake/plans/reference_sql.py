"""Access to the DuckDB reference SQL kept beside the jobs (``plans/sql/<query>.sql``).

Each file states in plain SQL what its job returns, over views named after the raw feeds; the test
suite runs it in DuckDB and compares the rows with the Spark job.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
