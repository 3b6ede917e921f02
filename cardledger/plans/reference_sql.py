"""Reference SQL for the jobs whose result plain SQL can state.

Each statement sits in its own ``<job>.sql`` file beside the job modules and
reads the input tables as views named after them.  The tests run the SQL on
DuckDB over the same Parquet files and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent / "sql"


def query(name: str) -> str:
    return (HERE / f"{name}.sql").read_text(encoding="utf-8")


def all_queries() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(HERE.glob("*.sql"))}
