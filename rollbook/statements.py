"""Reference SQL for each job's output, stored with the job as documentation and as a test oracle.

The statements target DuckDB, query views named after the tables, and assume the job's default
options. They favour readability over performance.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def load_sql_statement(job: Callable) -> str | None:
    """Load the job's statement from its package's `sql` directory, or None if it has no SQL equivalent."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
