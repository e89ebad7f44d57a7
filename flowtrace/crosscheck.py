"""Reference SQL queries for validating job output with DuckDB on data that fits on one machine.

A job's query lives in a ``.sql`` file named after the job, next to its module. It may use the shared
CTEs in ``model/definitions.sql``, and expects each input table as a view of the same name.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path


def _sql_file_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def has_sql(job: Callable) -> bool:
    return _sql_file_path(job).is_file()


def load_job_sql(job: Callable) -> str:
    """Load the job's reference SQL as a self-contained query."""
    return with_shared_ctes(_sql_file_path(job).read_text(encoding="utf-8"))


def with_shared_ctes(query: str) -> str:
    shared_ctes = (files("flowtrace.model") / "definitions.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{query}\n)"
