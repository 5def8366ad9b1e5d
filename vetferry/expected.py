"""Independent DuckDB reference queries that define the expected output of jobs.

A job's query is stored in `sql/<job>.sql` in the job's package. It reads each export as a view of the same
name, and may use the common table expressions (CTEs) in `vetferry/sql/common.sql`.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files


def _get_sql_path(job: Callable):
    return files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"


def has_expected_sql(job: Callable) -> bool:
    return "." in job.__module__ and _get_sql_path(job).is_file()


def with_common_ctes(query: str) -> str:
    """Wrap a query as a subquery and prepend the shared CTEs."""
    common_ctes = (files("vetferry") / "sql" / "common.sql").read_text("utf-8")
    return f"{common_ctes}SELECT * FROM (\n{query}\n)"


def load_expected_sql(job: Callable) -> str:
    """Return a self-contained query for a job's expected output with its default options."""
    return with_common_ctes(_get_sql_path(job).read_text("utf-8"))
