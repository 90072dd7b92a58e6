"""Reference SQL queries that define the jobs' expected results.

Each job that can be expressed in SQL has a ``<job name>.sql`` file next to its module. The queries target
DuckDB and favour clarity over scalability. The tests validate job output against them.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).with_name("shared_terms.sql")


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs, such as ``incidents``, to the query."""
    return f"{_SHARED_CTES_PATH.read_text('utf-8')}SELECT * FROM (\n{query}\n)"


def get_duckdb_sql(job: Callable) -> str | None:
    """Return the job's reference query over views named after the input tables, or ``None`` if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return with_shared_ctes(path.read_text("utf-8")) if path.exists() else None
