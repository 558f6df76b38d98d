"""Reference implementations of the jobs in plain DuckDB SQL.

Each job's query is stored in ``sql/<job name>.sql`` within its package. The queries favour
clarity over performance, and the tests compare each job's output with its reference query.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources

# A directive such as "-- uses: master" declares the shared views that a query depends on.
# "-- uses: view as table" substitutes the view for that table.
USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
SHARED_VIEWS_DIR = resources.files("gridlake.plans") / "sql" / "views"


def get_job_sql(job: Callable) -> str:
    """Return the SQL query that produces the same rows as ``job`` from the same table names."""
    package = job.__module__.rpartition(".")[0]
    query = (resources.files(package) / "sql" / f"{job.__name__}.sql").read_text(
        "utf-8"
    )
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_view_dependencies(query: str) -> dict[str, str]:
    """Recursively collect the shared views that a query uses, in dependency order."""
    views = {}
    for dependency in (
        dependency
        for line in USES_PATTERN.findall(query)
        for dependency in line.split(", ")
    ):
        name, _, alias = dependency.partition(" as ")
        view_sql = (SHARED_VIEWS_DIR / f"{name}.sql").read_text("utf-8")
        views |= _resolve_view_dependencies(view_sql) | {alias or name: view_sql}
    return views
