"""Reference SQL for the reports, written for DuckDB over the same tables.

Each report's statement is a ``sql/<report>.sql`` file.  The shared common
table expressions in ``sql/_trips.sql`` (current landings, unified trips,
derived durations, kept and clean trips) are put in front of it, so a body
is either a ``SELECT`` or further ``, name AS (...)`` definitions followed
by one.  The tables are expected as views named like the Parquet files.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

_SQL = resources.files("cabflow.plans") / "sql"


@cache
def _read(name: str) -> str:
    return (_SQL / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The full reference statement of one report."""
    body = _read(name).strip()
    prefix = _read("_trips").rstrip()
    return f"{prefix}\n{body}" if body.startswith(",") else f"{prefix}\n{body}"


def reports_with_sql() -> list[str]:
    """Names of the reports that have a reference statement."""
    return sorted(
        p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_")
    )
