"""Named jobs: each binds operators to the event tables of one folder.

``sql/NAME.sql`` holds, for jobs whose result SQL can state, the same result
as a DuckDB query over the tables registered as views under their names.  The
test suite compares each job with its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB statement of job ``name``'s result, if there is one."""
    path = resources.files("tidemark.plans").joinpath("sql", f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files("tidemark.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
