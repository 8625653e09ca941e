"""Expected-result SQL for the jobs whose results can be stated exactly in SQL.

Each ``sql/<job>.sql`` file computes, over views named after the stored
tables, the rows its job returns.  The test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files("barline.plans").joinpath("sql", f"{name}.sql").read_text()


def all_expected_sql() -> dict[str, str]:
    folder = resources.files("barline.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
