"""Reference SQL for reports, one ``<query>.sql`` file per report.

Each file states in plain SQL (DuckDB dialect, source tables registered as
views under their own names) what a report returns.  The tests run the
Spark job and the SQL on the same small tables and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )


ORACLE_SQL: dict[str, str] = {name: load_sql(name) for name in available()}
