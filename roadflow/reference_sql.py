"""DuckDB reference SQL of the queries whose result can be stated in SQL.

Each ``<query>.sql`` file sits beside the job code in ``roadflow/plans`` and
reads the raw tables registered as views under their own names. The test
suite runs each one against the Spark job on the same tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "plans"


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}


ALL = available()
