"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``sql/<job>.sql`` file is a plain relational statement of one job over
the landed tables registered as views under their table names.  The test
suite runs them in DuckDB and compares the Spark job's output with them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
