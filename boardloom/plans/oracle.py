"""DuckDB statements of what queries return, used to test the Spark jobs.

Each ``sql/NAME.sql`` file states one query over the input tables, which are
expected as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {path.stem: path.read_text().strip().rstrip(";") for path in sorted(SQL_DIR.glob("*.sql"))}
