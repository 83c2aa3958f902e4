"""DuckDB SQL that states what a job returns, over views named like the tables.

Each ``sql/<job>.sql`` file beside this module is the reference query of the job of that name;
the test suite runs it with DuckDB over the same Parquet tables and compares rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
