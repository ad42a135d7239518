"""SQL (DuckDB dialect) that states, independently of the Spark plans, what several reports return.

Each ``sql/<name>.sql`` holds the final part of one statement; the shared
definitions in ``sql/_common.sql`` are prepended as a WITH clause. The input
tables are expected as views named after them. Used by the test-suite to
check the Spark plans against an independent formulation.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Reports that have an SQL statement."""
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))


def report_sql(name: str) -> str:
    """The complete DuckDB statement for report ``name``."""
    common = (_DIR / "_common.sql").read_text()
    tail = (_DIR / f"{name}.sql").read_text()
    return f"WITH {common}\n{tail}"
