"""Reference SQL of queries whose result plain SQL can state, one file per query.

The files in ``sql/`` are written for DuckDB over the input tables registered as views
under their table names.  Tests run them and compare with the Spark queries.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query with a reference statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
