"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each ``NAME.sql`` file computes what the job of the same name returns, over
the tables registered as views under their own names.  The tests compare the
Spark jobs with these queries.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
