"""Reference SQL for queries whose result plain SQL can state, read from the `.sql`
files that sit beside each query's code. The SQL runs on DuckDB over the raw
tables registered as views under their own names; the tests compare it with the
Spark result."""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every `<query>.sql` below the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
