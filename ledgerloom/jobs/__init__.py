"""Jobs over a landing folder: each is a function ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """SQL (DuckDB dialect, tables as views under their names) stating what
    some jobs return; the tests compare each job with its SQL."""
    return {p.stem: p.read_text() for p in sorted(_SQL.glob("*.sql"))}
