"""Domain marts: music star, pesticide-use snowflake, film-rental reports, star-schema benchmark."""

from __future__ import annotations

from pathlib import Path


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what a query returns, kept beside its code."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()
