"""Reference SQL of the named queries, for checking them with another engine.

Each file in ``sql/`` is one SELECT named after the relation it computes. It
reads the input tables (``landed_quotes``, ``ingest_requests``,
``sector_metadata``, ``forecast_raw``, ``wide_downloads``) and the relations
listed on its ``-- uses:`` line. :func:`reference_sql` chains a file with
everything it uses as common table expressions, giving one statement that
runs on DuckDB over views of the input tables.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@lru_cache(maxsize=None)
def _body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    for line in _body(name).splitlines():
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def available() -> list[str]:
    """Names of every relation with reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """One statement computing ``name``, with its dependencies as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(n):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    if not order:
        return _body(name)
    ctes = ",\n".join(f"{dep} AS (\n{_body(dep).rstrip()}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{_body(name).rstrip()}\n)"
