"""DuckDB SQL that states what some queries return, one ``<query>.sql`` file each.

The SQL reads the fleet tables as views named after them.  Tests run it in
DuckDB and compare the result with the Spark query of the same name.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def sql_text(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    """Every stored SQL statement by query name."""
    return {p.stem: p.read_text() for p in sorted(_DIR.glob("*.sql"))}
