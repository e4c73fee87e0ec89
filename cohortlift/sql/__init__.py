"""DuckDB SQL stating what some jobs return, one ``<job>.sql`` file per job,
over views named after the tables.  Tests compare the jobs with it."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def library_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
