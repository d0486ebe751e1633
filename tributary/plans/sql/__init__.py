"""DuckDB SQL files that state what some jobs compute, over views named after the tables.
They serve as independent checks of the Spark jobs; the jobs never run them."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    """The text of ``plans/sql/<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()
