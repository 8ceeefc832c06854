"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``.sql`` file beside this module is named for the query it states and
reads the archive tables as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent / "sql"

ORACLES: dict[str, str] = {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
