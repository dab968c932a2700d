"""Reference SQL (DuckDB dialect) for jobs whose result a single query can state.

Each file is named after the job it checks and reads the stored tables as
views of the same names.
"""

from __future__ import annotations

from pathlib import Path


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(Path(__file__).parent.glob("*.sql"))}
