"""SQL of the reports, stated over the landed feeds and the named relations.

Any SQL engine that has those tables can run a statement to check a report.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
