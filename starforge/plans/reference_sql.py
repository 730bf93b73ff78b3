"""DuckDB SQL that states what each warehouse query returns, used to test the
Spark jobs. Tables are referenced by their operational names.

Every statement is the shared refresh model (``sql/refresh_model.sql``, a chain
of common table expressions) followed by one query file, so each can be run on
its own against views of the operational tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
MODEL = "refresh_model"


# Statements whose first column is a new key: any distinct values are right there.
OPEN_KEYS = frozenset({"dim_appointment", "dim_insurance", "dim_patient", "fact_billing", "fact_satisfaction"})


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != MODEL)


def reference_sql(name: str) -> str:
    model = (SQL_DIR / f"{MODEL}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH\n{model}\n{body}"
