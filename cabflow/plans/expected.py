"""Expected SQL that states what a query returns, for checking it on DuckDB.

Each ``sql/<name>.sql`` file is the body of one query over the raw landed
tables.  Bodies may refer to ``trips``, the canonical union of both trip
layouts defined once in ``sql/canonical_trips.sql``; :func:`expected_sql`
prepends it as a common table expression.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "canonical_trips")


def expected_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    if "trips" not in body.replace("trip_records", ""):
        return body
    canonical = (SQL_DIR / "canonical_trips.sql").read_text().strip().rstrip(";")
    if body.upper().startswith("WITH RECURSIVE "):
        return f"WITH RECURSIVE trips AS ({canonical}),\n{body[15:]}"
    if body.upper().startswith("WITH "):
        return f"WITH trips AS ({canonical}),\n{body[5:]}"
    return f"WITH trips AS ({canonical})\n{body}"
