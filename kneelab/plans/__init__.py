"""Jobs: each function takes a Spark session and the folder holding the tables
and returns a lazy DataFrame with the job's published columns.

Next to the jobs, ``sql/NAME.sql`` states the result of job NAME as standalone
SQL over the same tables (DuckDB dialect). The test suite runs both and
compares them; ``reference_sql(NAME)`` returns the statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _part(name: str) -> str:
    return (SQL_DIR / f"_{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The standalone SQL statement of job ``name``, with shared prefixes expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for part in ("runs", "curve", "verdicts", "stress", "phase", "roof", "cost", "summary", "requests", "corr", "spikes",
                 "calls", "log", "live", "timed"):
        token = "{" + part + "}"
        if token in text:
            text = text.replace(token, _part(part))
    return text


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
