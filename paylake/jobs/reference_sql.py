"""Reference SQL (DuckDB dialect) that states the result of many jobs exactly.

Each job's SQL is a plain file ``sql/<job>.sql`` beside the jobs.  Unless its
first line is ``-- standalone``, it continues the shared definition of the
validated records (``sql/validated_records.sql``, a ``WITH`` clause defining
flagged, verdicts, survivors, silver and quarantine).  The tests run the SQL in
DuckDB over the same input tables and compare the rows with Spark's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
BASE = "validated_records"
STANDALONE = "-- standalone"


def reference_sql() -> dict[str, str]:
    """Job name -> complete DuckDB SQL, for every job with a reference query."""
    base = (SQL_DIR / f"{BASE}.sql").read_text()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem == BASE:
            continue
        body = path.read_text()
        out[path.stem] = body if body.startswith(STANDALONE) else base + body
    return out
