"""Compare a Spark result with the DuckDB reference SQL of its query.

The SQL files beside the jobs state what each query returns; DuckDB runs them
over the same Parquet tables, registered as views under their names.  Rows
are compared as multisets after normalising timestamps to naive UTC and
rounding floating-point values.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "quillstream" / "plans"
TABLES = ("post_export", "topic_records", "enriched_records", "stored_messages", "posts_by_id")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (float, decimal.Decimal)):
        return ("num", round(float(v), 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    return ("v", v)


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(df, tables_dir: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and the reference SQL (empty if equal)."""
    cols, expected = duckdb_result(tables_dir, sql)
    problems = []
    if list(df.columns) != cols:
        problems.append(f"columns {df.columns} != {cols}")
    got = normalise([tuple(r) for r in df.collect()])
    want = normalise(expected)
    if got != want:
        extra, missing = got - want, want - got
        problems.append(f"rows: {sum(extra.values())} unexpected, {sum(missing.values())} missing")
        problems += [f"  unexpected {r}" for r in list(extra)[:limit]]
        problems += [f"  missing    {r}" for r in list(missing)[:limit]]
    return problems
