"""Compare a Spark result with the rows DuckDB gives for reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("capture_log", "robots_log", "crawldb_records", "graph_ranks", "host_links", "host_index",
          "host_selectors", "public_suffixes", "crawl_calendar")


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__int__") and not isinstance(v, (bool, str, dt.date)):
        return int(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def mismatch(spark_df, sql: str, tables_dir: str, ordered: bool = False, rel_tol: float = 1e-9) -> str | None:
    """None when the rows agree (as multisets, or in order with ``ordered``), else a description."""
    cols, expected = duck_rows(sql, tables_dir)
    got = [tuple(r) for r in spark_df.collect()]
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        return f"columns differ: {spark_df.columns} vs {cols}"
    if not ordered:
        got, expected = normalise(got), normalise(expected)
    else:
        got = [tuple(_norm(v) for v in r) for r in got]
        expected = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(expected):
        return f"row counts differ: spark {len(got)} vs sql {len(expected)}"
    for a, b in zip(got, expected):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9):
                    return f"value differs: {a} vs {b}"
            elif x != y:
                return f"value differs: {a} vs {b}"
    return None
