"""Comparing a Spark result with a DuckDB result over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

RAW_TABLES = ["traffic_messages", "meter_csv", "weather_messages", "osm_elements", "count_cells",
              "speed_reports", "route_requests"]
NOT_COMPARED = {"processed_at"}


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def compare(spark_df, sql: str, tables_dir: str) -> tuple[bool, str]:
    """Same columns (in order, ignoring run-time stamps) and the same multiset of rows."""
    cols = [c for c in spark_df.columns if c not in NOT_COMPARED]
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    ocols, orows = duckdb_rows(sql, tables_dir)
    if ocols != cols:
        return False, f"columns differ: {cols} vs {ocols}"
    want = [tuple(_norm(v) for v in r) for r in orows]
    a, b = Counter(got), Counter(want)
    if a == b:
        return True, f"{len(got)} rows equal"
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return False, f"{len(got)} vs {len(want)} rows; spark-only {only_spark}; sql-only {only_sql}"
