"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "user_behavior", "ad_click_log", "login_log", "order_log", "receipt_log", "access_log",
    "app_log", "order_feed", "sensor_readings", "marketing_log", "province", "category", "documents",
    "sensor_feed", "access_feed", "control_log",
]


def duckdb_rows(root: str, sql: str, tables=TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def diff(spark_df, root: str, sql: str, limit: int = 5):
    """Return (ok, message). Columns are matched by name."""
    cols, rows = duckdb_rows(root, sql)
    scols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in scols]:
        return False, f"columns differ: spark={scols} duckdb={cols}"
    a = sorted(spark_rows(spark_df), key=repr)
    b = sorted([tuple(_norm(x) for x in r) for r in rows], key=repr)
    if a == b:
        return True, f"{len(a)} rows equal"
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return False, f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
