"""Database sinks over JDBC: append, replace by key (upsert) and full overwrite."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the last in ``order`` (what a sequence of upserts would leave)."""
    cols = [c for c in df.columns]
    kept = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    return kept.select("_r.*")


def append(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 1000) -> None:
    """Insert every row (at-least-once when used from ``foreachBatch``)."""
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=dict(properties or {})))


def upsert(df: DataFrame, url: str, table: str, keys: Sequence[str], order: Sequence[str],
           properties: dict | None = None, staging: str | None = None) -> None:
    """Insert or update by primary key; the last row per key wins.

    Rows are reduced to one per key in Spark, written to a staging table in
    parallel, and merged with one ``MERGE`` statement issued on the driver
    (a control statement; no data passes through the driver). Replaying a
    batch leaves the table unchanged.
    """
    rows = latest_per_key(df, keys, order)
    stage = staging or f"{table}_staging"
    rows.write.mode("overwrite").jdbc(url, stage, properties=dict(properties or {}))
    cols = rows.columns
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
    statement = (f"MERGE INTO {table} t USING {stage} s ON ({on}) "
                 f"WHEN MATCHED THEN UPDATE SET {sets} "
                 f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})")
    jvm = df.sparkSession._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        stmt.close()
    finally:
        conn.close()


def overwrite_many(df: DataFrame, url: str, table: str, json_path: str, properties: dict | None = None) -> None:
    """Replace a database table and a JSON folder with the same result, computing it once."""
    df.persist()
    try:
        df.write.mode("overwrite").jdbc(url, table, properties=dict(properties or {}))
        df.write.mode("overwrite").json(json_path)
    finally:
        df.unpersist()
