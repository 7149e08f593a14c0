"""Relational building blocks: filter and project, redistribution, SQL over views, merges."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def filter_project(df: DataFrame, predicate: str | Column | None = None, columns: Sequence[str] | None = None,
                   rename: dict[str, str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Filter, then select, rename and drop columns (all pushed into the scan where possible)."""
    out = df
    if predicate is not None:
        out = out.where(F.expr(predicate) if isinstance(predicate, str) else predicate)
    if columns:
        out = out.select(*columns)
    if rename:
        out = out.withColumnsRenamed(rename)
    if drop:
        out = out.drop(*drop)
    return out


def redistribute(df: DataFrame, how: str, n: int | None = None, keys: Sequence[str] = (), seed: int = 0) -> DataFrame:
    """Repartition rows without changing them.

    ``hash`` by keys, ``random`` by a seeded random column, ``round_robin``,
    ``rescale`` (merge neighbouring partitions without a shuffle) or
    ``single`` (one partition, only for small results).
    """
    if how == "hash":
        return df.repartition(n, *keys) if n else df.repartition(*keys)
    if how == "random":
        return df.repartition(n, F.rand(seed)) if n else df.repartition(F.rand(seed))
    if how == "round_robin":
        return df.repartition(n)
    if how == "rescale":
        return df.coalesce(n)
    if how == "single":
        return df.repartition(1)
    raise ValueError(f"unknown redistribution {how}")


def sql_pipeline(spark: SparkSession, views: dict[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Register DataFrames (batch or streaming) as views and run a SQL query over them."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


def union_all(*frames: DataFrame) -> DataFrame:
    """Merge frames of the same columns by name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def co_map(left: DataFrame, right: DataFrame, left_exprs: dict[str, Column], right_exprs: dict[str, Column],
           tag: str = "side") -> DataFrame:
    """Merge two differently shaped inputs, each mapped by its own expressions, with a side tag."""
    l = left.select(F.lit("left").alias(tag), *[e.alias(k) for k, e in left_exprs.items()])
    r = right.select(F.lit("right").alias(tag), *[e.alias(k) for k, e in right_exprs.items()])
    return l.unionByName(r, allowMissingColumns=True)
