"""Relational database sources over JDBC."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession


def jdbc_table(spark: SparkSession, url: str, table: str, columns: Sequence[str] | None = None,
               where: str | None = None, split_by: str | None = None, lower: int | None = None,
               upper: int | None = None, splits: int = 1, properties: dict | None = None) -> DataFrame:
    """A table extract with a column list, a predicate and an optional numeric split key.

    The column list and predicate are sent to the database inside a derived
    table; with a split key Spark runs ``splits`` range queries in parallel.
    """
    cols = ", ".join(columns) if columns else "*"
    query = f"(SELECT {cols} FROM {table}" + (f" WHERE {where}" if where else "") + ") extract"
    props = dict(properties or {})
    if split_by:
        return spark.read.jdbc(url, query, column=split_by, lowerBound=lower, upperBound=upper,
                               numPartitions=splits, properties=props)
    return spark.read.jdbc(url, query, properties=props)


def jdbc_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """The result of a SQL query run by the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
