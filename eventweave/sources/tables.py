"""Loading the Parquet tables the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Parquet keeps its own schema; callers select the columns they need so that
    only those are read (column pruning) and filters reach the scan.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
