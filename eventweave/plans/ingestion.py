"""Lake ingestion and dimension jobs: snapshots, landed text tables, key replacement, extracts.

Dimension tables are small and fixed (``province`` 34 rows, ``category``
1,229 rows); the same code runs unchanged on large tables because every step
is a plain projection, join or partitioned write.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave import session
from eventweave.sinks.files import write_text
from eventweave.sources.files import read_text_table
from eventweave.sources.tables import read_table

PROVINCE_SCHEMA = "id long, name string, region_id string, area_code string, iso_code string, iso_3166_2 string"


# ----------------------------------------------------------- category tree

def flatten_tree(category: DataFrame) -> DataFrame:
    """One row per level-3 category with its level-2 parent and level-1 grandparent."""
    def level(n: int) -> DataFrame:
        return category.where(F.col("level") == n).select(
            F.col("id").alias(f"category{n}_id"), F.col("name").alias(f"category{n}_name"),
            F.col("parent_id").alias(f"_p{n}"))

    c3, c2, c1 = level(3), level(2), level(1)
    out = c3.join(c2, c3._p3 == c2.category2_id).join(c1, F.col("_p2") == c1.category1_id)
    return out.select("category3_id", "category3_name", "category2_id", "category2_name",
                      "category1_id", "category1_name")


def flatten_category_tree(spark: SparkSession, root: str) -> DataFrame:
    """One row per leaf category with its parent and grandparent ids and names."""
    session.prepare(spark)
    return flatten_tree(read_table(spark, root, "category"))


FLATTEN_CATEGORY_TREE_SQL = """
SELECT c3.id AS category3_id, c3.name AS category3_name, c2.id AS category2_id, c2.name AS category2_name,
       c1.id AS category1_id, c1.name AS category1_name
FROM category c3 JOIN category c2 ON c3.parent_id = c2.id AND c2.level = 2
JOIN category c1 ON c2.parent_id = c1.id AND c1.level = 1
WHERE c3.level = 3
"""


# ----------------------------------------------------------------- snapshots

def snapshot_lines(tables: dict[str, DataFrame], day: dt.date) -> DataFrame:
    """Each table's rows as tab-separated text: (table_name, dt, line).

    Fields keep column order; numbers and dates become text, strings stay
    as they are and null becomes empty text.
    """
    out = None
    for name, df in tables.items():
        fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
        part = df.select(F.lit(name).alias("table_name"), F.lit(day).alias("dt"),
                         F.concat_ws("\t", *fields).alias("line"))
        out = part if out is None else out.unionByName(part)
    return out


def write_snapshot(lines: DataFrame, root: str, names: Sequence[str]) -> None:
    """Land snapshot lines as gzip text under ``<root>/<table>/dt=yyyy-MM-dd``.

    A rerun for the same day replaces only that day's folder of each table.
    """
    for name in names:
        write_text(lines.where(F.col("table_name") == name), f"{root.rstrip('/')}/{name}", "line",
                   partition_by=["dt"], mode="overwrite")


SNAPSHOT_DAY = dt.date(2026, 12, 1)


def daily_table_snapshot(spark: SparkSession, root: str, day: dt.date = SNAPSHOT_DAY) -> DataFrame:
    """The day's full copy of the province and category tables as tab-separated lines."""
    session.prepare(spark)
    return snapshot_lines({"province": read_table(spark, root, "province"),
                           "category": read_table(spark, root, "category")}, day)


DAILY_TABLE_SNAPSHOT_SQL = """
SELECT 'province' AS table_name, DATE '2026-12-01' AS dt,
       concat_ws(chr(9), coalesce(id::VARCHAR, ''), coalesce(name, ''), coalesce(region_id, ''),
                 coalesce(area_code, ''), coalesce(iso_code, ''), coalesce(iso_3166_2, '')) AS line
FROM province
UNION ALL
SELECT 'category', DATE '2026-12-01',
       concat_ws(chr(9), coalesce(id::VARCHAR, ''), coalesce(name, ''), coalesce(level::VARCHAR, ''),
                 coalesce(parent_id::VARCHAR, ''))
FROM category
"""


def read_snapshot(spark: SparkSession, path: str, schema: str = PROVINCE_SCHEMA) -> DataFrame:
    """A landed tab-separated snapshot as a typed table; empty text and ``\\N`` are null."""
    return read_text_table(spark, path, schema)


# ------------------------------------------------------- replace by key

def replace_by_key(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not in ``incoming``, plus all incoming rows.

    The result is what a replace-by-primary-key load leaves in the table.
    Incoming rows are de-duplicated per key first (any one of equal keys).
    """
    keys = list(keys)
    fresh = incoming.dropDuplicates(keys)
    kept = target.join(fresh.select(*keys), keys, "left_anti")
    return kept.unionByName(fresh.select(*target.columns))


# ------------------------------------------------------------ extraction

def extract(table: DataFrame, columns: Sequence[str], where: str | None = None,
            split_by: str | None = None, splits: int | None = None) -> DataFrame:
    """A column list, a predicate and an optional split key over any table source.

    Projection and predicate are pushed to the source (Parquet or JDBC); a
    split key range-partitions the extract into ``splits`` parts, as a
    parallel extract by key range would.
    """
    out = table.select(*columns)
    if where:
        out = out.where(F.expr(where))
    if split_by:
        out = out.repartitionByRange(splits or out.sparkSession.sparkContext.defaultParallelism, split_by)
    return out


def database_table_extract(spark: SparkSession, root: str) -> DataFrame:
    """Province extract: a column list, a data-quality predicate and a split on id."""
    session.prepare(spark)
    return extract(read_table(spark, root, "province"), ["id", "name", "region_id", "area_code"],
                   where="area_code <> ''", split_by="id", splits=4)


DATABASE_TABLE_EXTRACT_SQL = "SELECT id, name, region_id, area_code FROM province WHERE area_code <> ''"


# ------------------------------------------------------------ date text

def text_epoch_millis(df: DataFrame, col: str = "text", tz: str = "+08:00") -> DataFrame:
    """Date or date-time text read at a fixed offset, as epoch millis: (text, millis)."""
    from eventweave.functions.timecols import text_to_epoch_millis

    return df.select(F.col(col).alias("text"), text_to_epoch_millis(col, tz).alias("millis"))
