"""Exact duplicates by radix partitioning from the first byte on.

Documents are split by their leading bytes, then each group again by the bytes
that follow, until a group has one document or its texts have ended. Texts are
compared byte by byte and never through a digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.session import cut_lineage, prepare
from eventweave.sources.tables import read_table

FIRST_BYTES = 256
GROWTH = 8


def duplicate_groups(docs: DataFrame, doc: str = "doc_id", text: str = "text", extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``(doc, *extra, keep, n)``.

    ``keep`` is the largest id among the documents with the same text and ``n``
    their number. A null text counts as empty, and empty texts are equal. Repeated
    rows count each and share one ``keep``.

    Each pass counts the next bytes per group before any join, so a group of very
    many copies is one row per task; only documents that still share all their
    bytes with another go on, with the rest of their text.
    """
    rows = docs.select(F.col(doc).alias("doc"), F.struct(F.lit(0).alias("_"), *extra).alias("extra"),
                       F.lit(0).cast("long").alias("part"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("rest"))
    width, found = FIRST_BYTES, []
    while True:
        rows = rows.select("*", F.substring("rest", 1, width).alias("bytes"), (F.length("rest") <= width).alias("ended"))
        at = ["part", "bytes", "ended"]
        cells = rows.groupBy(at).agg(F.count("*").alias("n"), F.max("doc").alias("keep")).where("n > 1")
        # Written before use: the numbers given here must not change if a task runs again.
        cells = cut_lineage(cells.withColumn("next", F.monotonically_increasing_id()))
        found.append(rows.drop("rest").join(cells, at, "left").where("n IS NULL OR ended")
                     .select("doc", "extra", F.coalesce("keep", "doc").alias("keep"), F.coalesce("n", F.lit(1)).alias("n")))
        open_ = cells.where("NOT ended")
        if open_.isEmpty():
            break
        rows = cut_lineage(rows.join(open_, at).select(
            "doc", "extra", F.col("next").alias("part"), F.expr(f"substring(rest, {width + 1})").alias("rest")))
        width *= GROWTH
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out.select("doc", *[F.col(f"extra.`{c}`") for c in extra], "keep", "n")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    docs = read_table(prepare(spark), tables_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    return duplicate_groups(docs, extra=("text_sha256",)).select(
        F.col("doc").alias("doc_id"), F.col("keep").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("doc") == F.col("keep")).alias("kept"), "text_sha256")
