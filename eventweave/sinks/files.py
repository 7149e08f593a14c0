"""File sinks: compressed text landed by day, with batch and streaming writers."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, path: str, text_col: str, partition_by: Sequence[str] = (),
               mode: str = "append", compression: str = "gzip", max_records_per_file: int | None = None) -> None:
    """Write one text column (plus partition folders such as ``dt=yyyy-MM-dd``) as compressed text.

    With ``mode="overwrite"`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite), so re-running one day leaves the
    other days untouched.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    out = df.select(F.col(text_col).cast("string").alias("value"),
                    *[F.date_format(c, "yyyy-MM-dd").alias(c) if dict(df.dtypes)[c] == "date" else F.col(c)
                      for c in partition_by])
    writer = out.write.mode(mode).option("compression", compression)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def stream_text(df: DataFrame, path: str, checkpoint: str, text_col: str, partition_by: Sequence[str] = (),
                trigger_seconds: int = 10, compression: str = "gzip", available_now: bool = False):
    """Start a streaming query that lands one text column as compressed files.

    Each trigger (``trigger_seconds`` apart) rolls new files; the checkpoint
    makes a restart neither lose nor repeat input.
    """
    out = df.select(F.col(text_col).cast("string").alias("value"),
                    *[F.date_format(c, "yyyy-MM-dd").alias(c) if dict(df.dtypes)[c] == "date" else F.col(c)
                      for c in partition_by])
    writer = (out.writeStream.format("text").option("path", path).option("checkpointLocation", checkpoint)
              .option("compression", compression).outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return writer.start()
