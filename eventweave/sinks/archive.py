"""Streams archived as JSON or CSV files that read back without loss.

JSON keeps every text as it is and leaves null fields out. CSV has neither nulls nor
a way to keep a line break within a line, so texts are escaped: a backslash doubles, a line
break becomes ``\\n`` or ``\\r``, character zero ``\\0``, and null is ``\\N``. As each row
stays one line, large files can still be split between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from eventweave import session
from eventweave.streaming import replay

NULL = "\\N"
CSV = {"header": "false", "quoteAll": "true", "escape": '"', "nullValue": NULL, "lineSep": "\n",
       "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
MARKS = {"\n": "\\n", "\r": "\\r", "\0": "\\0"}


def escaped(text: Column) -> Column:
    """A text on one line."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for char, mark in MARKS.items():
        text = F.replace(text, F.lit(char), F.lit(mark))
    return text


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    def restored(part: Column) -> Column:
        for char, mark in MARKS.items():
            part = F.replace(part, F.lit(mark), F.lit(char))
        return part

    # Between doubled backslashes every single one belongs to a mark.
    return F.array_join(F.transform(F.split(text, r"\\\\"), restored), "\\")


def _texts(rows: DataFrame, change) -> DataFrame:
    return rows.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else f.name
                         for f in rows.schema])


def append(rows: DataFrame, path: str, fmt: str, checkpoint: str) -> StreamingQuery:
    """Append what is new in a stream to ``json`` or ``csv`` files; the checkpoint resumes after a stop."""
    rows = _texts(rows, escaped) if fmt == "csv" else rows
    return rows.writeStream.format(fmt).options(**(CSV if fmt == "csv" else {})).option("path", path) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """The rows of an archive with the columns they had."""
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    return _texts(spark.read.schema(schema).options(**CSV).csv(path), unescaped)


def archive(rows: DataFrame, folder: str) -> DataFrame:
    """Append a stream to one folder per format and return what both hold, marked with ``format``."""
    spark, schema = rows.sparkSession, rows.schema
    running = [append(rows, f"{folder}/{fmt}", fmt, f"{folder}/{fmt}-checkpoint") for fmt in ("json", "csv")]
    for query in running:
        query.awaitTermination()
    stored = [read(spark, f"{folder}/{fmt}", fmt, schema).select(F.lit(fmt).alias("format"), "*") for fmt in ("json", "csv")]
    return stored[0].unionByName(stored[1])


def ad_clicks_to_files_stream(spark: SparkSession, root: str) -> DataFrame:
    """The click stream as its JSON and CSV archives give it back."""
    session.prepare(spark)
    return archive(replay.table_stream(spark, root, "ad_click_log"), session.scratch_path(spark, "click-archive"))


AD_CLICKS_TO_FILES_STREAM_SQL = """
SELECT f.format, c.* FROM ad_click_log c, (VALUES ('json'), ('csv')) f(format)
"""
