"""File sources: delimited text, lines, JSON lines and landed text tables, batch and stream."""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CORRUPT = "_corrupt_record"


def read_delimited(spark: SparkSession, path: str, schema: str | StructType, sep: str = ",") -> DataFrame:
    """Headerless delimited files as typed rows; unparsable lines keep their text in ``_corrupt_record``.

    Spark validates only the columns a query reads (CSV column pruning), so
    select every field together with ``_corrupt_record`` when routing bad
    lines aside.
    """
    s = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    s = s.add(CORRUPT, "string")
    return (spark.read.schema(s).option("sep", sep).option("header", "false").option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT).csv(path))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files, one row per line in column ``value``."""
    return spark.read.text(path)


def stream_csv(spark: SparkSession, path: str, schema: str | StructType, sep: str = ",",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """New delimited files in a folder as a stream, with the declared schema and a corrupt-record column."""
    s = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    s = s.add(CORRUPT, "string")
    reader = (spark.readStream.schema(s).option("sep", sep).option("header", "false")
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path)


def stream_json(spark: SparkSession, path: str, schema: str | StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """New JSON-lines files in a folder as a stream with the declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(path)


def stream_lines(spark: SparkSession, path: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files (for example rotated logs) as a stream of lines.

    The stream's checkpoint remembers which files were read, so a restart
    continues where it stopped. Files are read whole once they appear; write
    them atomically (rotate, then move into the folder).
    """
    reader = spark.readStream.format("text")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def _literal(text: str) -> str:
    """A regular expression that matches exactly ``text``."""
    return re.sub(r"(\W)", r"\\\1", text)


def parse_delimited(df: DataFrame, col: str, fields: Sequence[tuple[str, str, bool]],
                    sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Split text lines into typed fields: (good rows, bad lines with a reason).

    ``fields`` are ``(name, type, empty_is_null)``. Fields are the text
    between separators; one trailing separator after the last field adds no
    field. A line is good when it has exactly ``len(fields)`` fields and every
    non-empty field casts to its type (empty text is null where allowed, and
    stays empty text for strings otherwise). Other columns are carried along.
    """
    n = len(fields)
    parts = F.split(F.col(col), _literal(sep), -1)
    trimmed = F.when((F.size(parts) == n + 1) & (F.get(parts, n) == ""), F.slice(parts, 1, n)).otherwise(parts)
    staged = df.withColumn("_parts", trimmed)
    typed, problems = {}, [F.when(F.size("_parts") != n, F.lit("field count"))]
    for i, (name, dtype, empty_null) in enumerate(fields):
        raw = F.get(F.col("_parts"), i)
        if dtype == "string":
            value = F.when(raw == "", F.lit(None)).otherwise(raw) if empty_null else raw
            bad = F.lit(False)
        else:
            value = F.when(raw == "", F.lit(None).cast(dtype)).otherwise(raw.try_cast(dtype))
            bad = (raw != "") & value.isNull() if empty_null else value.isNull()
        typed[name] = value
        problems.append(F.when(F.coalesce(bad, F.lit(False)), F.lit(f"bad {name}")))
    staged = staged.withColumn("reason", F.coalesce(*problems))
    carried = [c for c in df.columns if c != col]
    good = staged.where(F.col("reason").isNull()).select(*carried, *[v.alias(k) for k, v in typed.items()])
    bad = staged.where(F.col("reason").isNotNull()).select(*carried, col, "reason")
    return good, bad


def read_text_table(spark: SparkSession, path: str, schema: str | StructType, sep: str = "\t",
                    null_tokens: Sequence[str] = ("", "\\N")) -> DataFrame:
    """Tab-separated (optionally gzip) files as a typed table; fields equal to a null token are null.

    Lines are split at the separator and at nothing else: quotes and
    backslashes are ordinary text. Missing fields are null.
    """
    s = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parts = spark.read.option("lineSep", "\n").text(path).select(F.split("value", _literal(sep), -1).alias("_parts"))
    cols = []
    for i, f in enumerate(s.fields):
        c: Column = F.get("_parts", F.lit(i))
        c = F.when(c.isin(*null_tokens), F.lit(None)).otherwise(c)
        cols.append(c.try_cast(f.dataType).alias(f.name))
    return parts.select(*cols)


def register_text_table(spark: SparkSession, name: str, path: str, schema: str, sep: str = "\t",
                        null_token: str = "\\N") -> DataFrame:
    """Expose landed delimited files as a SQL view ``name`` over their folder.

    The view reads the files where they lie (``USING csv`` with the separator
    and null token), so new days landed under the folder appear in later
    queries; the typed table is returned for DataFrame use.
    """
    escaped = null_token.replace("\\", "\\\\")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} ({schema}) USING csv "
              f"OPTIONS (path '{path}', sep '{sep}', nullValue '{escaped}', quote '', header 'false')")
    return spark.table(name)
