"""A keyed table that each micro-batch of a stream updates.

A batch writes only the rows of the keys it touches. The latest batch that wrote a key
replaces all rows the key had before. Every eight neighbouring pieces are merged into
one, and eight of those again, so that a row is rewritten a few times at most however
long the stream runs, and a reader opens a few pieces only. A repeated batch writes the
same piece again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave.session import subfolders

VERSION = "_version"
MERGED = 8


class VersionedTable:
    """Rows by ``keys`` in the folder ``path``; :meth:`put` is a ``foreachBatch`` function.

    ``columns`` declares the other columns. With ``folder``, one of the keys, every piece
    has a folder for each of its values, so that a filter on it reads no others.
    """

    def __init__(self, spark: SparkSession, path: str, keys: dict[str, str], columns: str, folder: str | None = None):
        self.spark, self.path, self.keys = spark, path, list(keys)
        self.folders = [folder] if folder else []
        self.schema = ", ".join([*(f"{k} {t}" for k, t in keys.items()), columns])

    def _piece(self, start: int, end: int) -> str:
        return f"{self.path}/piece={start}-{end}"

    def _latest(self, pieces: Sequence[str]) -> DataFrame:
        rows = self.spark.read.schema(f"{self.schema}, {VERSION} int").option("basePath", self.path) \
            .parquet(*pieces).drop("piece")
        if len(pieces) == 1:
            return rows
        newest = F.max(VERSION).over(Window.partitionBy(*self.keys))
        return rows.withColumn("_newest", newest).where(F.col(VERSION) == F.col("_newest")).drop("_newest")

    def _write(self, rows: DataFrame, start: int, end: int) -> None:
        # A piece is always replaced whole. In dynamic mode Spark would not mark it as finished, and readers would miss it.
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*self.folders) \
            .parquet(self._piece(start, end))

    def put(self, rows: DataFrame, batch: int) -> None:
        """Replace the rows of every key in ``rows``; batches are numbered from zero without gaps."""
        end, span = batch + 1, 1
        self._write(rows.withColumn(VERSION, F.lit(batch)), batch, end)
        while end % (span * MERGED) == 0:
            start = end - span * MERGED
            parts = [self._piece(s, s + span) for s in range(start, end, span)]
            span *= MERGED
            self._write(self._latest(parts), start, end)

    def read(self, before: int | None = None) -> DataFrame:
        """The current rows, or those that batch ``before`` has found."""
        longest: dict[int, int] = {}
        for name in subfolders(self.spark, self.path):
            start, end = map(int, name.removeprefix("piece=").split("-"))
            if before is None or end <= before:
                longest[start] = max(end, longest.get(start, 0))
        pieces, at = [], 0
        while at in longest:
            pieces.append(self._piece(at, longest[at]))
            at = longest[at]
        if not pieces:
            # The limit tells the optimizer that there are no rows, so that joins with them are left out.
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self._latest(pieces).drop(VERSION)
