"""A user-written, partitioned and replayable source built on Spark's Python data source API.

``rowgroups`` serves Parquet files split by row group (optionally further by
row count): each split is one input partition, so reads are parallel, and
stream offsets are split indexes, so a micro-batch can be replayed exactly
after a failure.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition


class Split(InputPartition):
    """One slice of one row group of one file."""

    def __init__(self, index: int, path: str, row_group: int, start: int, length: int):
        super().__init__(index)
        self.path, self.row_group, self.start, self.length = path, row_group, start, length


def _files(path: str) -> list[str]:
    if os.path.isdir(path):
        return sorted(glob.glob(os.path.join(path, "*.parquet")))
    found = sorted(glob.glob(path))
    if not found:
        raise FileNotFoundError(f"no local file or folder matches {path}")
    return found


def _splits(path: str, rows_per_split: int) -> list[Split]:
    import pyarrow.parquet as pq

    out = []
    for f in _files(path):
        meta = pq.ParquetFile(f).metadata
        for rg in range(meta.num_row_groups):
            n = meta.row_group(rg).num_rows
            for start in range(0, n, rows_per_split):
                out.append(Split(len(out), f, rg, start, min(rows_per_split, n - start)))
    return out


def _read(split: Split, columns: list[str]):
    import pyarrow.parquet as pq

    table = pq.ParquetFile(split.path).read_row_group(split.row_group, columns=columns)
    yield from table.slice(split.start, split.length).to_batches()


class _BatchReader(DataSourceReader):
    def __init__(self, options, schema):
        self.path = options["path"]
        self.rows = int(options.get("rowsPerSplit", 1 << 20))
        self.columns = [f.name for f in schema.fields]

    def partitions(self):
        return _splits(self.path, self.rows)

    def read(self, partition):
        yield from _read(partition, self.columns)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, options, schema):
        self.path = options["path"]
        self.rows = int(options.get("rowsPerSplit", 1 << 20))
        self.per_batch = int(options.get("splitsPerBatch", 1))
        self.columns = [f.name for f in schema.fields]

    def initialOffset(self):
        return {"split": 0}

    def latestOffset(self):
        return {"split": len(_splits(self.path, self.rows))}

    def partitions(self, start, end):
        splits = _splits(self.path, self.rows)
        return splits[start["split"]:end["split"]]

    def read(self, partition):
        yield from _read(partition, self.columns)


class RowGroupSource(DataSource):
    """``spark.read.format("rowgroups").schema(ddl).option("path", p).load()``.

    Options: ``path`` (a local file, glob or folder of Parquet files),
    ``rowsPerSplit`` (rows per input partition, default 2^20). The schema must
    be given and name columns of the files.
    """

    @classmethod
    def name(cls):
        return "rowgroups"

    def schema(self):
        raise ValueError("the rowgroups source needs an explicit schema")

    def reader(self, schema):
        return _BatchReader(self.options, schema)

    def streamReader(self, schema):
        return _StreamReader(self.options, schema)


def register(spark) -> None:
    """Register the ``rowgroups`` format with a session."""
    import sys

    from pyspark import cloudpickle

    from eventweave.session import ship_package

    ship_package(spark)
    # The stream planner runs in its own Python process; ship the source's code with it.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(RowGroupSource)
