"""User-function extension points: scalar, aggregate, table and window functions.

Each runs user Python on Arrow batches (never row-at-a-time pickling) and is
shaped so that Spark still partitions the work: aggregates are two-stage
with salted partial states, window functions see one window at a time.
"""

from __future__ import annotations

from typing import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, udtf

from eventweave.session import ship_package


def register_scalar(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series], return_type: str):
    """Register a vectorised scalar function callable from SQL as ``name``."""
    ship_package(spark)
    vectorised = pandas_udf(fn, return_type)
    spark.udf.register(name, vectorised)
    return vectorised


def code_point_length(s: pd.Series) -> pd.Series:
    """Length of each string in Unicode code points (null stays null)."""
    return s.str.len().astype("Int32")


@udtf(returnType="pos: int, part: string", useArrow=False)
class SplitParts:
    """Table function: one row per part of ``text`` split on ``sep``, empty parts included."""

    def eval(self, text: str, sep: str):
        if text is None:
            return
        for pos, part in enumerate(text.split(sep)):
            yield pos, part


def register_table_function(spark: SparkSession, name: str = "split_parts", cls=SplitParts):
    """Register a table function for ``LATERAL`` use in SQL."""
    ship_package(spark)
    spark.udtf.register(name, cls)
    return cls


class Accumulator:
    """A user aggregate as partial / merge / result over pandas data.

    ``partial(rows, keys)`` turns the rows of one task into one state row per
    key (a pandas frame with the key columns and ``state_schema`` columns);
    ``merge(states, keys)`` folds state rows into one per key; ``result``
    maps merged states to the value column.
    """

    state_schema: str = ""

    def partial(self, rows: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError

    def merge(self, states: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError

    def result(self, merged: pd.DataFrame) -> pd.Series:
        raise NotImplementedError


class MeanAccumulator(Accumulator):
    """Mean of a column from a (sum, count) accumulator; null when there are no values."""

    state_schema = "total double, n long"

    def __init__(self, column: str):
        self.column = column

    def partial(self, rows, keys):
        vals = rows[keys].copy()
        vals["total"] = rows[self.column].astype("float64")
        vals["n"] = rows[self.column].notna().astype("int64")
        return vals.groupby(keys, dropna=False, sort=False).agg(total=("total", "sum"), n=("n", "sum")).reset_index()

    def merge(self, states, keys):
        return states.groupby(keys, dropna=False, sort=False).agg(total=("total", "sum"), n=("n", "sum")).reset_index()

    def result(self, merged):
        return (merged["total"] / merged["n"]).where(merged["n"] > 0)


def aggregate(df: DataFrame, keys: Sequence[str], acc: Accumulator, name: str, result_type: str) -> DataFrame:
    """Apply a user aggregate per key with a map-side combine.

    Each task folds its own rows into one partial state per key (no shuffle
    of raw rows, so a hot key costs one state row per task); the states are
    then hash-partitioned by key and merged, many keys per Arrow batch.
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)
    state_schema = f"{key_schema}, {acc.state_schema}"

    def combine(batches):
        for pdf in batches:
            if len(pdf):
                yield acc.partial(pdf, keys)

    def finish(batches):
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        merged = acc.merge(pd.concat(frames, ignore_index=True), keys)
        out = merged[keys].copy()
        out[name] = acc.result(merged)
        yield out

    partial = df.mapInPandas(combine, state_schema)
    return partial.repartition(*keys).mapInPandas(finish, f"{key_schema}, {name} {result_type}")
