"""Ordered per-key scans that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to a
single task. When one key holds a large share of the data (a hot sensor, an
attacked user) that task becomes the straggler. The scans here split each
key's ordered rows into *chunks* (for example one hour of event time) and run
the classic two-level prefix scan:

1. a running aggregate inside each ``(key, chunk)``, in parallel;
2. one summary row per ``(key, chunk)``, and an exclusive prefix over those
   summaries (small: one row per key and chunk, bounded by the time span);
3. a join of the prefix back onto the rows, combined with the local value.

This is exact for associative aggregates (sum, count, max, min, max of a
struct, last row). ``chunk`` must be non-decreasing in the scan order, so
each chunk holds a contiguous run of a key's ordered rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class Running:
    """A running aggregate: ``kind`` is sum, count, max or min over ``value``.

    ``sum`` ignores nulls and stays null until the first non-null value;
    ``count`` counts non-null values (use ``F.lit(1)`` to count rows);
    ``max`` and ``min`` ignore nulls and also order structs field by field.
    """

    kind: str
    value: Column

    def local(self, w) -> Column:
        fn = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[self.kind]
        return fn(self.value).over(w)

    def total(self) -> Column:
        fn = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[self.kind]
        return fn(self.value)

    def merge(self, c: Column, w) -> Column:
        fn = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}[self.kind]
        return fn(c).over(w)

    def combine(self, prefix: Column, local: Column) -> Column:
        if self.kind == "sum":
            return F.when(prefix.isNull(), local).when(local.isNull(), prefix).otherwise(prefix + local)
        if self.kind == "count":
            return F.coalesce(prefix, F.lit(0)) + local
        if self.kind == "max":
            return F.greatest(prefix, local)
        return F.least(prefix, local)


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = [left[c].eqNullSafe(right[c]) for c in cols]
    joined = left.join(right, on=cond, how="left")
    for c in cols:
        joined = joined.drop(right[c])
    return joined


def running(df: DataFrame, keys: Sequence[str], order: Sequence, chunk: Column,
            aggs: dict[str, Running], exclusive: bool = False) -> DataFrame:
    """Add running aggregates per key in ``order``, split by ``chunk``.

    With ``exclusive`` the current row is left out (the value over all earlier
    rows). Output columns are named by the keys of ``aggs``.
    """
    keys = list(keys)
    order = [_col(o) for o in order]
    staged = df.withColumn(CHUNK, chunk)
    upper = -1 if exclusive else Window.currentRow
    w_local = Window.partitionBy(*keys, CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    local_names = {name: f"_local_{name}" for name in aggs}
    staged = staged.withColumns({local_names[n]: a.local(w_local) for n, a in aggs.items()})

    summary = df.withColumn(CHUNK, chunk).groupBy(*keys, CHUNK).agg(
        *[a.total().alias(f"_total_{n}") for n, a in aggs.items()])
    w_chunks = (Window.partitionBy(*keys) if keys else Window).orderBy(CHUNK) \
        .rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(
        *keys, CHUNK,
        *[a.merge(F.col(f"_total_{n}"), w_chunks).alias(f"_prefix_{n}") for n, a in aggs.items()])

    joined = _null_safe_join(staged, prefix, [*keys, CHUNK])
    out = joined.withColumns({
        n: a.combine(F.col(f"_prefix_{n}"), F.col(local_names[n])) for n, a in aggs.items()})
    return out.drop(CHUNK, *local_names.values(), *[f"_prefix_{n}" for n in aggs])


def previous(df: DataFrame, keys: Sequence[str], order: Sequence, chunk: Column,
             cols: Sequence[str], name: str = "prev") -> DataFrame:
    """Add struct column ``name`` holding ``cols`` of the key's previous row in ``order``.

    Null for a key's first row. Inside a chunk this is ``lag``; the first row
    of a chunk takes the last row of the nearest earlier chunk of its key.
    """
    keys = list(keys)
    order = [_col(o) for o in order]
    payload = F.struct(*[F.col(c) for c in cols])
    staged = df.withColumn(CHUNK, chunk)
    w_local = Window.partitionBy(*keys, CHUNK).orderBy(*order)
    staged = staged.withColumn("_local_prev", F.lag(payload).over(w_local))

    last = df.withColumn(CHUNK, chunk).groupBy(*keys, CHUNK).agg(
        F.max_by(payload, F.struct(*order)).alias("_last"))
    w_chunks = (Window.partitionBy(*keys) if keys else Window).orderBy(CHUNK)
    carry = last.select(*keys, CHUNK, F.lag("_last").over(w_chunks).alias("_carry"))

    joined = _null_safe_join(staged, carry, [*keys, CHUNK])
    out = joined.withColumn(name, F.coalesce(F.col("_local_prev"), F.col("_carry")))
    return out.drop(CHUNK, "_local_prev", "_carry")


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence, chunk: Column,
                name: str = "row_no") -> DataFrame:
    """Add the 1-based position of each row within its key in ``order``."""
    return running(df, keys, order, chunk, {name: Running("count", F.lit(1))})


def hour_chunk(ts_seconds: str = "ts", seconds: int = 3600) -> Column:
    """Chunk number for scans ordered by an epoch-seconds column."""
    return F.floor(F.col(ts_seconds) / seconds)


def block_chunk(position: str = "offset", rows: int = 1 << 20) -> Column:
    """Chunk number for scans ordered by a position such as an arrival offset."""
    return F.floor(F.col(position) / rows)
