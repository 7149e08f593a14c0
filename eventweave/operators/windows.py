"""Event-time windows over epoch-seconds columns, built to scale.

* Tumbling windows are a plain ``groupBy`` on the window number, so Spark's
  partial (map-side) aggregation absorbs hot keys before the shuffle.
* Sliding windows first aggregate into *panes* of ``gcd(size, slide)`` and
  only then fan each pane out to the windows that contain it, so the fan-out
  works on aggregated rows instead of raw rows.
* For few keys and very fine slides (one-hour windows every five seconds),
  :func:`sliding_dense` takes running sums over change points and expands
  each constant stretch into its windows: no per-row fan-out at all.

All windows are epoch-aligned and half-open ``[start, end)``.
"""

from __future__ import annotations

from math import gcd
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _partials(values: dict[str, tuple[str, Column]]):
    """Partial aggregates per pane and how to merge them into windows."""
    first, merge = [], []
    for name, (kind, col) in values.items():
        if kind == "count":
            first.append(F.count(col).alias(name))
            merge.append(F.sum(name).alias(name))
        elif kind == "sum":
            first.append(F.sum(col).alias(name))
            merge.append(F.sum(name).alias(name))
        elif kind == "max":
            first.append(F.max(col).alias(name))
            merge.append(F.max(name).alias(name))
        elif kind == "min":
            first.append(F.min(col).alias(name))
            merge.append(F.min(name).alias(name))
        else:
            raise ValueError(f"unsupported aggregate {kind}")
    return first, merge


def tumbling(df: DataFrame, keys: Sequence[str], ts: str, size: int,
             values: dict[str, tuple[str, Column]]) -> DataFrame:
    """Aggregates per key and ``size``-second window: adds window_start, window_end."""
    first, _ = _partials(values)
    start = (F.floor(F.col(ts) / size) * size).alias("_start")
    out = df.groupBy(*keys, start).agg(*first)
    return out.select(
        *keys,
        F.timestamp_seconds("_start").alias("window_start"),
        F.timestamp_seconds(F.col("_start") + size).alias("window_end"),
        *values.keys())


def sliding(df: DataFrame, keys: Sequence[str], ts: str, size: int, slide: int,
            values: dict[str, tuple[str, Column]]) -> DataFrame:
    """Aggregates per key and sliding window of ``size`` seconds every ``slide`` seconds.

    Rows are first aggregated into panes of ``gcd(size, slide)`` seconds; each
    pane then contributes to the windows whose start lies in
    ``(pane_start - size, pane_start]``.
    """
    pane = gcd(size, slide)
    first, merge = _partials(values)
    panes = df.groupBy(*keys, F.floor(F.col(ts) / pane).alias("_pane")).agg(*first)
    pane_start = F.col("_pane") * pane
    lo = F.floor((pane_start - size) / slide) + 1
    hi = F.floor(pane_start / slide)
    fanned = panes.withColumn("_w", F.explode(F.sequence(lo, hi)))
    out = fanned.groupBy(*keys, "_w").agg(*merge)
    return out.select(
        *keys,
        F.timestamp_seconds(F.col("_w") * slide).alias("window_start"),
        F.timestamp_seconds(F.col("_w") * slide + size).alias("window_end"),
        *values.keys())


def sliding_dense(df: DataFrame, keys: Sequence[str], ts: str, size: int, slide: int,
                  name: str = "count") -> DataFrame:
    """Row counts per key and sliding window from running sums over change points.

    With panes of ``gcd(size, slide)`` seconds and ``n = size / pane``, a pane
    holding ``c`` rows adds ``c`` to the count of windows ending at panes
    ``p .. p + n - 1``: it is a ``+c`` change at pane ``p`` and a ``-c`` change at
    ``p + n``. A running sum over a key's change points gives the count of the
    window ending at each point, constant until the next point, and each
    constant stretch is expanded straight into its output windows. The ordered
    pass per key reads two rows per non-empty pane, so its size is bounded by
    the key's time span however many rows or windows there are; windows
    without rows are never produced.
    """
    pane = gcd(size, slide)
    n = size // pane
    counts = df.groupBy(*keys, F.floor(F.col(ts) / pane).alias("_pane")).agg(F.count(F.lit(1)).alias("_c"))
    changes = counts.select(*keys, F.explode(F.array(
        F.struct(F.col("_pane").alias("x"), F.col("_c").alias("d")),
        F.struct((F.col("_pane") + n).alias("x"), (-F.col("_c")).alias("d")))).alias("_e"))
    points = changes.groupBy(*keys, F.col("_e.x").alias("_x")).agg(F.sum("_e.d").alias("_d"))
    w = (Window.partitionBy(*keys) if keys else Window).orderBy("_x")
    runs = points.withColumns({
        name: F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_next": F.lead("_x").over(w)}).where(F.col(name) > 0)
    # A window ending at pane e starts at pane e - n + 1; keep the starts that fall on the slide.
    ends = F.sequence(F.col("_x"), F.col("_next") - 1)
    starts = F.filter(F.transform(ends, lambda e: e - (n - 1)), lambda s: F.pmod(s * pane, F.lit(slide)) == 0)
    out = runs.select(*keys, F.explode(starts).alias("_s"), name)
    return out.select(
        *keys,
        F.timestamp_seconds(F.col("_s") * pane).alias("window_start"),
        F.timestamp_seconds(F.col("_s") * pane + size).alias("window_end"),
        F.col(name).cast("bigint").alias(name))


def sessions(df: DataFrame, keys: Sequence[str], ts: str, gap: int,
             values: dict[str, tuple[str, Column]], chunk_seconds: int = 3600) -> DataFrame:
    """Aggregates per burst of a key's rows; a gap of more than ``gap`` seconds splits.

    Rows exactly ``gap`` apart stay in one session, which ends ``gap`` seconds
    after its last row. The session boundaries come from the skew-safe
    previous-row scan, so a hot key does not collapse into one task.
    """
    from eventweave.operators import scan

    # One row per key and second makes the order unique, so both scans see the same neighbours.
    first, merge = _partials(values)
    seconds = df.groupBy(*keys, ts).agg(*first)
    marked = scan.previous(seconds, keys, [ts], F.floor(F.col(ts) / chunk_seconds), [ts], name="_prev")
    marked = marked.withColumn(
        "_open", F.when(F.col("_prev").isNull() | (F.col(ts) - F.col(f"_prev.{ts}") > gap), F.col(ts)))
    marked = scan.running(marked, keys, [ts], F.floor(F.col(ts) / chunk_seconds),
                          {"_session": scan.Running("max", F.col("_open"))})
    out = marked.groupBy(*keys, "_session").agg(F.max(ts).alias("_last"), *merge)
    return out.select(
        *keys,
        F.timestamp_seconds("_session").alias("session_start"),
        F.timestamp_seconds(F.col("_last") + gap).alias("session_end"),
        *values.keys())
