"""Order-dependent per-key state machines, run segment by segment.

Some rules are genuinely sequential (a period opened by one event decides
what later events mean). Running them on a whole key at once would put a hot
key in one task, so each rule declares *reset points*: rows after which its
state is known without looking further back (a success after failures, a gap
longer than the rule's horizon, a drop in a level). The rows between reset
points form short *segments*, found with the skew-safe scans in
:mod:`eventweave.operators.scan`, and only one segment at a time is handed to
a pandas function. Segment size is bounded by the rule's horizon and the
event rate, not by the size of the key. :func:`run_by_segment` goes further
and keeps only one Arrow batch in memory, with the rule's state carried from
batch to batch, so even a long segment is never held whole.
"""

from __future__ import annotations

from typing import Callable, Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweave.operators import scan
from eventweave.session import ship_package

SEGMENT = "_segment"


def segments(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column,
             prev_cols: Sequence[str], starts: Callable[[Column], Column]) -> DataFrame:
    """Tag rows with ``_segment``: the order key of the latest segment start at or before them.

    ``starts(prev)`` receives the struct of the previous row's ``prev_cols``
    (null on a key's first row) and returns true where a new segment begins.
    """
    marked = scan.previous(df, keys, order, chunk, prev_cols, name="_prev")
    opener = F.when(F.col("_prev").isNull() | starts(F.col("_prev")), F.struct(*[F.col(o) for o in order]))
    marked = marked.withColumn("_start", opener).drop("_prev")
    marked = scan.running(marked, keys, order, chunk, {SEGMENT: scan.Running("max", F.col("_start"))})
    return marked.drop("_start")


def apply_by_segment(df: DataFrame, keys: Sequence[str], order: Sequence[str], fn, schema: str) -> DataFrame:
    """Run ``fn`` over whole segments in order, many segments per call.

    Rows are hash-partitioned by (keys, segment), so segments spread over all
    tasks, then sorted within each partition. ``fn`` receives a pandas frame of
    complete segments in order with a boolean ``_reset`` column marking each
    segment's first row, and returns the output rows. A segment that straddles
    two Arrow batches is held back and handed over with the next batch. Keys
    must not be null.
    """
    ship_package(df.sparkSession)
    order = list(order)
    seg_cols = [f"_seg_{o}" for o in order]
    flat = df.select("*", *[F.col(f"{SEGMENT}.{o}").alias(c) for o, c in zip(order, seg_cols)]).drop(SEGMENT)
    ident = [*keys, *seg_cols]
    parted = flat.repartition(*ident).sortWithinPartitions(*ident, *order)

    def per_partition(batches):
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            key = pdf[ident]
            start = (key != key.shift()).any(axis=1).to_numpy()
            last = int(np.flatnonzero(start)[-1])
            if last > 0:
                done = pdf.iloc[:last].copy()
                done["_reset"] = start[:last]
                out = fn(done)
                if len(out):
                    yield out
            carry = pdf.iloc[last:].reset_index(drop=True)
        if carry is not None and len(carry):
            carry = carry.copy()
            key = carry[ident]
            carry["_reset"] = (key != key.shift()).any(axis=1).to_numpy()
            out = fn(carry)
            if len(out):
                yield out

    return parted.mapInPandas(per_partition, schema)


def run_by_segment(df: DataFrame, keys: Sequence[str], order: Sequence[str], make_runner, schema: str) -> DataFrame:
    """Replay rows in segment order through a stateful runner, one Arrow batch at a time.

    Like :func:`apply_by_segment`, but segments are never held back: each
    batch goes to the runner as it comes, with ``_reset`` marking segment
    starts (also across batch boundaries), so memory stays at one batch
    however long a segment is. ``make_runner()`` is called once per partition
    and returns an object with ``feed(frame) -> frame`` (rows in order; the
    runner keeps its state between calls) and ``finish() -> frame`` (flush at
    the end of the partition).
    """
    ship_package(df.sparkSession)
    order = list(order)
    seg_cols = [f"_seg_{o}" for o in order]
    flat = df.select("*", *[F.col(f"{SEGMENT}.{o}").alias(c) for o, c in zip(order, seg_cols)]).drop(SEGMENT)
    ident = [*keys, *seg_cols]
    parted = flat.repartition(*ident).sortWithinPartitions(*ident, *order)

    def per_partition(batches):
        runner, last = make_runner(), None
        for pdf in batches:
            if pdf.empty:
                continue
            key = pdf[ident]
            start = (key != key.shift()).any(axis=1).to_numpy()
            first = tuple(key.iloc[0].tolist())
            start[0] = last is None or first != last
            last = tuple(key.iloc[-1].tolist())
            pdf = pdf.copy()
            pdf["_reset"] = start
            out = runner.feed(pdf)
            if out is not None and len(out):
                yield out
        out = runner.finish()
        if out is not None and len(out):
            yield out

    return parted.mapInPandas(per_partition, schema)
