"""Top-n rows per group."""

from __future__ import annotations

from math import gcd
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered 1..n in ``rank``.

    ``row_number() <= n`` is planned with a group limit before the shuffle, so
    each map task forwards at most ``n`` rows per group: a group with many
    candidates never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n) \
        .withColumn(rank, F.col(rank).cast("int"))


def sliding_top_n(events: DataFrame, item: str, ts: str, size: int, slide: int, n: int,
                  count: str = "count") -> DataFrame:
    """Exact top ``n`` items per sliding window (ties by item), fanning out only items that can win.

    Windows are grouped by ``h = floor(start / half)`` with ``half = size / 2``.
    Every window of group ``h`` contains the whole half-block ``h + 1`` and lies
    inside half-blocks ``h .. h + 2``. The ``n``-th largest count of half-block
    ``h + 1`` is therefore at most the ``n``-th best count of every window in the
    group. An item with less than a third of it in each of the three
    half-blocks can never rank and is not fanned out. Events are dealt once by
    item and half-block, and the long tail of rare items is only counted there
    instead of in ``size / slide`` windows each. The result equals ranking every
    (window, item) count.
    """
    if size % 2:
        raise ValueError("window size must be even")
    half = size // 2
    pane = gcd(gcd(size, slide), half)
    # With a given number of partitions, none are merged: small as these rows are, their counts take much more memory.
    parts = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = events.select(item, F.floor(F.col(ts) / half).alias("_k"), F.floor(F.col(ts) / pane).alias("_p")) \
        .where(F.col(item).isNotNull() & F.col("_k").isNotNull()).repartition(parts, item, "_k")
    halves = dealt.groupBy(item, "_k").agg(F.count("_p").alias("_hk"))
    # How many items of a half-block have a count tells the n-th largest without sorting the items.
    at_least = F.sum("_items").over(Window.partitionBy("_k").orderBy(F.desc("_hk")))
    nth = halves.groupBy("_k", "_hk").agg(F.count(F.lit(1)).alias("_items")).withColumn("_items", at_least) \
        .groupBy("_k").agg(F.max(F.when(F.col("_items") >= n, F.col("_hk"))).alias("_hk"))
    # A group whose middle half-block has fewer than n items keeps all of its items.
    groups = nth.withColumn("_h", F.explode(F.sequence(F.col("_k") - 2, F.col("_k")))).groupBy("_h") \
        .agg(F.coalesce(F.max(F.when(F.col("_k") == F.col("_h") + 1, F.col("_hk"))), F.lit(0)).alias("_theta"))
    blocks = groups.withColumn("_k", F.explode(F.sequence(F.col("_h"), F.col("_h") + 2)))
    # Three rows for each half-block of the time covered, however many events there are.
    keep = halves.join(F.broadcast(blocks), "_k").where(F.col("_hk") * 3 >= F.col("_theta"))
    # Windows of a kept group read the item's panes in half-blocks h .. h + 2. An item counted only
    # partly in a group where it was pruned still cannot rank there: its count is below the threshold.
    needed = keep.select(item, F.explode(F.sequence(F.col("_h"), F.col("_h") + 2)).alias("_k")).distinct()
    kept = dealt.join(needed, [item, "_k"], "left_semi").groupBy(item, "_p").agg(F.count(F.lit(1)).alias("_c"))
    start = F.col("_p") * pane
    lo, hi = F.floor((start - size) / slide) + 1, F.floor(start / slide)
    fanned = kept.withColumn("_w", F.explode(F.sequence(lo, hi)))
    counted = fanned.groupBy("_w", item).agg(F.sum("_c").alias(count))
    ranked = top_n(counted, ["_w"], [F.col(count).desc(), F.col(item)], n)
    return ranked.select(F.timestamp_seconds(F.col("_w") * slide + size).alias("window_end"), "rank", item, count)
