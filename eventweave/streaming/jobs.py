"""Streaming forms of the jobs.

Each takes a streaming DataFrame with the same columns as the table the batch
job reads and returns a streaming DataFrame (for built-in operators) or a
``foreachBatch`` function (where a batch-level step such as ranking or
routing must see a whole micro-batch). State is kept by Spark's state store
and bounded by watermarks where the rule allows.
"""

from __future__ import annotations

import os
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from eventweave.functions.text import normalized
from eventweave.operators import topk
from eventweave.plans import logs, orders
from eventweave.session import subfolders


def with_event_time(df: DataFrame, col: str, unit: str = "s", delay: str = "0 seconds",
                    name: str = "event_time") -> DataFrame:
    """Declare event time from an epoch column (``s`` or ``ms``) with a bounded-delay watermark."""
    ts = F.timestamp_seconds(col) if unit == "s" else F.timestamp_millis(col)
    return df.withColumn(name, ts).withWatermark(name, delay)


def hot_item_counts(behavior: DataFrame, size: str = "1 hour", slide: str = "5 minutes",
                    delay: str = "1 minute") -> DataFrame:
    """View counts per (sliding window, item), emitted once when each window closes."""
    v = with_event_time(behavior.where(normalized("behavior") == "pv"), "ts", delay=delay)
    return v.groupBy(F.window("event_time", size, slide).alias("w"), "item_id").agg(
        F.count(F.lit(1)).alias("views"))


def rank_closed_windows(path: str, n: int = 5):
    """``foreachBatch`` step: rank the windows closed in this batch and append them to ``path``.

    In append mode a window's counts all arrive in the batch that closes it,
    so ranking per batch gives the final top ``n``; the batch id in the
    folder name makes a retried batch overwrite its own output.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        ranked = topk.top_n(batch.withColumn("window_end", F.col("w.end")), ["window_end"],
                            [F.col("views").desc(), F.col("item_id")], n)
        ranked.select("window_end", "rank", "item_id", "views").write.mode("overwrite") \
            .parquet(os.path.join(path, f"batch={batch_id}"))
    return step


def url_counts(access_lines: DataFrame) -> DataFrame:
    """Running request counts per URL (use ``complete`` or ``update`` mode with a checkpoint)."""
    good, _ = logs.parse_access(access_lines)
    return logs.url_counts(good)


def replace_table(path: str):
    """``foreachBatch`` step for ``complete`` mode: write the whole result as version ``batch_id``."""
    def step(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"version={batch_id}"))
    return step


def latest_version(spark, path: str) -> DataFrame:
    """Read the newest complete version written by :func:`replace_table`."""
    versions = [int(d.split("=")[1]) for d in subfolders(spark, path) if d.startswith("version=")]
    return spark.read.parquet(os.path.join(path, f"version={max(versions)}"))


def route_feed(path: str):
    """``foreachBatch`` step: route feed messages; facts to a folder per topic, dimensions to the store.

    Output folders carry the batch id, so a retried batch replaces its own
    files and a restart neither loses nor repeats messages.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        routed = orders.route(batch).where(F.col("route").isin("fact", "dimension"))
        routed.select("target", "partition", "offset", "value").write.mode("overwrite") \
            .partitionBy("target").parquet(os.path.join(path, f"batch={batch_id}"))
    return step


def dedup_forever(df: DataFrame, keys) -> DataFrame:
    """Keep the first row per key for ever (state grows with the number of keys)."""
    return df.dropDuplicates(list(keys))


def dedup_within(df: DataFrame, keys, ts_col: str, delay: str = "2 minutes") -> DataFrame:
    """Keep one row per key and event time, with state bounded by the watermark."""
    return df.withWatermark(ts_col, delay).dropDuplicates([*keys, ts_col])


def page_view_total(behavior: DataFrame) -> DataFrame:
    """Continuously updated count of page views (``update`` or ``complete`` mode)."""
    return behavior.where(normalized("behavior") == "pv").agg(F.count(F.lit(1)).alias("pv"))


CHANGELOG_SCHEMA = "offset long, op string, id string, cnt long, vc_sum long"


def sensor_changelog(readings: DataFrame) -> DataFrame:
    """Per-sensor (cnt, vc_sum) as a retract stream, with the totals kept in keyed state.

    Within a micro-batch each sensor's rows are applied in (ts, offset)
    order; the state carries the totals to the next batch.
    """
    def step(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        cnt, total, seen = state.get if state.exists else (0, 0, 0)
        rows = pd.concat(list(frames)).sort_values(["ts", "offset"])
        out = []
        for off, vc in zip(rows["offset"].tolist(), rows["vc"].tolist()):
            before = (cnt, total if seen else None)
            cnt += 1
            if vc is not None and not pd.isna(vc):
                total, seen = total + int(vc), seen + 1
            if before[0] > 0:
                out.append((off, "-", key[0], before[0], before[1]))
            out.append((off, "+", key[0], cnt, total if seen else None))
        state.update((cnt, total, seen))
        yield pd.DataFrame(out, columns=["offset", "op", "id", "cnt", "vc_sum"])

    return readings.groupBy("id").applyInPandasWithState(
        step, CHANGELOG_SCHEMA, "cnt long, total long, seen long", "append", GroupStateTimeout.NoTimeout)


def with_processing_time(df: DataFrame, name: str = "arrival_time") -> DataFrame:
    """Stamp rows with the time they are processed (one value per micro-batch)."""
    return df.withColumn(name, F.current_timestamp())


def join_streams(left: DataFrame, right: DataFrame, on, left_time: str, right_time: str,
                 delay: str = "1 hour") -> DataFrame:
    """Inner join of two streams on equal keys.

    Without a time condition Spark keeps both sides' state for ever; use
    :func:`join_within` where a time bound exists.
    """
    return left.withWatermark(left_time, delay).join(right.withWatermark(right_time, delay), on)


def join_within(clicks: DataFrame, impressions: DataFrame, key: str, click_time: str = "click_time",
                impression_time: str = "impression_time", within: str = "1 hour",
                click_delay: str = "3 hours", impression_delay: str = "2 hours") -> DataFrame:
    """Each click with the impressions of its key up to ``within`` before it (both ends inclusive).

    Clicks without such an impression are kept (left outer join); both sides'
    watermarks and the time range let Spark drop state that can no longer match.
    """
    c = clicks.withWatermark(click_time, click_delay).alias("c")
    i = impressions.withWatermark(impression_time, impression_delay).alias("i")
    cond = F.expr(f"c.{key} = i.{key} AND i.{impression_time} BETWEEN c.{click_time} - INTERVAL {within} "
                  f"AND c.{click_time}")
    return c.join(i, cond, "left")


def window_counts_sorted(df: DataFrame, keys, ts_col: str, size: str = "10 minutes",
                         slide: str = "3 minutes") -> DataFrame:
    """All sliding-window counts per key, sorted by window (``complete`` mode)."""
    out = df.groupBy(F.window(ts_col, size, slide).alias("window"), *keys).count()
    return out.orderBy("window", *keys)


def reconcile_streams(order_events: DataFrame, receipts: DataFrame, lower: int = -5, upper: int = 10,
                      delay: str = "1 minute") -> DataFrame:
    """Payments and receipts reconciled one to one as a stream (``append`` mode).

    Each side keeps its first event per tx_id within the watermark; a full
    outer stream-stream join on tx_id with the receipt in
    ``[pay + lower, pay + upper]`` emits matches as they happen, and each
    unmatched side once the watermark passes its time bound: the
    ``pay_without_receipt`` and ``receipt_without_pay`` outputs.
    """
    pays = order_events.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
    pays = pays.select(F.col("tx_id").alias("pay_tx"), F.col("ts").alias("pay_ts"),
                       F.timestamp_seconds("ts").alias("pay_time")) \
        .withWatermark("pay_time", delay).dropDuplicatesWithinWatermark(["pay_tx"])
    recs = receipts.select(F.col("tx_id").alias("receipt_tx"), F.col("ts").alias("receipt_ts"),
                           F.timestamp_seconds("ts").alias("receipt_time")) \
        .withWatermark("receipt_time", delay).dropDuplicatesWithinWatermark(["receipt_tx"])
    cond = F.expr(f"pay_tx = receipt_tx AND receipt_time BETWEEN pay_time + INTERVAL {lower} SECONDS "
                  f"AND pay_time + INTERVAL {upper} SECONDS")
    joined = pays.join(recs, cond, "full_outer")
    status = (F.when(F.col("pay_tx").isNotNull() & F.col("receipt_tx").isNotNull(), F.lit("matched"))
              .when(F.col("pay_tx").isNotNull(), F.lit("pay_without_receipt"))
              .otherwise(F.lit("receipt_without_pay")))
    return joined.select(F.coalesce("pay_tx", "receipt_tx").alias("tx_id"), status.alias("status"),
                         "pay_ts", "receipt_ts")


def unique_visitors_total(behavior: DataFrame) -> DataFrame:
    """Exact distinct viewing users so far (``complete`` or ``update`` mode).

    ``dropDuplicates`` keeps one row per user in state, so each user is
    counted once however often they return; the state grows with users.
    """
    views = behavior.where(normalized("behavior") == "pv").select("user_id")
    return views.dropDuplicates(["user_id"]).agg(F.count(F.lit(1)).alias("uv"))


def unique_visitors_hourly(behavior: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Exact distinct viewing users per hour, emitted when each hour closes (``append`` mode).

    Two chained aggregations: one row per (hour, user), then a count per
    hour; the watermark bounds both states.
    """
    v = with_event_time(behavior.where(normalized("behavior") == "pv"), "ts", delay=delay)
    pairs = v.groupBy(F.window("event_time", "1 hour").alias("w"), "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("w").agg(F.count(F.lit(1)).alias("uv")) \
        .select(F.col("w.end").alias("window_end"), "uv")


def url_window_counts(access_lines: DataFrame, size: str = "10 minutes", slide: str = "5 seconds",
                      lateness: str = "1 minute", method: str = "GET") -> DataFrame:
    """Running request counts per (sliding window, url) for ``update`` mode.

    Rows up to ``lateness`` behind the largest event time seen still update
    their windows; each micro-batch emits the changed counts.
    """
    good, _ = logs.parse_access(access_lines)
    gets = good.where(F.col("method") == method).withWatermark("event_time", lateness)
    return gets.groupBy(F.window("event_time", size, slide).alias("w"), "url").agg(F.count(F.lit(1)).alias("hits"))


def rerank_windows(path: str, n: int = 5):
    """``foreachBatch`` step: upsert changed counts, then replace the top ``n`` of every touched window.

    Counts only grow, so the latest count of a (window, url) is its largest.
    Each touched window's whole ranking is rewritten under the batch id; the
    current ranking of a window is the one from its latest batch.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(F.col("w.end").alias("window_end"), "url", "hits")
        changed.write.mode("overwrite").parquet(os.path.join(path, "counts", f"batch={batch_id}"))
        touched = changed.select("window_end").distinct()
        counts = spark.read.parquet(os.path.join(path, "counts")).join(touched, "window_end", "left_semi") \
            .groupBy("window_end", "url").agg(F.max("hits").alias("hits"))
        ranked = topk.top_n(counts, ["window_end"], [F.col("hits").desc(), F.col("url")], n)
        ranked.select("window_end", "rank", "url", "hits").write.mode("overwrite") \
            .parquet(os.path.join(path, "rankings", f"batch={batch_id}"))
    return step


def current_rankings(spark, path: str) -> DataFrame:
    """Each window's ranking from the latest batch that revised it."""
    r = spark.read.parquet(os.path.join(path, "rankings"))
    latest = r.groupBy("window_end").agg(F.max("batch").alias("batch"))
    return r.join(latest, ["window_end", "batch"]).drop("batch")


def record_counter(df: DataFrame) -> DataFrame:
    """Unkeyed count of all records so far (``complete`` mode); the checkpoint keeps it across restarts."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def sensor_sessions(readings: DataFrame, gap: int = 5, delay: str = "1 minute") -> DataFrame:
    """Per-sensor bursts of activity as a stream (``append`` mode): a session closes after ``gap`` seconds.

    Spark's session windows merge rows exactly ``gap`` apart and end ``gap``
    seconds after the last row, as the batch job does.
    """
    timed = with_event_time(readings, "ts", delay=delay)
    out = timed.groupBy("id", F.session_window("event_time", f"{gap} seconds").alias("s")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("vc").cast("bigint").alias("vc_sum"))
    return out.select("id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                      "readings", "vc_sum")
