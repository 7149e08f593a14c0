"""Windows that follow one clock shared by all keys of a live feed.

The clock is the largest event time among the rows that arrived before. A window gives its
first result once the clock has passed its end by a short wait, and another for every row
that still comes in after that, until the clock is too far on. Results depend on the order
of arrival alone: a micro-batch keeps the rows whose windows are still open for the next.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave import session
from eventweave.operators import scan, topk
from eventweave.plans import logs
from eventweave.streaming import replay

# Clock readings before the first row and after the last.
START, END = -(1 << 62), 1 << 62


class Windows(Protocol):
    """How rows with a time ``ts`` and the ``clock`` at their arrival turn into window results.

    ``fresh`` marks the rows of the latest batch; the clock has gone from ``before`` to
    ``now`` with them.
    """

    order: Sequence[str]  # order of arrival
    columns: str  # of the rows that are read
    output: str
    too_late: str  # columns of the side output

    def results(self, rows: DataFrame, before: int, now: int) -> DataFrame:
        """What the windows give in this batch."""

    def late(self, fresh: DataFrame) -> DataFrame:
        """Fresh rows that came too late for a window."""

    def is_open(self, now: int) -> F.Column:
        """Whether any window of a row can still change."""


class ClockedStream:
    """Window results of a stream, with the rows of open windows kept in ``folder``.

    A repeated batch starts from the same rows and writes the same results again.
    """

    def __init__(self, spark: SparkSession, folder: str, windows: Windows):
        self.spark, self.folder, self.windows = session.prepare(spark), folder, windows

    def _kept(self, before: int | None = None) -> DataFrame:
        """Rows that the latest batch, or the one before a batch, has kept."""
        done = [int(name.split("=")[1]) for name in session.subfolders(self.spark, f"{self.folder}/open")]
        done = [n for n in done if before is None or n < before]
        schema = f"{self.windows.columns}, clock long"
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/open/batch={max(done)}")

    def step(self, batch: DataFrame, number: int) -> None:
        names = [c.split()[0] for c in self.windows.columns.split(", ")]
        kept = self._kept(number)
        # The newest row's own window is always open, so the kept rows know the clock.
        before = kept.agg(F.max("ts")).first()[0]
        before = START if before is None else before
        clock = scan.running(batch.select(*names), [], self.windows.order, F.date_trunc("second", "timestamp"),
                             {"clock": scan.Running("max", F.col("ts"))}, exclusive=True)
        fresh = clock.select(*names, F.greatest("clock", F.lit(before)).alias("clock"), F.lit(True).alias("fresh"))
        rows = session.cut_lineage(kept.withColumn("fresh", F.lit(False)).unionByName(fresh))
        now = rows.agg(F.max("ts")).first()[0]
        now = before if now is None else now
        self._write(self.windows.results(rows, before, now), "results", number)
        self._write(self.windows.late(rows.where("fresh")), "too_late", number)
        self._write(rows.where(self.windows.is_open(now)).drop("fresh"), "open", number)

    def _write(self, rows: DataFrame, kind: str, batch: int | str) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/{kind}/batch={batch}")

    def update(self, rows: DataFrame) -> None:
        """Take in what is new in a stream."""
        replay.run_available(rows, f"{self.folder}/checkpoint", self.step)

    def finish(self) -> DataFrame:
        """End the input, so that every open window gives what it holds; returns all results."""
        kept = self._kept().withColumn("fresh", F.lit(False))
        before = kept.agg(F.max("ts")).first()[0]
        if before is not None:
            self._write(self.windows.results(kept, before, END), "results", "end")
        return replay.batches(self.spark, f"{self.folder}/results", self.windows.output)

    def too_late(self) -> DataFrame:
        """Rows that came too late."""
        return replay.batches(self.spark, f"{self.folder}/too_late", self.windows.too_late)


class SensorWindows:
    """Readings and their sum per sensor and window of ``size`` seconds, at every firing."""

    order = ["timestamp", "offset"]
    columns = "id string, ts long, vc int, offset long, timestamp timestamp"
    output = "id string, window_start timestamp, firing int, readings long, vc_sum long, late_offset long"
    too_late = columns

    def __init__(self, size: int = 5, wait: int = 2, lateness: int = 5):
        self.size, self.wait, self.lateness = size, wait, lateness
        self.end = F.col("ts") - F.pmod("ts", F.lit(size)) + size

    def is_open(self, now: int) -> F.Column:
        return self.end + self.lateness > now

    def late(self, fresh: DataFrame) -> DataFrame:
        return fresh.where(F.col("clock") >= self.end + self.lateness).drop("clock", "fresh")

    def results(self, rows: DataFrame, before: int, now: int) -> DataFrame:
        one = Window.partitionBy("id", "end")
        so_far = one.orderBy(*self.order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        due = F.col("end") + self.wait
        on_time = F.col("clock") < due
        counted = rows.withColumn("end", self.end).where(F.col("clock") < F.col("end") + self.lateness).select(
            "*", F.count("*").over(so_far).alias("readings"), F.sum("vc").over(so_far).alias("vc_sum"),
            F.count(F.when(on_time, 1)).over(one).alias("prompt"))
        # The clock never runs back, so all late rows of a window follow those on time.
        by_itself = on_time & (F.col("readings") == F.col("prompt")) & (due > before) & (due <= now)
        firing = F.when(on_time, 0).otherwise(F.col("readings") - F.greatest("prompt", F.lit(1)))
        return counted.where(by_itself | (~on_time & F.col("fresh"))).select(
            "id", F.timestamp_seconds(F.col("end") - self.size).alias("window_start"), firing.cast("int").alias("firing"),
            "readings", "vc_sum", F.when(~on_time, F.col("offset")).alias("late_offset"))


def sensor_window_firings(spark: SparkSession, root: str) -> DataFrame:
    """Every result that each sensor's five-second windows give on the live feed."""
    session.prepare(spark)
    stream = ClockedStream(spark, session.scratch_path(spark, "window-firings"), SensorWindows())
    stream.update(replay.table_stream(spark, root, "sensor_feed"))
    return stream.finish()


class TopUrls:
    """The most requested URLs of sliding windows, shown again whenever a late request changes them."""

    order = ["timestamp", "partition", "offset"]
    columns = "url string, ts long, partition int, offset long, timestamp timestamp"
    output = "window_end timestamp, revision int, rank int, url string, hits long"
    too_late = f"{columns}, missed_until timestamp"

    def __init__(self, size: int = 600, slide: int = 5, wait: int = 2, lateness: int = 62, top: int = 5):
        self.size, self.slide, self.wait, self.lateness, self.top = size, slide, wait, lateness, top
        self.first = F.col("ts") - F.pmod("ts", F.lit(slide)) + slide
        self.last = self.first + size - slide

    def _after(self, time: F.Column) -> F.Column:
        """The first window end after a time."""
        return time - F.pmod(time, F.lit(self.slide)) + self.slide

    def is_open(self, now: int) -> F.Column:
        return self.last + self.lateness > now

    def late(self, fresh: DataFrame) -> DataFrame:
        missed = F.least(self.last, self._after(F.col("clock") - self.lateness) - self.slide)
        return fresh.where(missed >= self.first).withColumn("missed_until", F.timestamp_seconds(missed)) \
            .drop("clock", "fresh")

    def results(self, rows: DataFrame, before: int, now: int) -> DataFrame:
        # A request is on time for windows that end after `prompt`, and late for those from `late` up to there.
        prompt = F.greatest(self.first, self._after(F.col("clock") - self.wait))
        late = F.greatest(self.first, self._after(F.col("clock") - self.lateness))
        rows = rows.select("url", *self.order, "fresh", prompt.alias("prompt"), late.alias("late"), self.last.alias("last"))
        ends = F.sequence("late", F.least(F.col("prompt") - self.slide, "last"), F.lit(self.slide))
        events = rows.where((F.col("late") < F.col("prompt")) & (F.col("late") <= F.col("last"))) \
            .withColumn("end", F.explode(ends)).select("end", "url", *self.order, "fresh")
        due = (F.col("end") + self.wait > before) & (F.col("end") + self.wait <= now)
        revised = events.groupBy("end").agg(F.max("fresh").alias("revised"))
        # Requests that share their windows are counted before they are dealt to these.
        asked = events.select("url", F.col("end").alias("prompt"), F.col("end").alias("last")).distinct()
        spans = rows.where("prompt <= last").groupBy("url", "prompt", "last").agg(F.count("*").alias("hits")) \
            .withColumn("asked", F.lit(0)) \
            .unionByName(asked.withColumns({"hits": F.lit(0).cast("long"), "asked": F.lit(1)}))
        counts = self._counts(spans, self._dealt_by_time(rows)).withColumn("late_url", F.when(F.col("asked") > 0, F.col("url")))
        # A URL asked for late has a group of its own and always stays.
        listed = topk.top_n(counts, ["block", "end", "late_url"], [F.desc("hits"), F.col("url")], self.top) \
            .join(revised, "end", "left").where(due | F.col("revised"))
        # No other URL can enter a window's list: only those asked for late gain hits.
        story = listed.select("end", "url", "hits", due.alias("fresh")).unionByName(
            events.join(revised.where("revised"), "end", "left_semi"), allowMissingColumns=True)
        told = [F.col("end"), F.col("hits").isNull(), *map(F.col, self.order)]
        seconds = self.output.replace("window_end timestamp", "window_end long")
        return story.repartition("end").sortWithinPartitions(*told).mapInPandas(self._revisions(), seconds) \
            .withColumn("window_end", F.timestamp_seconds("window_end"))

    def _dealt_by_time(self, rows: DataFrame) -> bool:
        """Whether no stretch of time as long as a window has more than a partition's share of the requests."""
        parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        busiest, total = rows.groupBy(F.floor(F.col("last") / self.size)).count().agg(F.max("count"), F.sum("count")).first()
        return total is not None and busiest * parts <= total

    def _counts(self, spans: DataFrame, by_time: bool) -> DataFrame:
        """Hits of each URL in every window from ``prompt`` to ``last``, and whether it was asked for late.

        Window ends are cut into blocks as long as a window, so a request counts in two of them at most. If
        one task has all of a block, windows can be ranked there. Otherwise each URL is counted in one task.
        """
        parts = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        block = F.sequence(F.floor(F.col("prompt") / self.size), F.floor(F.col("last") / self.size))
        pieces = spans.withColumn("block", F.explode(block))
        dealt = pieces.repartitionByRange(parts, "block") if by_time else pieces.repartition(parts, "url")
        # Hits change only where a span starts or has ended; in between they are the same for all windows.
        start = F.greatest("prompt", F.col("block") * self.size)
        stop = F.least(F.col("last") + self.slide, (F.col("block") + 1) * self.size)
        changes = dealt.select("block", "url", F.explode(F.array(
            F.struct(start.alias("at"), F.col("hits"), F.col("asked")),
            F.struct(stop.alias("at"), (-F.col("hits")).alias("hits"), (-F.col("asked")).alias("asked")))).alias("c")) \
            .groupBy("block", "url", "c.at").agg(F.sum("c.hits").alias("more"), F.sum("c.asked").alias("more_asked"))
        in_time = Window.partitionBy("block", "url").orderBy("at")
        return changes.select("block", "url", "at", F.sum("more").over(in_time).alias("hits"),
                              F.sum("more_asked").over(in_time).alias("asked"), F.lead("at").over(in_time).alias("next")) \
            .where("hits > 0") \
            .withColumn("end", F.explode(F.sequence("at", F.col("next") - self.slide, F.lit(self.slide)))).drop("at", "next")

    def _revisions(self):
        """Tell each window's story: counted URLs first, then its late requests one by one."""
        top, names = self.top, [c.split()[0] for c in self.output.split(", ")]

        def told(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            window, hits, shown, revision, new = None, {}, [], -1, False

            def show() -> list[tuple]:
                return [(window, revision, i, url, hits[url]) for i, url in enumerate(shown, 1)]

            for batch in batches:
                found = []
                for end, url, count, fresh in zip(batch["end"].tolist(), batch["url"].tolist(), batch["hits"].tolist(),
                                                  batch["fresh"].tolist()):
                    if end != window:
                        if revision < 0 and new:
                            revision = 0
                            found += show()
                        window, hits, shown, revision, new = end, {}, [], -1, False
                    counted = not pd.isna(count)
                    if not counted and revision < 0 and hits:
                        revision = 0
                        found += show() if new else []
                    hits[url] = int(count) if counted else hits.get(url, 0) + 1
                    best = sorted({*shown, url}, key=lambda u: (-hits[u], u))[:top]
                    if counted:
                        shown, new = best, fresh
                    elif url in best:
                        shown, revision = best, revision + 1
                        found += show() if fresh else []
                yield pd.DataFrame(found, columns=names)
            if window is not None and revision < 0 and new:
                revision = 0
                yield pd.DataFrame(show(), columns=names)

        return told


def requests(feed: DataFrame, method: str = "GET") -> DataFrame:
    """Valid requests of a live access feed with their place of arrival."""
    good, _ = logs.parse_access(feed, "value", ["partition", "offset", "timestamp"])
    return good.where(F.col("method") == method).withColumn("ts", F.unix_seconds("event_time")) \
        .select("url", "ts", "partition", "offset", "timestamp")


def hot_urls_top5_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Every list of the five most requested URLs that each ten-minute window shows."""
    session.prepare(spark)
    stream = ClockedStream(spark, session.scratch_path(spark, "url-revisions"), TopUrls())
    stream.update(requests(replay.table_stream(spark, root, "access_feed")))
    return stream.finish()
