"""Streams over whole tables give the same result however their input is cut, also after a stop."""

import datetime as dt
import os

import pytest
from oracle import duckdb_rows
from pyspark import TaskContext
from pyspark.sql import functions as F
from replays import url_revisions, window_firings

from eventweave import session
from eventweave.operators import carried, topk
from eventweave.plans import episodes
from eventweave.sinks import archive
from eventweave.sinks.versioned import VersionedTable
from eventweave.streaming import click_guard, clocked, live_sensors, reconciling, replay, risk_alerts, switches, wide_orders


def rows(df):
    return sorted(map(repr, df.collect()))


def plain(value):
    """A value as Python's own types compare it."""
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
    return tuple(value) if isinstance(value, list) else value


def table(df):
    return sorted((tuple(map(plain, r)) for r in df.collect()), key=repr)


def by_sql(folder, sql):
    return sorted((tuple(map(plain, r)) for r in duckdb_rows(folder, sql)[1]), key=repr)


class Feed:
    """A table dealt into files that a stream finds one after the other.

    Rows are dealt at random, or in order of arrival if ``cuts`` are given.
    """

    def __init__(self, table, folder, seed=0, parts=4, cuts=(), by="timestamp"):
        self.folder, self.schema = folder, table.schema
        if cuts:
            places = [r[0] for r in table.select(by).orderBy(by).collect()]
            edges = [places[int(len(places) * c)] for c in cuts]
            self.parts = [table.where((F.col(by) >= a if a else F.lit(True)) & (F.col(by) < b if b else F.lit(True)))
                          for a, b in zip([None, *edges], [*edges, None])]
        else:
            self.parts = table.randomSplit([1.0] * parts, seed=seed)

    def arrive(self, some):
        for part in self.parts[some]:
            part.coalesce(1).write.mode("append").parquet(self.folder)

    def stream(self, spark, per_batch=1):
        return replay.parquet_stream(spark, self.folder, self.schema, per_batch)


def test_no_message_gives_an_empty_table(spark, small, scratch):
    feed = Feed(spark.read.parquet(f"{small}/order_feed.parquet").limit(0), f"{scratch}/feed", 1, parts=1)
    feed.arrive(slice(0, 1))
    assert wide_orders.update(feed.stream(spark), f"{scratch}/out").count() == 0


def test_versioned_table_keeps_the_latest_rows_of_each_key(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", {"k": "long"}, "v string")
    assert table.read().columns == ["k", "v"] and table.read().count() == 0
    for batch in range(17):
        # Key 0 is written once, key 1 every time; a batch may bring several rows for a key.
        new = [(1, f"{batch}a"), (1, f"{batch}b"), *([(0, "first")] if not batch else [])]
        table.put(spark.createDataFrame(new, "k long, v string"), batch)
        table.put(spark.createDataFrame(new, "k long, v string"), batch)
    assert sorted(map(tuple, table.read().collect())) == [(0, "first"), (1, "16a"), (1, "16b")]
    assert table.read().select(F.input_file_name().alias("f")).distinct().count() <= 4


def test_versioned_table_with_folders_does_not_depend_on_the_overwrite_mode(spark, scratch):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table = VersionedTable(spark, f"{scratch}/t", {"k": "long", "day": "long"}, "v string", "day")
    for batch, new in enumerate([[(1, 1, "a"), (2, 2, "b"), (None, 1, None)], [(1, 1, "c")]]):
        table.put(spark.createDataFrame(new, "k long, day long, v string"), batch)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert rows(table.read().select("k", "day", "v")) == rows(
        spark.createDataFrame([(1, 1, "c"), (2, 2, "b"), (None, 1, None)], "k long, day long, v string"))


def test_joins_with_a_versioned_table_before_its_first_batch_cost_nothing(spark, scratch):
    known = VersionedTable(spark, f"{scratch}/t", {"k": "long"}, "v string").read()
    new = spark.range(10).select(F.col("id").alias("k"), F.lit("a").alias("v"))
    both = known.join(new.select("k").distinct(), "k", "left_semi").unionByName(new)
    plan = both._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan
    assert both.count() == 10


# ------------------------------------------------------------ streams in order of arrival

@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


@pytest.mark.parametrize("cuts", [(0.5,), (0.1, 0.11, 0.9)])
def test_live_metrics_go_on_after_a_stop(spark, odd, scratch, cuts):
    feed = Feed(spark.read.parquet(f"{odd}/sensor_feed.parquet"), f"{scratch}/feed", cuts=cuts)
    feed.arrive(slice(0, 1))
    live_sensors.live_metrics(spark, f"{scratch}/out").update(feed.stream(spark))
    feed.arrive(slice(1, None))
    got = live_sensors.live_metrics(spark, f"{scratch}/out").update(feed.stream(spark))
    assert table(got) == by_sql(odd, live_sensors.SENSOR_LIVE_METRICS_SQL)


@pytest.mark.parametrize("cuts", [(0.5,), (0.3, 0.301, 0.7)])
def test_window_firings_do_not_depend_on_batches(spark, odd, scratch, cuts):
    readings = spark.read.parquet(f"{odd}/sensor_feed.parquet")
    feed = Feed(readings, f"{scratch}/feed", cuts=cuts)
    feed.arrive(slice(None))
    stream = clocked.ClockedStream(spark, f"{scratch}/out", clocked.SensorWindows())
    stream.update(feed.stream(spark))
    arrived = readings.orderBy("timestamp", "offset").collect()
    want = sorted((tuple(map(plain, r)) for r in window_firings(arrived)), key=repr)
    assert table(stream.finish()) == want
    newest, late = None, set()
    for r in arrived:
        if newest is not None and newest >= r.ts - r.ts % 5 + 10:
            late.add(r.offset)
        newest = r.ts if newest is None else max(newest, r.ts)
    assert {r.offset for r in stream.too_late().collect()} == late


@pytest.mark.parametrize("cuts", [(0.5,), (0.2, 0.201, 0.6)])
def test_url_revisions_do_not_depend_on_batches(spark, small, scratch, cuts):
    lines = spark.read.parquet(f"{small}/access_feed.parquet")
    feed = Feed(lines, f"{scratch}/feed", cuts=cuts)
    feed.arrive(slice(None))
    stream = clocked.ClockedStream(spark, f"{scratch}/out", clocked.TopUrls())
    stream.update(clocked.requests(feed.stream(spark)))
    arrived = clocked.requests(lines).orderBy("timestamp", "partition", "offset").collect()
    assert table(stream.finish()) == sorted((tuple(map(plain, r)) for r in url_revisions([(r.url, r.ts) for r in arrived])),
                                            key=repr)


def test_only_urls_that_can_be_shown_are_sent_to_their_windows(spark):
    """Tasks rank the URLs they count; before, all URLs of a window were ranked in one place."""
    requests = spark.range(100).selectExpr(
        "concat('/', id % 20) AS url", "id AS ts", "0 AS partition", "id AS offset", "timestamp_seconds(id) AS timestamp",
        "id - 1 AS clock", "true AS fresh")
    plan = clocked.TopUrls().results(requests, clocked.START, clocked.END)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


# ------------------------------------------------------------ streams read in any order

@pytest.mark.parametrize("first", ["readings", "switches", "mixed"])
def test_labels_do_not_depend_on_which_stream_is_read_first(spark, odd, scratch, first):
    readings = Feed(spark.read.parquet(f"{odd}/sensor_feed.parquet"), f"{scratch}/r", seed=3, parts=2)
    changes = Feed(spark.read.parquet(f"{odd}/control_log.parquet"), f"{scratch}/c", seed=4, parts=2)
    os.makedirs(readings.folder), os.makedirs(changes.folder)
    now = {"readings": (slice(None), slice(0)), "switches": (slice(0), slice(None)), "mixed": (slice(1), slice(1))}[first]
    later = {"readings": (slice(0), slice(None)), "switches": (slice(None), slice(0)), "mixed": (slice(1, 2), slice(1, 2))}[first]
    for some, others in (now, later):
        readings.arrive(some)
        changes.arrive(others)
        got = switches.SwitchLabels(spark, f"{scratch}/out").update(readings.stream(spark), changes.stream(spark))
    assert table(got) == by_sql(odd, switches.SENSOR_CONTROL_LABELS_STREAM_SQL)


def test_reconciliation_counts_late_rows_and_holds_open_ones(spark, odd, scratch):
    pays = Feed(spark.read.parquet(f"{odd}/order_log.parquet"), f"{scratch}/p", seed=5, parts=2)
    notes = Feed(spark.read.parquet(f"{odd}/receipt_log.parquet"), f"{scratch}/r", seed=6, parts=2)
    for part in (slice(0, 1), slice(1, 2)):
        pays.arrive(part)
        notes.arrive(part)
        books = reconciling.Reconciliation(spark, f"{scratch}/out")
        books.update(pays.stream(spark), notes.stream(spark))
    want = by_sql(odd, reconciling.PAYMENTS_RECONCILE_STREAM_SQL)
    assert table(books.read()) == want
    assert {r[1] for r in table(books.read(0))} == {"matched"}
    assert [df.count() for df in books.side_outputs()] == [
        sum(r[1] == kind for r in want) for kind in ("pay_without_receipt", "receipt_without_pay")]


def test_guard_ranks_clicks_that_arrive_late(spark, odd, scratch):
    feed = Feed(spark.read.parquet(f"{odd}/ad_click_log.parquet"), f"{scratch}/feed", seed=7)
    for part in (slice(0, 2), slice(2, 4)):
        feed.arrive(part)
        got = click_guard.ClickGuard(spark, f"{scratch}/out").update(feed.stream(spark))
    assert {r.kind for r in got.select("kind").distinct().collect()} == {"pass", "alert"}
    assert table(got.withColumn("day", F.col("day").cast("string"))) == sorted(
        ((*r[:6], str(r[6])) for r in by_sql(odd, click_guard.AD_CLICK_GUARD_STREAM_SQL)), key=repr)


def test_guard_ranks_clicks_without_a_user_or_place_and_repeated_ones(spark, scratch):
    clicks = spark.createDataFrame([(None, 1, None, None, 5), (None, 1, None, "b", 5), (7, 1, "a", "b", 9), (7, 1, "a", "b", 9),
                                    (7, None, "a", None, 1), (7, 1, "a", "b", 90000)],
                                   "user_id long, ad_id long, province string, city string, ts long")
    clicks.write.parquet(f"{scratch}/feed")
    got = click_guard.ClickGuard(spark, f"{scratch}/out", cap=2).update(
        replay.parquet_stream(spark, f"{scratch}/feed", clicks.schema))
    assert table(got.select("kind", "user_id", "ad_id", "province", "city", "ts")) == sorted([
        ("pass", None, 1, None, None, 5), ("alert", None, 1, None, "b", 5), ("pass", 7, 1, "a", "b", 9),
        ("alert", 7, 1, "a", "b", 9), ("pass", 7, None, "a", None, 1), ("pass", 7, 1, "a", "b", 90000)], key=repr)


def test_risk_desk_keeps_every_alert_after_a_stop(spark, odd, scratch):
    clicks, events = (Feed(spark.read.parquet(f"{odd}/{name}.parquet"), f"{scratch}/{name}", seed=9, parts=2)
                      for name in ("ad_click_log", "order_log"))
    attempts = Feed(spark.read.parquet(f"{odd}/login_log.parquet"), f"{scratch}/login_log", cuts=(0.6,), by="offset")
    for part in (slice(0, 1), slice(1, 2)):
        for feed in (clicks, attempts, events):
            feed.arrive(part)
        desk = risk_alerts.RiskDesk(spark, f"{scratch}/out")
        got = desk.update(*(feed.stream(spark) for feed in (clicks, attempts, events)))
    assert table(got) == by_sql(odd, risk_alerts.RISK_ALERTS_STREAM_SQL)
    assert desk.unpaid.read(0).count() == 0


@pytest.mark.parametrize("by_time", [True, False])
def test_windows_count_every_url_however_requests_are_dealt(spark, by_time):
    spans = [("/a", 5, 20, 3, 0), ("/a", 10, 20, 1, 0), ("/a", 10, 20, 1, 0), ("/a", 15, 30, 2, 0), ("/a", 20, 20, 0, 1),
             ("/b", 20, 35, 1, 0), ("/b", 40, 40, 0, 1), (None, 40, 55, 4, 0), ("/c", 40, 40, 0, 1), ("/c", 60, 60, 2, 0)]
    want = {}
    for url, prompt, last, hits, asked in spans:
        for end in range(prompt, last + 1, 5):
            so_far = want.get((end, url), (0, 0))
            want[end, url] = so_far[0] + hits, so_far[1] + asked
    counts = clocked.TopUrls(size=20, top=1)._counts(
        spark.createDataFrame(spans, "url string, prompt long, last long, hits long, asked int"), by_time)
    assert table(counts.select("end", "url", "hits", "asked")) == sorted(
        [(*key, *value) for key, value in want.items() if value[0]], key=repr)
    if by_time:
        ranked = topk.top_n(counts, ["block", "end"], [F.desc("hits"), F.col("url")], 1)
        plan = ranked._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 1 and "rangepartitioning(block" in plan


# ------------------------------------------------------------ rules with mergeable states

def test_a_hot_key_spreads_over_many_tasks(spark, odd):
    session.prepare(spark)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    class Where(episodes.HighWater):
        """Tells which task has seen a sensor's rows."""

        output = "id string, task int"

        def step(self, key, state, rows):
            super().step(key, state, rows)
            return [(key, TaskContext.get().partitionId())]

        def finish(self, key, state):
            return []

    readings = spark.read.parquet(f"{odd}/sensor_readings.parquet").where("vc IS NOT NULL").withColumn("id", F.lit("hot"))
    tasks = carried.apply(readings, "id", ["ts", "offset"], Where()).where("task IS NOT NULL")
    assert tasks.select("task").distinct().count() == 8
    got = episodes.high_water_episodes(readings)
    want = by_sql(odd, episodes.SENSOR_HIGH_WATER_EPISODES_SQL.replace("SELECT *, lead", "SELECT * REPLACE ('hot' AS id), lead")
                  .replace("PARTITION BY id", "PARTITION BY 1"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert table(got) == want


def test_episodes_equal_their_sql(spark, odd):
    assert table(episodes.sensor_high_water_episodes(spark, odd)) == by_sql(odd, episodes.SENSOR_HIGH_WATER_EPISODES_SQL)


# ------------------------------------------------------------ archives

def test_archives_give_back_every_text_after_a_stop(spark, scratch):
    # Made-up texts that are hard to keep in files.
    texts = [None, "", " ", " a\t", '"', '""', "a,b", "\\", "\\N", "\\n", "\\\n", "\n\\", "\r\n", "\\\\n", "'", " é😀", "a\\",
             "\x00", "#x", "null", '\\"', "﻿", "\x0b\x85", '",\n"']
    table = spark.createDataFrame([(i, a, b) for i, a in enumerate(texts) for b in texts] * 2, "n long, a string, b string")
    feed = Feed(table, f"{scratch}/feed", seed=8, parts=2)
    for part in (slice(0, 1), slice(1, 2)):
        feed.arrive(part)
        got = archive.archive(feed.stream(spark), f"{scratch}/out")
    for fmt in ("json", "csv"):
        assert rows(got.where(F.col("format") == fmt).drop("format")) == rows(table)
