"""Stream forms equal their batch forms; checkpointed queries resume without loss or repeats."""

import os

from pyspark.sql import functions as F

from eventweave.plans import clickstream, logs, sensors
from eventweave.streaming import jobs, replay


def _sorted(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _stage(df, folder, parts, order):
    df.repartitionByRange(parts, order).write.mode("overwrite").parquet(folder)
    return df.schema.simpleString()[len("struct<"):-1].replace(":", " ")


def test_hot_items_stream_equals_batch(spark, small, scratch):
    ub = spark.read.parquet(f"{small}/user_behavior.parquet")
    src = f"{scratch}/ub"
    schema = _stage(ub, f"{src}/data", 3, "ts")
    out = f"{scratch}/ranked"

    def run():
        stream = replay.parquet_stream(spark, src, schema).where(F.col("item_id").isNotNull())
        replay.run_available(jobs.hot_item_counts(stream, delay="2 days"), f"{scratch}/ckpt",
                             jobs.rank_closed_windows(out))

    spark.conf.set("spark.sql.files.ignoreMissingFiles", "false")
    run()
    # A far-future view, added after the data, moves the watermark past every window.
    flush = spark.createDataFrame([(0, -1, None, "pv", 4102444800)], ub.schema)
    flush.write.mode("overwrite").parquet(f"{src}/flush")
    run()
    got = spark.read.parquet(f"{out}/batch=*").where(F.col("item_id") != -1)
    want = clickstream.hot_items(ub)
    cols = ["window_end", "rank", "item_id", "views"]
    assert _sorted(got, *cols) == _sorted(want, *cols)


def test_url_counts_resume_after_stop(spark, small, scratch):
    lines = spark.read.parquet(f"{small}/access_log.parquet").withColumn("_n", F.monotonically_increasing_id())
    parts = lines.randomSplit([0.5, 0.5], seed=3)
    src, ckpt, out = f"{scratch}/lines", f"{scratch}/ckpt", f"{scratch}/counts"
    parts[0].select("line").write.mode("overwrite").text(f"{src}/a")
    stream = spark.readStream.format("text").option("recursiveFileLookup", "true").load(src) \
        .withColumnRenamed("value", "line")
    replay.run_available(jobs.url_counts(stream), ckpt, jobs.replace_table(out), mode="complete")
    parts[1].select("line").write.mode("overwrite").text(f"{src}/b")
    stream = spark.readStream.format("text").option("recursiveFileLookup", "true").load(src) \
        .withColumnRenamed("value", "line")
    replay.run_available(jobs.url_counts(stream), ckpt, jobs.replace_table(out), mode="complete")
    got = jobs.latest_version(spark, out)
    want = logs.resumable_url_counts(spark, small)
    assert _sorted(got, "url", "hits") == _sorted(want, "url", "hits")


def test_bounded_dedup_stream_equals_batch(spark, small, scratch):
    r = spark.read.parquet(f"{small}/sensor_readings.parquet")
    src = f"{scratch}/r"
    schema = _stage(r, src, 1, "offset")
    stream = replay.parquet_stream(spark, src, schema).withColumn("event_time", F.timestamp_seconds("ts"))
    deduped = jobs.dedup_within(stream, ["id"], "event_time", "1 day").drop("event_time")
    replay.run_available(deduped, f"{scratch}/ckpt", "memory", name="dedup_replay")
    cols = ["id", "ts", "vc", "offset"]
    assert _sorted(spark.table("dedup_replay"), *cols) == _sorted(sensors.dedup_key_time(r), *cols)


def test_changelog_stream_equals_batch(spark, small, scratch):
    r = spark.read.parquet(f"{small}/sensor_readings.parquet")
    src = f"{scratch}/r"
    schema = _stage(r, src, 1, "offset")
    stream = replay.parquet_stream(spark, src, schema)
    replay.run_available(jobs.sensor_changelog(stream), f"{scratch}/ckpt", "memory", name="changelog_replay")
    cols = ["offset", "op", "id", "cnt", "vc_sum"]
    assert _sorted(spark.table("changelog_replay"), *cols) == _sorted(sensors.changelog(r), *cols)


def test_keyed_processor_stream_equals_batch(spark, small, scratch):
    from eventweave.streaming import stateful

    r = spark.read.parquet(f"{small}/sensor_readings.parquet")
    src = f"{scratch}/r"
    schema = _stage(r, src, 1, "offset")
    stream = replay.parquet_stream(spark, src, schema)
    replay.run_available(stateful.keyed_levels(stream), f"{scratch}/ckpt", "memory", name="levels_replay")
    cols = ["offset", "id", "prev_vc", "level_seen"]
    got = spark.table("levels_replay")
    want = sensors.keyed_process(r, "id", ["ts", "offset"], sensors.LevelTracker())
    assert _sorted(got, *cols) == _sorted(want, *cols)
    assert _sorted(got.select("offset", F.col("recent").cast("string")), "offset", "recent") == \
        _sorted(want.select("offset", F.col("recent").cast("string")), "offset", "recent")


def test_app_log_landing_stream_writes_each_day(spark, small, scratch):
    from eventweave.plans import logs
    from eventweave.sinks.files import stream_text

    src = f"{scratch}/app"
    spark.read.parquet(f"{small}/app_log.parquet").write.mode("overwrite").text(src)
    lines = spark.readStream.format("text").load(src).withColumnRenamed("value", "line")
    landed, _ = logs.land_by_day(lines)
    q = stream_text(landed, f"{scratch}/landed", f"{scratch}/ckpt", "line", ["dt"], available_now=True)
    q.awaitTermination()
    got = spark.read.text(f"{scratch}/landed")
    want = logs.app_log_land_by_day(spark, small)
    assert _sorted(got.select(F.col("dt").cast("string"), "value"), "dt", "value") == \
        _sorted(want.select(F.col("dt").cast("string"), "line"), "dt", "line")
    assert any(p.endswith(".gz") for d, _, fs in os.walk(f"{scratch}/landed") for p in fs)


def test_reconcile_stream_equals_batch_after_flush(spark, scratch):
    from eventweave.plans import payments

    base = 1795478400
    orders_rows = [(1, "pay", "t1", base), (2, "pay", "t2", base + 100), (3, "pay", "t3", base + 200),
                   (4, "create", "", base + 250)]
    receipt_rows = [("t1", "card", base + 3), ("t2", "card", base + 111), ("t9", "card", base + 150)]
    flush_t = base + 86400 * 30  # made-up far-future events that move both watermarks past every bound
    o = spark.createDataFrame(orders_rows, "order_id long, event_type string, tx_id string, ts long")
    r = spark.createDataFrame(receipt_rows, "tx_id string, pay_channel string, ts long")
    o.write.mode("overwrite").parquet(f"{scratch}/o/a")
    r.write.mode("overwrite").parquet(f"{scratch}/r/a")
    out = f"{scratch}/out"

    def run():
        os_ = replay.parquet_stream(spark, f"{scratch}/o", o.schema.simpleString()[7:-1].replace(":", " "))
        rs_ = replay.parquet_stream(spark, f"{scratch}/r", r.schema.simpleString()[7:-1].replace(":", " "))
        replay.run_available(jobs.reconcile_streams(os_, rs_), f"{scratch}/ckpt",
                             lambda b, i: b.write.mode("overwrite").parquet(f"{out}/batch={i}"))

    run()
    spark.createDataFrame([(0, "pay", "flush", flush_t)], o.schema).write.parquet(f"{scratch}/o/b")
    spark.createDataFrame([("flush", "card", flush_t)], r.schema).write.parquet(f"{scratch}/r/b")
    run()
    spark.createDataFrame([(0, "pay", "flush2", flush_t + 3600)], o.schema).write.parquet(f"{scratch}/o/c")
    spark.createDataFrame([("flush2", "card", flush_t + 3600)], r.schema).write.parquet(f"{scratch}/r/c")
    run()
    got = spark.read.parquet(out).where(~F.col("tx_id").startswith("flush"))
    want = payments.reconcile(o, r)
    cols = ["tx_id", "status", "pay_ts", "receipt_ts"]
    assert _sorted(got, *cols) == _sorted(want, *cols)


def test_unique_visitor_streams_equal_batch(spark, small, scratch):
    ub = spark.read.parquet(f"{small}/user_behavior.parquet")
    src = f"{scratch}/ub"
    schema = _stage(ub, f"{src}/data", 2, "ts")
    stream = replay.parquet_stream(spark, src, schema)
    replay.run_available(jobs.unique_visitors_total(stream), f"{scratch}/ck1", "memory", mode="complete",
                         name="uv_total_replay")
    assert spark.table("uv_total_replay").collect()[0]["uv"] == \
        clickstream.unique_visitors_total(spark, small).collect()[0]["uv"]
    out = f"{scratch}/hourly"

    def run():
        s = replay.parquet_stream(spark, src, schema).where(F.col("item_id").isNotNull())
        replay.run_available(jobs.unique_visitors_hourly(s, delay="2 days"), f"{scratch}/ck2",
                             lambda b, i: b.write.mode("overwrite").parquet(f"{out}/batch={i}"))

    run()
    # A far-future view, added after the data, closes every hour.
    spark.createDataFrame([(-1, 0, None, "pv", 4102444800)], ub.schema).write.parquet(f"{src}/flush")
    run()
    got = spark.read.parquet(out).where(F.year("window_end") < 2100)
    assert _sorted(got, "window_end", "uv") == _sorted(clickstream.unique_visitors_hourly(spark, small),
                                                       "window_end", "uv")


def test_hot_url_revisions_converge_to_batch_ranking(spark, small, scratch):
    lines = spark.read.parquet(f"{small}/access_log.parquet")
    src = f"{scratch}/lines"
    lines.select("line").write.mode("overwrite").text(f"{src}/a")
    out = f"{scratch}/urls"

    def run():
        s = spark.readStream.format("text").option("recursiveFileLookup", "true").load(src) \
            .withColumnRenamed("value", "line")
        replay.run_available(jobs.url_window_counts(s, lateness="30 days"), f"{scratch}/ckpt",
                             jobs.rerank_windows(out), mode="update")

    run()
    # A made-up far-future request, added later, moves the watermark past every window.
    spark.createDataFrame([("10.0.0.1 - - 01/01/2100:00:00:00 +0000 GET /flush",)], "line string") \
        .write.mode("overwrite").text(f"{src}/b")
    run()
    got = jobs.current_rankings(spark, out).where(F.col("url") != "/flush")
    want = logs.hot_urls_top5(spark, small)
    cols = ["window_end", "rank", "url", "hits"]
    assert _sorted(got, *cols) == _sorted(want, *cols)


def test_time_bounded_left_stream_join_equals_batch(spark, scratch):
    base = 1795478400
    clicks = spark.createDataFrame([(1, base + 3600), (1, base + 7300), (2, base + 100), (3, base + 50)],
                                   "ad_id long, ts long").select("ad_id", F.timestamp_seconds("ts").alias("click_time"))
    imps = spark.createDataFrame([(1, base), (1, base + 3500), (1, base + 3601), (2, base + 200), (3, base + 50)],
                                 "ad_id long, ts long").select("ad_id", F.timestamp_seconds("ts").alias("impression_time"))
    clicks.write.parquet(f"{scratch}/c/a")
    imps.write.parquet(f"{scratch}/i/a")
    out = f"{scratch}/out"

    def run():
        c = replay.parquet_stream(spark, f"{scratch}/c", "ad_id long, click_time timestamp")
        i = replay.parquet_stream(spark, f"{scratch}/i", "ad_id long, impression_time timestamp")
        joined = jobs.join_within(c, i, "ad_id").select("c.ad_id", "click_time", "impression_time")
        replay.run_available(joined, f"{scratch}/ckpt",
                             lambda b, n: b.write.mode("overwrite").parquet(f"{out}/batch={n}"))

    run()
    # Made-up far-future click and impression that move both watermarks past every bound.
    far = spark.createDataFrame([(99, 4102444800)], "ad_id long, ts long")
    far.select("ad_id", F.timestamp_seconds("ts").alias("click_time")).write.parquet(f"{scratch}/c/b")
    far.select("ad_id", F.timestamp_seconds("ts").alias("impression_time")).write.parquet(f"{scratch}/i/b")
    run()
    got = spark.read.parquet(out).where(F.col("ad_id") != 99)
    cond = (clicks.ad_id == imps.ad_id) & imps.impression_time.between(
        clicks.click_time - F.expr("INTERVAL 1 HOUR"), clicks.click_time)
    want = clicks.join(imps, cond, "left").select(clicks.ad_id, "click_time", "impression_time")
    assert _sorted(got, "ad_id", "click_time", "impression_time") == \
        _sorted(want, "ad_id", "click_time", "impression_time")


def test_sorted_window_counts_stream(spark, scratch):
    base = 1795478400
    rows = spark.createDataFrame([("a", base + 10), ("a", base + 200), ("b", base + 400)], "k string, ts long") \
        .select("k", F.timestamp_seconds("ts").alias("t"))
    rows.write.parquet(f"{scratch}/w")
    s = replay.parquet_stream(spark, f"{scratch}/w", "k string, t timestamp")
    replay.run_available(jobs.window_counts_sorted(s, ["k"], "t"), f"{scratch}/ckpt", "memory", mode="complete",
                         name="sorted_windows_replay")
    got = [(r["window"]["start"], r["k"], r["count"]) for r in spark.table("sorted_windows_replay").collect()]
    assert got == sorted(got, key=lambda x: (x[0], x[1])) and sum(c for _, _, c in got) >= 3


def test_ordered_no_drop_stream_equals_batch(spark, small, scratch):
    from eventweave.streaming import ordered

    r = spark.read.parquet(f"{small}/sensor_readings.parquet")
    src = f"{scratch}/r"
    schema = _stage(r, f"{src}/a", 2, "offset")
    out = f"{scratch}/alerts"

    def run():
        s = replay.parquet_stream(spark, src, schema)
        replay.run_available(ordered.ordered_stream(s, ordered.NoDropRule(), delay="1 hour"), f"{scratch}/ckpt",
                             lambda b, i: b.write.mode("overwrite").parquet(f"{out}/batch={i}"))

    run()
    # A made-up far-future reading of another sensor moves the watermark past every pending timer.
    spark.createDataFrame([("flush", 4102444800, 1, -1)], r.schema).write.parquet(f"{src}/b")
    run()
    got = spark.read.parquet(out).where(F.col("id") != "flush")
    want = sensors.no_drop_alerts(r)
    assert _sorted(got, "id", "armed_ts", "fire_ts") == _sorted(want, "id", "armed_ts", "fire_ts")


def test_ordered_failure_bursts_stream_equals_batch(spark, small, scratch):
    from eventweave.plans import logins
    from eventweave.streaming import ordered

    logs_df = spark.read.parquet(f"{small}/login_log.parquet").select("user_id", "event_type", "ts", "offset")
    src = f"{scratch}/l"
    schema = _stage(logs_df, f"{src}/a", 2, "offset")
    out = f"{scratch}/bursts"
    row_schema = "user_id long, event_type string, ts long, offset long"

    def run():
        s = replay.parquet_stream(spark, src, schema)
        replay.run_available(ordered.ordered_stream(s, ordered.FailureBurstRule(), key="user_id", delay="1 hour",
                                                    row_schema=row_schema),
                             f"{scratch}/ckpt", lambda b, i: b.write.mode("overwrite").parquet(f"{out}/batch={i}"))

    run()
    # A made-up far-future login of another user moves the watermark past every open period.
    spark.createDataFrame([(-1, "success", 4102444800, -1)], logs_df.schema).write.parquet(f"{src}/b")
    run()
    got = spark.read.parquet(out)
    want = logins.fail_bursts(logs_df)
    cols = ["user_id", "first_ts", "last_ts", "fails"]
    assert _sorted(got, *cols) == _sorted(want, *cols)


def test_ordered_click_cap_stream_equals_batch(spark, small, scratch):
    from eventweave.plans import ads
    from eventweave.streaming import ordered

    clicks = spark.read.parquet(f"{small}/ad_click_log.parquet")
    src = f"{scratch}/c"
    schema = _stage(clicks, f"{src}/a", 2, "ts")
    out = f"{scratch}/alerts"
    row_schema = "user_id long, ad_id long, province string, city string, ts long"

    def run():
        s = replay.parquet_stream(spark, src, schema)
        rule = ordered.ClickCapRule()
        replay.run_available(ordered.ordered_stream(s, rule, key=["user_id", "ad_id"], delay="1 hour",
                                                    row_schema=row_schema, order=("ts", "province", "city")),
                             f"{scratch}/ckpt", lambda b, i: b.write.mode("overwrite").parquet(f"{out}/batch={i}"))

    run()
    # A made-up far-future click moves the watermark past every local day.
    spark.createDataFrame([(-1, -1, "x", "y", 4102444800)], clicks.schema).write.parquet(f"{src}/b")
    run()
    got = spark.read.parquet(out)
    want = ads.fraud_alerts(clicks).drop("before")
    cols = ["user_id", "ad_id", "day", "alert_ts", "clicks"]
    assert _sorted(got, *cols) == _sorted(want, *cols)


def test_ordered_jump_and_timer_streams_equal_batch(spark, small, scratch):
    from eventweave.streaming import ordered

    r = spark.read.parquet(f"{small}/sensor_readings.parquet")
    src = f"{scratch}/r"
    schema = _stage(r, f"{src}/a", 2, "offset")
    # A made-up far-future reading of another sensor, added later, releases every buffered row and timer.
    flush = spark.createDataFrame([("flush", 4102444800, 1, -1)], r.schema)
    for name, rule, want, cols in [
        ("jump", ordered.JumpRule(), sensors.jump_alerts(r), ["offset", "id", "ts", "vc", "prev_vc"]),
        ("timer", ordered.TimerRule(), sensors.timer_events(r), ["kind", "id", "ts", "vc", "offset"]),
    ]:
        out = f"{scratch}/{name}"

        def run():
            s = replay.parquet_stream(spark, src, schema)
            replay.run_available(ordered.ordered_stream(s, rule, delay="1 hour"), f"{scratch}/ckpt_{name}",
                                 lambda b, i: b.write.mode("overwrite").parquet(f"{out}/batch={i}"))

        run()
        flush.write.mode("overwrite").parquet(f"{src}/flush")
        run()
        got = spark.read.parquet(out).where(F.col("id") != "flush")
        assert _sorted(got, *cols) == _sorted(want, *cols)


def test_left_join_changelog_stream_equals_batch(spark, small, scratch):
    from eventweave.plans import payments
    from eventweave.streaming import ordered

    o = spark.read.parquet(f"{small}/order_log.parquet")
    r = spark.read.parquet(f"{small}/receipt_log.parquet")
    union = ordered.payment_receipt_union(o, r)
    src = f"{scratch}/u"
    schema = _stage(union, f"{src}/a", 2, "ts")
    row_schema = "tx_id string, kind string, order_id long, ts long, pay_channel string"
    out = f"{scratch}/log"

    def run():
        s = replay.parquet_stream(spark, src, schema)
        rule = ordered.LeftJoinChangelogRule(ttl=30 * 86400)
        replay.run_available(ordered.ordered_stream(s, rule, key="tx_id", delay="1 hour", row_schema=row_schema,
                                                    order=("ts", "kind")),
                             f"{scratch}/ckpt", lambda b, i: b.write.mode("overwrite").parquet(f"{out}/batch={i}"))

    run()
    # A made-up far-future receipt of another transaction releases every buffered event.
    spark.createDataFrame([("flush", "receipt", None, 4102444800, "card")], union.schema) \
        .write.parquet(f"{src}/b")
    run()
    got = spark.read.parquet(out).where(F.col("tx_id") != "flush")
    want = payments.left_join_changelog(o, r)
    cols = ["op", "at", "tx_id", "order_id", "pay_ts", "receipt_ts", "pay_channel"]
    assert _sorted(got, *cols) == _sorted(want, *cols)


def test_aggregate_jobs_run_unchanged_on_streams(spark, small, scratch):
    from eventweave.plans import ads

    cases = [
        ("marketing_log", ads.channel_counts, ["channel", "behavior", "events"]),
        ("sensor_readings", sensors.filtered_aggregate, ["id", "cnt", "vc_sum"]),
        ("user_behavior", clickstream.hourly_views, ["window_start", "window_end", "pv"]),
    ]
    for table, job, cols in cases:
        df = spark.read.parquet(f"{small}/{table}.parquet")
        src = f"{scratch}/{table}"
        schema = _stage(df, src, 2, df.columns[0])
        stream = replay.parquet_stream(spark, src, schema, max_files_per_trigger=1)
        replay.run_available(job(stream), f"{scratch}/ckpt_{table}", "memory", mode="complete",
                             name=f"{table}_agg_replay")
        assert _sorted(spark.table(f"{table}_agg_replay"), *cols) == _sorted(job(df), *cols)


def test_session_stream_equals_batch(spark, small, scratch):
    r = spark.read.parquet(f"{small}/sensor_readings.parquet")
    src = f"{scratch}/r"
    schema = _stage(r, f"{src}/a", 2, "offset")
    out = f"{scratch}/sessions"

    def run():
        s = replay.parquet_stream(spark, src, schema)
        replay.run_available(jobs.sensor_sessions(s, delay="1 hour"), f"{scratch}/ckpt",
                             lambda b, i: b.write.mode("overwrite").parquet(f"{out}/batch={i}"))

    run()
    # A made-up far-future reading of another sensor closes every session.
    spark.createDataFrame([("flush", 4102444800, 1, -1)], r.schema).write.parquet(f"{src}/b")
    run()
    got = spark.read.parquet(out).where(F.col("id") != "flush")
    cols = ["id", "session_start", "session_end", "readings", "vc_sum"]
    assert _sorted(got, *cols) == _sorted(sensors.session_sums(r), *cols)
