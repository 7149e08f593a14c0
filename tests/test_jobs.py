"""Jobs on hand-built boundary rows, and laws for jobs whose result SQL cannot state."""

import json

import duckdb
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from eventweave.plans import ads, clickstream, ingestion, logins, payments, sensors
from eventweave.sources import custom

CLICK = "user_id long, ad_id long, province string, city string, ts long"


def _sorted(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_fraud_filter_at_99_100_and_101_clicks(spark):
    base = 1795478400  # 08:00 local time on 2026-11-24
    rows = [(1, 7, "p", "c", base + i) for i in range(99)]
    rows += [(2, 7, "p", "c", base + i) for i in range(100)]
    rows += [(3, 7, "p", None, base) for _ in range(101)]  # all in one second: order by province, city
    df = spark.createDataFrame(rows, CLICK)
    alerts = _sorted(ads.fraud_alerts(df).drop("day", "before"), "user_id", "alert_ts", "clicks")
    assert alerts == [(2, base + 99, 100), (3, base, 101)]
    passing = ads.passing_clicks(df).groupBy("user_id").count()
    assert _sorted(passing, "user_id", "count") == [(1, 99), (2, 99), (3, 99)]


def test_fraud_counter_resets_at_local_midnight(spark):
    midnight = 1795536000  # 2026-11-25 00:00 at +08:00
    rows = [(1, 7, "p", "c", midnight - 1 - i) for i in range(60)] + [(1, 7, "p", "c", midnight + i) for i in range(60)]
    df = spark.createDataFrame(rows, CLICK)
    assert ads.fraud_alerts(df).count() == 0
    assert ads.passing_clicks(df).count() == 120


def test_login_bursts_boundaries(spark):
    schema = "user_id long, ip string, event_type string, ts long, offset long"
    rows = [
        (1, None, "fail", 100, 0), (1, None, "success", 101, 1), (1, None, "fail", 102, 2),  # fail-success-fail
        (2, None, "fail", 200, 3), (2, None, "FAIL ", 202, 4),  # exactly 2 s apart: one period of two
        (3, None, "fail", 300, 5), (3, None, "fail", 303, 6), (3, None, "fail", 304, 7),  # 3 s gap splits
        (4, None, None, 400, 8), (4, None, "fail", 401, 9),
    ]
    df = spark.createDataFrame(rows, schema)
    assert _sorted(logins.fail_bursts(df), "user_id", "first_ts", "last_ts", "fails") == [
        (2, 200, 202, 2), (3, 303, 304, 2)]
    assert _sorted(logins.fail_pairs(df), "offset") == [(4,), (7,)]
    assert _sorted(logins.consecutive_fails(df), "first_offset", "second_offset") == [(3, 4), (5, 6), (6, 7)]


def test_payment_bounds(spark):
    orders_schema = "order_id long, event_type string, tx_id string, ts long"
    o = spark.createDataFrame([
        (1, "create", "", 1000), (1, "pay", "t1", 1900),  # paid at exactly 15 minutes
        (2, "create", "", 1000), (2, "pay", "t2", 1901),  # one second late
        (3, "pay", "t3", 500),  # never created
    ], orders_schema)
    r = spark.createDataFrame([("t1", "card", 1895), ("t2", "card", 1911), ("t9", "card", 1)],
                              "tx_id string, pay_channel string, ts long")
    assert _sorted(payments.payment_outcomes(o), "order_id", "status") == [
        (1, "paid"), (2, "pay_unmatched"), (2, "timeout"), (3, "pay_unmatched")]
    followed = _sorted(payments.pay_followed_by(o), "order_id", "status", "timeout_ts")
    assert followed == [(1, "timeout", 1900), (2, "timeout", 1900)]
    within = _sorted(payments.receipt_pairs(o, r, -5, 10), "tx_id", "receipt_ts")
    assert within == [("t1", 1895), ("t2", 1911)]
    rec = _sorted(payments.reconcile(o, r), "tx_id", "status")
    assert rec == [("t1", "matched"), ("t2", "matched"), ("t3", "pay_without_receipt"), ("t9", "receipt_without_pay")]


def test_left_join_changelog_nets_to_final_join(spark, small):
    o = spark.read.parquet(f"{small}/order_log.parquet")
    r = spark.read.parquet(f"{small}/receipt_log.parquet")
    log = payments.left_join_changelog(o, r)
    sign = F.when(F.col("op") == "+", 1).otherwise(-1)
    net = log.groupBy("tx_id", "order_id", "pay_ts", "receipt_ts", "pay_channel").agg(F.sum(sign).alias("n"))
    assert net.where("n < 0").count() == 0
    expanded = net.where("n > 0").select("*", F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))))
    cols = ["tx_id", "order_id", "pay_ts", "receipt_ts", "pay_channel"]
    assert _sorted(expanded, *cols) == _sorted(payments.receipt_pairs(o, r, how="left"), *cols)


def test_sensor_alert_thresholds(spark):
    schema = "id string, ts long, vc int, offset long"
    df = spark.createDataFrame([
        ("s", 0, 10, 0), ("s", 1, 20, 1), ("s", 2, 31, 2), ("s", 3, None, 3), ("s", 4, 30, 4),  # +10 no, +11 yes
        ("t", 0, 5, 5), ("t", 10, 5, 6), ("t", 12, 4, 7), ("t", 13, 6, 8),
    ], schema)
    assert _sorted(sensors.jump_alerts(df), "offset") == [(2,)]
    # t: armed at 0 fires at 10 (due at the reading at 10), re-armed at 10, cancelled by the drop at 12,
    # re-armed at 13 and fired at the end. s: armed at 0, cancelled by the drop to 30 at ts 4.
    assert _sorted(sensors.no_drop_alerts(df), "id", "armed_ts", "fire_ts") == [("t", 0, 10), ("t", 13, 23)]


def test_count_windows_drop_incomplete_tail(spark):
    df = spark.createDataFrame([("s", t, t, t) for t in range(7)], "id string, ts long, vc int, offset long")
    assert _sorted(sensors.count_tumbling(df), "group_no", "first_offset", "last_offset", "vc_sum") == [(0, 0, 4, 10)]
    assert _sorted(sensors.count_sliding(df), "row_no", "readings", "vc_sum") == [(2, 2, 1), (4, 4, 6), (6, 5, 15)]


def test_top2_one_row_group_and_duplicates(spark):
    df = spark.createDataFrame([("a", 1, 50, 0), ("a", 2, 50, 1), ("a", 3, 7, 2), ("b", 1, 9, 3), ("c", 1, None, 4)],
                               "id string, ts long, vc int, offset long")
    assert _sorted(sensors.top2(df), "id", "label", "vc") == [("a", "Top1", 50), ("a", "Top2", 50), ("b", "Top1", 9)]


def test_late_rows_give_all_three_classes(spark, small):
    df = spark.read.parquet(f"{small}/sensor_readings.parquet")
    made_late = df.withColumn("ts", F.when(F.col("offset") % 50 == 7, F.col("ts") - 3).otherwise(F.col("ts")))
    classes = {r[0] for r in sensors.late_row_classes(made_late).select("class").distinct().collect()}
    assert classes >= {"on_time", "too_late"}
    # After ts 102 the watermark is 100: window [95, 100) is late but within the 3 s lateness,
    # window [90, 95) is too late, window [100, 105) is still open.
    edge = spark.createDataFrame([("s", 102, 1, 0), ("s", 96, 1, 1), ("s", 93, 1, 2), ("s", 101, 1, 3)],
                                 "id string, ts long, vc int, offset long")
    assert _sorted(sensors.late_row_classes(edge), "offset", "class") == [
        (0, "on_time"), (1, "late_accepted"), (2, "too_late"), (3, "on_time")]


def test_salted_counts_equal_plain_counts(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/odd/user_behavior.parquet")
    cols = ["window_start", "pv"]
    assert _sorted(clickstream.salted_hourly_views(df, salts=3), *cols) == _sorted(clickstream.hourly_views(df), *cols)


def test_approximate_unique_visitors_stay_in_bounds(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.01/user_behavior.parquet")
    exact = dict(_sorted(clickstream.hourly_unique_visitors(df), "window_end", "uv"))
    bitmap = dict(_sorted(clickstream.bitmap_unique_visitors(df), "window_end", "uv_approx"))
    assert exact.keys() == bitmap.keys()
    assert all(exact[k] * 0.999 <= bitmap[k] <= exact[k] for k in exact)
    daily = _sorted(clickstream.daily_unique_visitors_approx(df), "day", "uv_approx")
    exact_daily = dict(_sorted(clickstream.views(df).groupBy(F.to_date(F.timestamp_seconds("ts")).alias("d"))
                               .agg(F.count_distinct("user_id")), "d", "count(DISTINCT user_id)"))
    assert all(abs(v - exact_daily[d]) <= 0.05 * exact_daily[d] for d, v in daily)


def test_snapshot_rerun_replaces_only_its_day(spark, small, scratch):
    import datetime as dt

    tables = {"province": spark.read.parquet(f"{small}/province.parquet")}
    for day in [dt.date(2026, 12, 1), dt.date(2026, 12, 2), dt.date(2026, 12, 1)]:
        ingestion.write_snapshot(ingestion.snapshot_lines(tables, day), scratch, ["province"])
    back = spark.read.text(f"{scratch}/province")
    counts = dict(_sorted(back.groupBy("dt").count(), "dt", "count"))
    assert {str(k): v for k, v in counts.items()} == {"2026-12-01": 34, "2026-12-02": 34}
    typed = ingestion.read_snapshot(spark, f"{scratch}/province/dt=2026-12-01")
    assert typed.count() == 34 and typed.where("id IS NULL").count() == 0


def test_user_functions_agree_with_builtins(spark, small):
    df = spark.read.parquet(f"{small}/sensor_readings.parquet")
    lengths = sensors.id_length_via_sql(spark, df)
    assert lengths.where(F.col("id_length") != F.length("id")).count() == 0
    parts = sensors.id_parts_via_sql(spark, df)
    ref = df.select("offset", "id", F.posexplode(F.split("id", "_")).alias("pos", "part"))
    assert _sorted(parts, "offset", "pos", "part") == _sorted(ref, "offset", "pos", "part")
    means = dict(_sorted(sensors.mean_via_accumulator(df), "id", "vc_avg"))
    builtin = dict(_sorted(df.groupBy("id").agg(F.avg("vc")), "id", "avg(vc)"))
    assert means.keys() == builtin.keys()
    assert all(abs(means[k] - builtin[k]) < 1e-9 for k in means)


def test_running_top3_and_no_drop_match_replay(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = duckdb.sql(f"select id, ts, vc, \"offset\" from '{root}/sensor_readings.parquet' "
                      "order by id, ts, \"offset\"").fetchall()
    expected_top, tops, cur = [], [], None
    for sid, ts, vc, off in rows:
        if sid != cur:
            cur, tops = sid, []
        if vc is not None:
            tops = sorted(tops + [vc], reverse=True)[:3]
        expected_top.append((off, sid, tuple(tops)))
    df = spark.read.parquet(f"{root}/sensor_readings.parquet")
    got = sorted((r[0], r[1], tuple(r[2])) for r in sensors.running_top_k(df).collect())
    assert got == sorted(expected_top)

    expected_alerts, cur, armed, prev = [], None, None, None
    for sid, ts, vc, _ in rows:
        if vc is None:
            continue
        if sid != cur:
            if armed is not None:
                expected_alerts.append((cur, armed, armed + 10))
            cur, armed, prev = sid, None, None
        if armed is not None and armed + 10 <= ts:
            expected_alerts.append((cur, armed, armed + 10))
            armed = None
        if prev is not None and vc < prev:
            armed = None
        elif armed is None:
            armed = ts
        prev = vc
    if armed is not None:
        expected_alerts.append((cur, armed, armed + 10))
    alerts = sorted(tuple(r) for r in sensors.no_drop_alerts(df).collect())
    assert alerts == sorted(expected_alerts)


def test_sensor_readings_from_a_path_with_a_scheme(spark, small, scratch):
    want = spark.read.parquet(f"{small}/sensor_readings.parquet").count()
    assert sensors.custom_partitioned_source(spark, f"file://{small}").count() == want > 0
    with pytest.raises(AnalysisException):
        sensors.custom_partitioned_source(spark, f"{scratch}/missing")


def test_custom_source_stream_equals_batch(spark, small, scratch):
    custom.register(spark)
    batch = sensors.custom_partitioned_source(spark, small)
    stream = (spark.readStream.format("rowgroups").schema(sensors.SENSOR_SCHEMA)
              .option("path", f"{small}/sensor_readings.parquet").option("rowsPerSplit", 500).load())
    q = (stream.writeStream.format("memory").queryName("rowgroup_replay").trigger(availableNow=True)
         .option("checkpointLocation", f"{scratch}/ckpt").start())
    q.awaitTermination()
    replay = spark.table("rowgroup_replay")
    assert _sorted(replay, "offset", "id", "ts", "vc") == _sorted(batch, "offset", "id", "ts", "vc")


def test_landed_text_table_as_sql_view(spark, small, scratch):
    from eventweave.sources.files import register_text_table

    tables = {"province": spark.read.parquet(f"{small}/province.parquet")}
    ingestion.write_snapshot(ingestion.snapshot_lines(tables, ingestion.SNAPSHOT_DAY), scratch, ["province"])
    view = register_text_table(spark, "province_landed", f"{scratch}/province", ingestion.PROVINCE_SCHEMA)
    assert spark.sql("SELECT count(*) FROM province_landed").collect()[0][0] == 34
    assert view.where("id IS NULL").count() == 0


def test_record_counter_survives_restart(spark, small, scratch):
    from eventweave.streaming import jobs, replay

    r = spark.read.parquet(f"{small}/sensor_readings.parquet")
    a, b = r.randomSplit([0.5, 0.5], seed=1)
    a.write.parquet(f"{scratch}/r/a")
    schema = "id string, ts long, vc int, offset long"
    out = f"{scratch}/n"
    for extra in [None, b]:
        if extra is not None:
            extra.write.parquet(f"{scratch}/r/b")
        s = replay.parquet_stream(spark, f"{scratch}/r", schema)
        replay.run_available(jobs.record_counter(s), f"{scratch}/ckpt",
                             lambda df, i: df.write.mode("overwrite").parquet(f"{out}/batch={i}"), mode="complete")
    latest = spark.read.parquet(out).orderBy(F.col("batch").desc()).first()
    assert latest["n"] == r.count()


def test_keyed_processor_chunked_scan_equals_whole_key_replay(spark):
    import random

    rnd = random.Random(4)
    rows = [("hot" if rnd.random() < 0.7 else "cold", rnd.randint(0, 5000), None if rnd.random() < 0.1 else
             rnd.randint(0, 6), i) for i in range(800)]
    df = spark.createDataFrame(rows, "id string, ts long, vc int, offset long")

    class WholeKey:
        """The same processor without ``merge``: replayed key by key in order."""

        schema = sensors.LevelTracker.schema

        def __init__(self):
            self.inner = sensors.LevelTracker()

        def initial(self):
            return self.inner.initial()

        def process(self, key, row, state):
            return self.inner.process(key, row, state)

    whole = WholeKey()
    assert not hasattr(whole, "merge")
    chunked = sensors.keyed_process(df, "id", ["ts", "offset"], sensors.LevelTracker(), chunk_seconds=97)
    replayed = sensors.keyed_process(df, "id", ["ts", "offset"], whole)
    cols = ["offset", "id", "prev_vc", "level_seen"]
    assert _sorted(chunked, *cols) == _sorted(replayed, *cols)
    as_text = [F.col("offset"), F.col("recent").cast("string")]
    assert _sorted(chunked.select(*as_text), "offset", "recent") == _sorted(replayed.select(*as_text), "offset", "recent")


def test_sequential_runners_carry_state_across_small_batches(spark, data_dir):
    from eventweave.plans import logins

    root = f"{data_dir}/odd"
    readings = spark.read.parquet(f"{root}/sensor_readings.parquet")
    attempts = spark.read.parquet(f"{root}/login_log.parquet")
    jobs = [
        (lambda: sensors.no_drop_alerts(readings), ["id", "armed_ts", "fire_ts"]),
        (lambda: sensors.running_top_k(readings).select("offset", F.col("top3").cast("string")), ["offset", "top3"]),
        (lambda: logins.fail_bursts(attempts), ["user_id", "first_ts", "last_ts", "fails"]),
        (lambda: sensors.keyed_process(readings, "id", ["ts", "offset"], sensors.LevelTracker())
         .select("offset", "prev_vc", "level_seen"), ["offset", "prev_vc", "level_seen"]),
    ]
    baseline = [_sorted(job(), *cols) for job, cols in jobs]
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    try:
        small_batches = [_sorted(job(), *cols) for job, cols in jobs]
    finally:
        spark.conf.set(key, before)
    assert small_batches == baseline
