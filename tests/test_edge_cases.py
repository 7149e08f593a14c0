"""Hand-made rows with ties, repeats, quotes, odd numbers and deep trees."""

import os

import pytest
from pyspark.sql import functions as F

from eventweave import session
from eventweave.operators import windows
from eventweave.plans import clickstream, logs, payments, sensors
from eventweave.sources import files


def test_numbers_and_strings_of_digits_are_times(spark):
    session.prepare(spark)
    times = {"1795536000000000": "58868", "-1": "1970-01-01", "1.795536e12": "2026-11-25", '"x"': None, "1e30": None,
             '"1795536000000"': "2026-11-25", '"-5"': None, '"1e12"': None, '"5\\n"': None}
    df = spark.createDataFrame([(f'{{"ts":{t}}}',) for t in times], "line string")
    landed, rejected = logs.land_by_day(df)
    got = {r[0]: r[1] for r in landed.select("line", F.col("dt").cast("string")).collect()}
    for t, day in times.items():
        found = got.get(f'{{"ts":{t}}}')
        assert found is None if day is None else day in found
    assert rejected.count() == 5
    decoded = logs.decode_app_log(df.where(F.col("line").contains("1795536000000\"") | F.col("line").contains("-5")))
    assert sorted(str(r.event_time is None) for r in decoded.collect()) == ["False", "True"]


def test_deep_category_tree_resolves_and_cycles_raise(spark):
    session.prepare(spark)
    rows = [(i, f"c{i}", i, i - 1 if i > 1 else None) for i in range(1, 13)] + [(50, "lost", 3, 99)]
    tree = spark.createDataFrame(rows, "id long, name string, level int, parent_id long")
    got = {r["id"]: r["root_id"] for r in clickstream.category_roots(tree).collect()}
    assert got == {**dict.fromkeys(range(1, 13), 1), 50: None}
    ring = spark.createDataFrame([(1, "a", 2, 2), (2, "b", 3, 1)], "id long, name string, level int, parent_id long")
    with pytest.raises(ValueError, match="cycle"):
        clickstream.category_roots(ring)


def test_sessions_with_many_rows_per_second(spark):
    rows = [("a", t, v) for t in (10, 12, 30, 36, 41, 42) for v in range(40)]
    df = spark.createDataFrame(rows, "id string, ts long, vc int").repartition(7)
    got = windows.sessions(df, ["id"], "ts", 5, {"n": ("count", F.lit(1)), "s": ("sum", F.col("vc"))})
    found = got.select(F.unix_seconds("session_start"), F.unix_seconds("session_end"), "n", "s").collect()
    assert sorted(map(tuple, found)) == [(10, 17, 80, 1560), (30, 35, 40, 780), (36, 47, 120, 2340)]


def test_text_table_keeps_quotes(spark, scratch):
    lines = ['1\t"open\tx', '2\t\\N\ty"', "3\t\t\\z"]
    path = os.path.join(scratch, "table")
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)
    got = files.read_text_table(spark, path, "id int, a string, b string").orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, '"open', "x"), (2, None, 'y"'), (3, None, "\\z")]


def test_separator_is_plain_text(spark):
    df = spark.createDataFrame([("a|1",)], "line string")
    good, bad = files.parse_delimited(df, "line", [("id", "string", False), ("n", "int", True)], sep="|")
    assert [tuple(r) for r in good.collect()] == [("a", 1)] and bad.isEmpty()


def test_daily_visitors_do_not_depend_on_order(spark):
    views = spark.range(60_000).select(F.col("id").alias("user_id"), F.lit("pv").alias("behavior"),
                                       F.lit(1795536000).cast("long").alias("ts"))
    found = {clickstream.daily_unique_visitors_approx(views.repartition(n).sortWithinPartitions(F.rand(n))).first()[1]
             for n in (1, 3, 8)}
    assert len(found) == 1 and abs(found.pop() - 60_000) < 3_000


def test_each_repeated_payment_loses_its_padded_row(spark):
    pay = [(1, "pay", "t", 100)] * 2
    orders = spark.createDataFrame(pay, "order_id long, event_type string, tx_id string, ts long")
    receipts = spark.createDataFrame([("t", "card", 105), ("t", "card", 103)], "tx_id string, pay_channel string, ts long")
    log = payments.left_join_changelog(orders, receipts).where("receipt_ts IS NULL")
    assert sorted((r["op"], r["at"]) for r in log.collect()) == [("+", 100), ("+", 100), ("-", 103), ("-", 103)]


def test_window_fires_once_on_time_and_again_per_late_row(spark):
    # Window [0, 5) fires when time passes 7; the reading at 4 is then late, and the last one too late.
    rows = [(1, "a", 1, 10), (2, "a", 2, 20), (3, "b", 8, 1), (4, "a", 4, 5), (5, "b", 20, 1), (6, "a", 3, 7)]
    df = spark.createDataFrame(rows, "offset long, id string, ts long, vc int")
    got = sensors.late_window_updates(df).where("id = 'a'").select("offset", "class", "fired").collect()
    assert sorted(map(tuple, got)) == [(2, "on_time", 30), (4, "late_accepted", 35), (6, "too_late", None)]


def test_control_values_carry_over_hours(spark):
    data = spark.createDataFrame([(1, "a", 5, 1), (2, "a", 20_000, 1)], "offset long, id string, ts long, vc int")
    control = spark.createDataFrame([(3, 10, "2")], "offset long, ts long, switch string")
    got = sensors.apply_control(data, control).select("offset", "label").collect()
    assert sorted(map(tuple, got)) == [(1, "default"), (2, "case_2")]


def test_no_stray_folder_with_a_uri_as_checkpoint_folder(spark, scratch, monkeypatch):
    monkeypatch.chdir(scratch)
    session._SHIPPED.clear()
    session.ship_package(spark)
    assert os.listdir(scratch) == []
