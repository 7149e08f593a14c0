"""Column functions on hand-written edge cases."""

from pyspark.sql import functions as F
from eventweave.functions.text import normalized, text_features
from eventweave.functions.timecols import derive_time_columns, local_day, text_to_epoch_millis
from eventweave.sources.files import parse_delimited


def test_normalized_trims_all_white_space(spark):
    df = spark.createDataFrame([(" PV",), ("cart\t",), (None,), ("Buy",)], "b string")
    assert [r[0] for r in df.select(normalized("b")).collect()] == ["pv", "cart", None, "buy"]


def test_text_features(spark):
    df = spark.createDataFrame([("a  bc d",), ("",), ("  ",), ("é😀x",)], "line string")
    got = [tuple(r) for r in text_features(df, "line").collect()]
    assert got == [("a  bc d", 3, 7, "a", "d cb  a"), ("", 0, 0, "", ""), ("  ", 0, 2, "", "  "),
                   ("é😀x", 1, 3, "é😀x", "x😀é")]


def test_local_day_crosses_midnight_at_offset(spark):
    # 2026-11-24 15:59:59 UTC is 23:59:59 at +08:00; one second later is the next local day.
    df = spark.createDataFrame([(1795535999,), (1795536000,)], "ts long")
    got = [str(r[0]) for r in df.select(local_day("ts", "+08:00")).collect()]
    assert got == ["2026-11-24", "2026-11-25"]


def test_time_columns_and_epoch_text_round_trip(spark):
    df = spark.createDataFrame([(1795478413,)], "ts long")
    row = derive_time_columns(df, "ts", "+08:00").collect()[0]
    assert (row["day"], row["minute"], row["datetime"]) == ("2026-11-24", "08:00", "2026-11-24 08:00:13")
    texts = spark.createDataFrame([("2026-11-24 08:00:13",), ("2026-11-24",), ("24/11/2026",), (None,)], "t string")
    got = [r[0] for r in texts.select(text_to_epoch_millis("t", "+08:00")).collect()]
    assert got == [1795478413000, 1795449600000, None, None]


def test_parse_delimited_routes_bad_lines(spark):
    fields = [("id", "string", False), ("ts", "bigint", False), ("vc", "int", True)]
    # Made-up sensor lines, some deliberately malformed, for the test.
    lines = ["a,1,2", "b,2,", "c,3,4,", "d,x,1", "e,4,y", "f,5", "g,6,7,8", ",7,8"]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "n int, line string")
    good, bad = parse_delimited(df, "line", fields)
    assert sorted(tuple(r) for r in good.collect()) == [
        (0, "a", 1, 2), (1, "b", 2, None), (2, "c", 3, 4), (7, "", 7, 8)]
    assert sorted(r["n"] for r in bad.collect()) == [3, 4, 5, 6]
