"""Relational helpers, patterns, sink payloads and message decoding on hand-built rows."""

import json

from pyspark.sql import functions as F

from eventweave.operators import patterns, relational
from eventweave.sinks import keyed
from eventweave.sources import topics


def _sorted(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_filter_project_and_redistribute(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "b", 40)], "id long, name string, vc int")
    out = relational.filter_project(df, "vc >= 30", ["id", "vc"], rename={"vc": "level"})
    assert out.columns == ["id", "level"] and _sorted(out, "id", "level") == [(2, 40)]
    for how in ["hash", "random", "round_robin", "rescale", "single"]:
        moved = relational.redistribute(df, how, 2 if how != "single" else None, keys=["id"])
        assert _sorted(moved, "id", "name", "vc") == _sorted(df, "id", "name", "vc")


def test_sql_pipeline_and_co_map(spark):
    a = spark.createDataFrame([(1, "x")], "id long, s string")
    b = spark.createDataFrame([("y", 2.5)], "t string, v double")
    out = relational.sql_pipeline(spark, {"a_view": a}, "SELECT id FROM a_view WHERE s = :s", {"s": "x"})
    assert _sorted(out, "id") == [(1,)]
    merged = relational.co_map(a, b, {"name": F.col("s"), "n": F.col("id").cast("double")},
                               {"name": F.col("t"), "n": F.col("v")})
    assert _sorted(merged, "side", "name", "n") == [("left", "x", 1.0), ("right", "y", 2.5)]


def test_consecutive_pattern_overlaps_and_span(spark):
    rows = [(1, 0, "fail", 0), (1, 1, "fail", 1), (1, 2, "fail", 2), (1, 8, "fail", 3),
            (2, 0, "fail", 4), (2, 5, "fail", 5)]  # five seconds apart: no match
    df = spark.createDataFrame(rows, "user_id long, ts long, event_type string, offset long")
    out = patterns.consecutive(df, ["user_id"], ["ts", "offset"], F.floor(F.col("ts") / 3600),
                               F.col("event_type") == "fail", 2, 5)
    assert _sorted(out, "first_offset", "last_offset") == [(0, 1), (1, 2)]
    three = patterns.consecutive(df, ["user_id"], ["ts", "offset"], F.floor(F.col("ts") / 3600),
                                 F.col("event_type") == "fail", 3, 5)
    assert _sorted(three, "first_offset", "last_offset") == [(0, 2)]


def test_followed_by_first_match_or_timeout(spark):
    starts = spark.createDataFrame([(1, 100), (1, 100), (2, 100)], "order_id long, ts long")
    follows = spark.createDataFrame([(1, 300), (1, 200), (2, 1000), (3, 5)], "order_id long, ts long")
    out = patterns.followed_by(starts, follows, ["order_id"], within=900)
    assert _sorted(out, "order_id", "matched_ts", "timeout_ts") == [(1, 200, None), (1, 200, None), (2, None, 1000)]


def test_sink_payloads(spark):
    df = spark.createDataFrame([("k", "f", "1", 1), ("k", "f", "2", 2), ("k", "g", None, 1)],
                               "key string, field string, value string, seq int")
    assert _sorted(keyed.hash_fields(df, "key", "field", "value", order=["seq"]), "key", "field", "value") == [
        ("k", "f", "2"), ("k", "g", None)]
    assert _sorted(keyed.set_members(df, "key", "field"), "key", "member") == [("k", "f"), ("k", "g")]
    lines = keyed.bulk_index_lines(df.select("field", "value"), "docs", "field").collect()
    assert json.loads(lines[0]["action"]) == {"index": {"_index": "docs", "_id": "f"}}
    assert json.loads(lines[2]["source"]) == {"field": "g"}
    assert _sorted(keyed.delimited_values(df, ["field", "seq"]), "value") == [("f,1",), ("f,2",), ("g,1",)]
    assert _sorted(keyed.document_ids(df, ["key", "field"]), "doc_id") == [("k-f",), ("k-f",), ("k-g",)]
    cells = keyed.wide_column_cells(df.select("field", "value", "seq"), "field", order=["seq"])
    assert _sorted(cells, "row_key", "qualifier", "value") == [("f", "value", "2")]
    frame = keyed.topic_frame(df.select("field", "value"), key_col="field")
    assert frame.columns == ["key", "value"]


def test_partition_writer_with_file_client(spark, scratch):
    df = spark.range(0, 25).select(F.col("id").alias("n")).repartition(3)
    keyed.write_partitions(df, lambda: keyed.JsonLinesClient(scratch), lambda c, rows: c.write(rows), batch_size=4)
    got = spark.read.json(scratch)
    assert sorted(r["n"] for r in got.collect()) == list(range(25))


def test_decode_message_values(spark):
    # Made-up topic messages for the test.
    msgs = spark.createDataFrame([(bytearray(b"ws_1,5,7"), "t", 0, 1), (bytearray(b'{"id":"ws_2","ts":6}'), "t", 0, 2)],
                                 "value binary, topic string, partition int, offset long")
    text = topics.decode_values(msgs)
    assert _sorted(text, "offset", "value")[0] == (1, "ws_1,5,7")
    csv = topics.decode_values(msgs.where("offset = 1"), "csv", "id string, ts long, vc int")
    assert _sorted(csv, "id", "ts", "vc") == [("ws_1", 5, 7)]
    js = topics.decode_values(msgs.where("offset = 2"), "json", "id string, ts long, vc int")
    assert _sorted(js, "id", "ts", "vc") == [("ws_2", 6, None)]


def test_delimited_files_batch_and_stream_route_corrupt_lines(spark, scratch):
    from eventweave.sources import files
    from eventweave.streaming import replay

    # Made-up sensor lines, two of them deliberately malformed, for the test.
    lines = ["ws_1,100,5", "ws_2,101,", "ws_3,not_a_number,7", "ws_4,103,8", "ws_5,104,x"]
    folder = f"{scratch}/csv"
    spark.createDataFrame([(l,) for l in lines], "value string").coalesce(1).write.text(folder)
    schema = "id string, ts long, vc int"
    batch = files.read_delimited(spark, folder, schema)
    good = _sorted(batch.where(F.col(files.CORRUPT).isNull()), "id", "ts", "vc")
    assert good == sorted([("ws_1", 100, 5), ("ws_2", 101, None), ("ws_4", 103, 8)], key=repr)
    bad = batch.where(F.col(files.CORRUPT).isNotNull()).select("id", "ts", "vc", files.CORRUPT)
    assert sorted(r[3] for r in bad.collect()) == ["ws_3,not_a_number,7", "ws_5,104,x"]
    stream = files.stream_csv(spark, folder, schema)
    replay.run_available(stream, f"{scratch}/ckpt", "memory", name="csv_replay")
    got = spark.table("csv_replay")
    assert _sorted(got.where(F.col(files.CORRUPT).isNull()), "id", "ts", "vc") == good
    assert files.read_lines(spark, folder).count() == 5
