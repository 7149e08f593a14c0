"""Operators against brute-force versions on small hand-built rows, including odd rows."""

import random

import pandas as pd
from pyspark.sql import functions as F

from eventweave.operators import scan, topk, windows


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_running_scan_matches_brute_force_across_chunks(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", None])
        rows.append((key, rnd.randint(0, 200), i, None if rnd.random() < 0.1 else rnd.randint(-50, 50)))
    df = spark.createDataFrame(rows, "k string, ts long, off long, v int")
    out = scan.running(df, ["k"], ["ts", "off"], F.floor(F.col("ts") / 7), {
        "s": scan.Running("sum", F.col("v")), "c": scan.Running("count", F.lit(1)),
        "mx": scan.Running("max", F.col("v")), "mn": scan.Running("min", F.col("v"))})
    got = {r["off"]: (r["s"], r["c"], r["mx"], r["mn"]) for r in out.collect()}
    pdf = pd.DataFrame(rows, columns=["k", "ts", "off", "v"]).sort_values(["ts", "off"])
    for key, grp in pdf.groupby(pdf["k"].fillna("<null>")):
        s, c, mx, mn = None, 0, None, None
        for _, r in grp.iterrows():
            c += 1
            if not pd.isna(r["v"]):
                v = int(r["v"])
                s = v if s is None else s + v
                mx = v if mx is None else max(mx, v)
                mn = v if mn is None else min(mn, v)
            assert got[int(r["off"])] == (s, c, mx, mn)


def test_exclusive_unkeyed_scan(spark):
    df = spark.createDataFrame([(i, (i * 37) % 101) for i in range(300)], "off long, ts long")
    out = scan.running(df, [], ["off"], F.floor(F.col("off") / 16), {"m": scan.Running("max", F.col("ts"))},
                       exclusive=True)
    got = dict(_rows(out, "off", "m"))
    best = None
    for i in range(300):
        assert got[i] == best
        best = (i * 37) % 101 if best is None else max(best, (i * 37) % 101)


def test_previous_row_crosses_chunks(spark):
    rows = [("x", t, t) for t in [1, 2, 50, 51, 200]] + [("y", 5, 9)]
    df = spark.createDataFrame(rows, "k string, ts long, off long")
    out = scan.previous(df, ["k"], ["ts", "off"], F.floor(F.col("ts") / 10), ["ts"])
    got = {r["off"]: (r["prev"]["ts"] if r["prev"] else None) for r in out.collect()}
    assert got == {1: None, 2: 1, 50: 2, 51: 50, 200: 51, 9: None}


def test_sliding_windows_match_builtin_window(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("ab"), rnd.randint(0, 4000)) for _ in range(300)] + [("a", 600), ("a", 599)]
    df = spark.createDataFrame(rows, "k string, ts long")
    ours = windows.sliding(df, ["k"], "ts", 600, 180, {"n": ("count", F.lit(1))})
    ref = df.groupBy("k", F.window(F.timestamp_seconds("ts"), "600 seconds", "180 seconds").alias("w")).count()
    assert _rows(ours, "k", "window_start", "window_end", "n") == \
        _rows(ref, "k", "w.start", "w.end", "count")


def test_dense_sliding_equals_fanned_out_sliding(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["p", "q", "r"]), rnd.randint(0, 20000)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, ts long")
    dense = windows.sliding_dense(df, ["k"], "ts", 3600, 5, "n")
    fanned = windows.sliding(df, ["k"], "ts", 3600, 5, {"n": ("count", F.lit(1))})
    assert _rows(dense, "k", "window_start", "n") == _rows(fanned, "k", "window_start", "n")


def test_sessions_merge_rows_exactly_one_gap_apart(spark):
    df = spark.createDataFrame([("s", 0), ("s", 5), ("s", 11), ("s", 20), ("s", 16)], "k string, ts long")
    out = windows.sessions(df, ["k"], "ts", 5, {"n": ("count", F.lit(1))})
    got = [(r["session_start"].timestamp(), r["session_end"].timestamp(), r["n"])
           for r in out.orderBy("session_start").collect()]
    assert got == [(0, 10, 2), (11, 25, 3)]


def test_top_n_keeps_n_with_ties_broken_by_key(spark):
    df = spark.createDataFrame([("w", "u1", 3), ("w", "u2", 3), ("w", "u0", 1), ("v", "u9", 1)], "g string, u string, c int")
    out = topk.top_n(df, ["g"], [F.col("c").desc(), F.col("u")], 2)
    assert _rows(out, "g", "u", "rank") == [("v", "u9", 1), ("w", "u1", 1), ("w", "u2", 2)]


def test_pruned_sliding_top_n_equals_full_ranking(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["hot"] * 6 + [f"w{rnd.randint(0, 20)}" for _ in range(3)] + [f"rare{i}"]),
             rnd.randint(0, 30000)) for i in range(2500)]
    rows += [("tie_a", 100), ("tie_b", 100), ("tie_a", 700), ("tie_b", 700)]
    df = spark.createDataFrame(rows, "item string, ts long")
    for size, slide in [(600, 5), (3600, 300), (600, 180)]:
        pruned = topk.sliding_top_n(df, "item", "ts", size, slide, 5)
        counts = windows.sliding(df, ["item"], "ts", size, slide, {"count": ("count", F.lit(1))})
        full = topk.top_n(counts, ["window_end"], [F.col("count").desc(), F.col("item")], 5)
        cols = ["window_end", "rank", "item", "count"]
        assert _rows(pruned, *cols) == _rows(full, *cols)


def test_pruned_sliding_top_n_keeps_partitions_small(spark):
    """Events are counted in as many partitions as the session has; none are merged into larger ones."""
    df = spark.range(1000).selectExpr("id % 50 AS item", "id AS ts")
    plan = topk.sliding_top_n(df, "item", "ts", 600, 300, 5)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
