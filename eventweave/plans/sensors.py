"""Water-level sensor jobs over ``sensor_readings``.

Rows are ``(id, ts, vc, offset)``: ``ts`` in epoch seconds, ``vc`` the
reading (nullable), ``offset`` the unique arrival position. Per-sensor order
is ``(ts, offset)``; arrival order is ``offset``. One hub sensor carries a
large share of the rows, so every per-sensor running computation uses the
chunked scans of :mod:`eventweave.operators.scan` (chunks of one hour of
event time, or of 2^20 arrival positions) instead of one window per sensor.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave import session
from eventweave.functions import udfs
from eventweave.functions.jsonx import encode_json
from eventweave.operators import scan, sequential, topk, windows
from eventweave.sources.tables import read_table

KEY = ["id"]
ORDER = ["ts", "offset"]


def _readings(spark: SparkSession, root: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, root, "sensor_readings").select("id", "ts", "vc", "offset")


def _chunk():
    return scan.hour_chunk("ts")


# ------------------------------------------------------- running aggregates

def running_sum(df: DataFrame) -> DataFrame:
    """Per sensor, the sum of non-null readings so far with the current ts."""
    out = scan.running(df, KEY, ORDER, _chunk(), {"vc_sum": scan.Running("sum", F.col("vc"))})
    return out.select("offset", "id", "ts", F.col("vc_sum").cast("bigint"))


def sensor_running_sum(spark, root):
    """Running sum of each sensor's readings."""
    return running_sum(_readings(spark, root))


def running_avg(df: DataFrame) -> DataFrame:
    """Per sensor, the mean of non-null readings so far, as a double."""
    out = scan.running(df, KEY, ORDER, _chunk(), {"_s": scan.Running("sum", F.col("vc")),
                                                  "_n": scan.Running("count", F.col("vc"))})
    return out.select("offset", "id", (F.col("_s") / F.nullif(F.col("_n"), F.lit(0))).cast("double").alias("vc_avg"))


def sensor_running_avg(spark, root):
    """Running mean of each sensor's readings."""
    return running_avg(_readings(spark, root))


def running_max(df: DataFrame) -> DataFrame:
    """Per sensor, the highest reading so far; ts stays that of the sensor's first row."""
    out = scan.running(df, KEY, ORDER, _chunk(), {"vc_max": scan.Running("max", F.col("vc")),
                                                  "_first_ts": scan.Running("min", F.col("ts"))})
    return out.select("offset", "id", F.col("_first_ts").alias("ts"), "vc_max")


def sensor_running_max(spark, root):
    """Running maximum reading, other fields from the sensor's first row."""
    return running_max(_readings(spark, root))


def running_max_by(df: DataFrame) -> DataFrame:
    """Per sensor, the whole row holding the highest reading so far; the later row wins ties."""
    holder = F.when(F.col("vc").isNotNull(), F.struct("vc", "ts", "offset"))
    out = scan.running(df, KEY, ORDER, _chunk(), {"_m": scan.Running("max", holder)})
    return out.select("offset", "id", F.col("_m.offset").alias("max_offset"), F.col("_m.ts").alias("max_ts"),
                      F.col("_m.vc").alias("max_vc"))


def sensor_running_max_by(spark, root):
    """Running row with the maximum reading."""
    return running_max_by(_readings(spark, root))


def running_reduce(df: DataFrame) -> DataFrame:
    """Field-wise reduce per sensor: latest ts with the highest reading so far."""
    out = scan.running(df, KEY, ORDER, _chunk(), {"vc_max": scan.Running("max", F.col("vc"))})
    return out.select("offset", "id", "ts", "vc_max")


def sensor_running_reduce(spark, root):
    """Running reduce: latest timestamp with the highest reading."""
    return running_reduce(_readings(spark, root))


def cumsum_arrival(df: DataFrame) -> DataFrame:
    """Per sensor, the sum of non-null readings in arrival (offset) order."""
    out = scan.running(df, KEY, ["offset"], scan.block_chunk("offset"),
                       {"vc_sum": scan.Running("sum", F.col("vc"))})
    return out.select("offset", "id", F.col("vc_sum").cast("bigint"))


def sensor_cumsum_arrival(spark, root):
    """Cumulative sum of each sensor's readings in arrival order."""
    return cumsum_arrival(_readings(spark, root))


def running_count(df: DataFrame) -> DataFrame:
    """Unkeyed record counter in arrival order: n runs 1, 2, ... by offset."""
    out = scan.running(df, [], ["offset"], scan.block_chunk("offset"), {"n": scan.Running("count", F.lit(1))})
    return out.select("offset", F.col("n").cast("bigint"))


def sensor_running_count(spark, root):
    """Record counter over the whole sensor feed."""
    return running_count(_readings(spark, root))


def changelog(df: DataFrame) -> DataFrame:
    """Per-sensor (cnt, vc_sum) as a retract stream: each row withdraws the old result and adds the new."""
    out = scan.running(df, KEY, ORDER, _chunk(), {
        "cnt": scan.Running("count", F.lit(1)),
        "vc_sum": scan.Running("sum", F.col("vc")),
        "_nn": scan.Running("count", F.col("vc"))})
    before = (F.when(F.col("vc").isNull(), F.col("vc_sum"))
              .when(F.col("_nn") > 1, F.col("vc_sum") - F.col("vc")))
    plus = F.struct(F.lit("+").alias("op"), F.col("cnt").alias("cnt"), F.col("vc_sum").alias("vc_sum"))
    minus = F.struct(F.lit("-").alias("op"), (F.col("cnt") - 1).alias("cnt"), before.alias("vc_sum"))
    changes = F.when(F.col("cnt") > 1, F.array(minus, plus)).otherwise(F.array(plus))
    exploded = out.select("offset", "id", F.explode(changes).alias("_c"))
    return exploded.select("offset", F.col("_c.op").alias("op"), "id", F.col("_c.cnt").cast("bigint").alias("cnt"),
                           F.col("_c.vc_sum").cast("bigint").alias("vc_sum"))


def sensor_changelog_agg(spark, root):
    """Per-sensor count and sum as a retract stream."""
    return changelog(_readings(spark, root))


# ---------------------------------------------------- row-based windows

def over_rows(df: DataFrame, preceding: int = 2) -> DataFrame:
    """Sum and count of non-null readings over each row and its ``preceding`` predecessors.

    Every row is numbered per sensor, then offered to the frames of itself
    and its next ``preceding`` rows; one aggregation per (sensor, frame end)
    computes all aggregates that share the frame.
    """
    numbered = scan.row_numbers(df, KEY, ORDER, _chunk(), "_rn")
    fanned = numbered.withColumn("_end", F.explode(F.sequence(F.col("_rn"), F.col("_rn") + preceding)))
    out = fanned.groupBy("id", "_end").agg(
        F.sum("vc").alias("vc_sum"), F.count("vc").alias("vc_cnt"),
        F.max(F.when(F.col("_rn") == F.col("_end"), F.col("offset"))).alias("offset"))
    return out.where(F.col("offset").isNotNull()).select(
        "offset", "id", F.col("vc_sum").cast("bigint"), F.col("vc_cnt").cast("bigint"))


def sensor_over_rows(spark, root):
    """Sum and count over each reading and the sensor's two before it."""
    return over_rows(_readings(spark, root))


def over_event_time(df: DataFrame) -> DataFrame:
    """Per sensor, rows with ts at or before each row's ts (peers share the count)."""
    per_ts = df.groupBy("id", "ts").agg(F.count(F.lit(1)).alias("_n"))
    cum = scan.running(per_ts, KEY, ["ts"], _chunk(), {"cnt": scan.Running("sum", F.col("_n"))})
    return df.join(cum.select("id", "ts", "cnt"), ["id", "ts"]).select(
        "offset", "id", "ts", F.col("cnt").cast("bigint"))


def sensor_over_event_time(spark, root):
    """Cumulative reading count in event-time order; equal timestamps share a result."""
    return over_event_time(_readings(spark, root))


def count_tumbling(df: DataFrame, size: int = 5) -> DataFrame:
    """One result per ``size`` consecutive readings of a sensor; an incomplete tail gives nothing."""
    numbered = scan.row_numbers(df, KEY, ORDER, _chunk(), "_rn")
    groups = numbered.groupBy("id", F.floor((F.col("_rn") - 1) / size).alias("group_no")).agg(
        F.count(F.lit(1)).alias("_n"), F.min_by("offset", "_rn").alias("first_offset"),
        F.max_by("offset", "_rn").alias("last_offset"), F.sum("vc").alias("vc_sum"))
    return groups.where(F.col("_n") == size).select(
        "id", F.col("group_no").cast("bigint"), "first_offset", "last_offset", F.col("vc_sum").cast("bigint"))


def sensor_count_tumbling(spark, root):
    """One result per five consecutive readings of a sensor."""
    return count_tumbling(_readings(spark, root))


def count_sliding(df: DataFrame, size: int = 5, slide: int = 2) -> DataFrame:
    """Every ``slide``-th reading, the last ``size`` readings (shorter at the start)."""
    numbered = scan.row_numbers(df, KEY, ORDER, _chunk(), "_rn")
    ends = F.filter(F.sequence(F.col("_rn"), F.col("_rn") + size - 1), lambda n: F.pmod(n, F.lit(slide)) == 0)
    fanned = numbered.withColumn("row_no", F.explode(ends))
    out = fanned.groupBy("id", "row_no").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("vc").alias("vc_sum"),
        F.max((F.col("_rn") == F.col("row_no")).cast("int")).alias("_present"))
    return out.where(F.col("_present") == 1).select(
        "id", F.col("row_no").cast("bigint"), F.col("readings").cast("bigint"), F.col("vc_sum").cast("bigint"))


def sensor_count_sliding(spark, root):
    """Every second reading, the sum of the sensor's last five readings."""
    return count_sliding(_readings(spark, root))


# ------------------------------------------------------------ time windows

def tumbling_sum(df: DataFrame, size: int = 5) -> DataFrame:
    """Readings and their sum per sensor and tumbling window."""
    out = windows.tumbling(df, KEY, "ts", size, {"readings": ("count", F.lit(1)), "vc_sum": ("sum", F.col("vc"))})
    return out.select("id", "window_start", "window_end", F.col("readings").cast("bigint"),
                      F.col("vc_sum").cast("bigint"))


def sensor_tumbling_sum(spark, root):
    """Sum and count per sensor in five-second tumbling windows."""
    return tumbling_sum(_readings(spark, root))


def sliding_sum(df: DataFrame, size: int = 6, slide: int = 2) -> DataFrame:
    """Readings and their sum per sensor and sliding window."""
    out = windows.sliding(df, KEY, "ts", size, slide,
                          {"readings": ("count", F.lit(1)), "vc_sum": ("sum", F.col("vc"))})
    return out.select("id", "window_start", "window_end", F.col("readings").cast("bigint"),
                      F.col("vc_sum").cast("bigint"))


def sensor_sliding_sum(spark, root):
    """Sum per sensor in six-second windows sliding by two seconds."""
    return sliding_sum(_readings(spark, root))


def session_sums(df: DataFrame, gap: int = 5) -> DataFrame:
    """Readings and their sum per burst of a sensor's activity."""
    out = windows.sessions(df, KEY, "ts", gap, {"readings": ("count", F.lit(1)), "vc_sum": ("sum", F.col("vc"))})
    return out.select("id", "session_start", "session_end", F.col("readings").cast("bigint"),
                      F.col("vc_sum").cast("bigint"))


def sensor_sessions(spark, root):
    """Aggregates per burst of a sensor's activity separated by more than five seconds."""
    return session_sums(_readings(spark, root))


def late_row_classes(df: DataFrame, size: int = 5, delay: int = 2, lateness: int = 3) -> DataFrame:
    """Classify each reading against the largest event time seen before it in arrival order.

    With ``m`` the largest ts among rows of smaller offset (any sensor) and the
    watermark ``m - delay``: ``on_time`` if the window's end is after the
    watermark, ``late_accepted`` if within ``lateness`` of it, else ``too_late``.
    ``m`` is an exclusive prefix maximum over arrival order, computed in
    chunks of arrival positions.
    """
    seen = scan.running(df, [], ["offset"], scan.block_chunk("offset"), {"_m": scan.Running("max", F.col("ts"))},
                        exclusive=True)
    start = F.floor(F.col("ts") / size) * size
    end = start + size
    wm = F.col("_m") - delay
    cls = (F.when(F.col("_m").isNull() | (end > wm), F.lit("on_time"))
           .when(end + lateness > wm, F.lit("late_accepted")).otherwise(F.lit("too_late")))
    return seen.select("offset", "id", F.timestamp_seconds(start).alias("window_start"), cls.alias("class"))


def sensor_late_rows_window(spark, root):
    """Each reading classed as on time, late but accepted, or too late for its window."""
    return late_row_classes(_readings(spark, root))


def late_window_updates(df: DataFrame, size: int = 5, delay: int = 2, lateness: int = 3) -> DataFrame:
    """The window results a late-tolerant tumbling sum emits, and its side output.

    A window fires first with the sum of its on-time rows, reported at the last
    of them, and again for each late but accepted row, with the sum of all
    accepted rows that arrived so far. Rows too late for their window are
    returned as the side output with ``fired`` null.
    """
    classed = late_row_classes(df, size, delay, lateness).join(df.select("offset", "vc"), "offset")
    accepted = classed.where(F.col("class") != "too_late")
    sums = scan.running(accepted, ["id", "window_start"], ["offset"], scan.block_chunk("offset"),
                        {"fired": scan.Running("sum", F.col("vc"))})
    first = accepted.where(F.col("class") == "on_time").groupBy("id", "window_start").agg(F.max("offset").alias("_first"))
    fired = sums.join(first, ["id", "window_start"], "left") \
        .where((F.col("class") == "late_accepted") | (F.col("offset") == F.col("_first"))).select(sums.columns)
    late = classed.where(F.col("class") == "too_late").withColumn("fired", F.lit(None).cast("bigint"))
    return fired.unionByName(late)


# ---------------------------------------------------------------- alerts

def jump_alerts(df: DataFrame, threshold: int = 10) -> DataFrame:
    """Readings that differ from the sensor's previous non-null reading by more than ``threshold``."""
    rows = df.where(F.col("vc").isNotNull())
    rows = scan.previous(rows, KEY, ORDER, _chunk(), ["vc"])
    return rows.where(F.abs(F.col("vc") - F.col("prev.vc")) > threshold).select(
        "offset", "id", "ts", "vc", F.col("prev.vc").alias("prev_vc"))


def sensor_jump_alerts(spark, root):
    """Alerts when a reading jumps by more than 10 from the previous one."""
    return jump_alerts(_readings(spark, root))


NO_DROP_SCHEMA = "id string, armed_ts long, fire_ts long"


class _NoDropRunner:
    """Replays the arm / drop / fire rule row by row; state survives between batches of one partition."""

    def __init__(self, duration: int):
        self.duration, self.armed, self.key = duration, None, None

    def _fire(self, out: list) -> None:
        if self.armed is not None:
            out.append((self.key, self.armed, self.armed + self.duration))
        self.armed = None

    def feed(self, pdf: pd.DataFrame) -> pd.DataFrame:
        out: list = []
        rows = zip(pdf["_reset"].tolist(), pdf["id"].tolist(), pdf["ts"].tolist(), pdf["_drop"].tolist())
        for reset, sid, ts, drop in rows:
            if reset:
                self._fire(out)
                self.key = sid
            if self.armed is not None and self.armed + self.duration <= ts:
                self._fire(out)
            if drop:
                self.armed = None
            elif self.armed is None:
                self.armed = ts
        return pd.DataFrame(out, columns=["id", "armed_ts", "fire_ts"])

    def finish(self) -> pd.DataFrame:
        out: list = []
        self._fire(out)
        return pd.DataFrame(out, columns=["id", "armed_ts", "fire_ts"])


def no_drop_alerts(df: DataFrame, duration: int = 10) -> DataFrame:
    """Timer alerts when a sensor's level does not drop for ``duration`` seconds.

    A first or non-decreasing reading arms a timer at ``ts + duration`` unless
    one is armed; a drop disarms it; a due timer fires before the next reading
    is handled, and every armed timer fires at the end. State is known after
    every drop and at every gap of ``duration`` or more, so those points cut
    the replayed segments.
    """
    rows = df.where(F.col("vc").isNotNull())
    rows = scan.previous(rows, KEY, ORDER, _chunk(), ["vc"], name="_p")
    rows = rows.withColumn("_drop", F.coalesce(F.col("vc") < F.col("_p.vc"), F.lit(False))).drop("_p")
    tagged = sequential.segments(rows, KEY, ORDER, _chunk(), ["_drop", "ts"],
                                 lambda prev: prev["_drop"] | (F.col("ts") - prev["ts"] >= duration))
    return sequential.run_by_segment(tagged.select("id", "ts", "offset", "_drop", sequential.SEGMENT),
                                     KEY, ORDER, lambda: _NoDropRunner(duration), NO_DROP_SCHEMA)


def sensor_no_drop_alerts(spark, root):
    """Alerts when a sensor's level does not drop for ten seconds after arming."""
    return no_drop_alerts(_readings(spark, root))


def timer_events(df: DataFrame, after: int = 5) -> DataFrame:
    """Each reading passed on, plus one timer event per distinct (sensor, ts + after)."""
    rows = df.select(F.lit("row").alias("kind"), "id", "ts", "vc", "offset")
    timers = df.select("id", (F.col("ts") + after).alias("ts")).distinct().select(
        F.lit("timer").alias("kind"), "id", "ts", F.lit(None).cast("int").alias("vc"),
        F.lit(None).cast("bigint").alias("offset"))
    return rows.unionByName(timers)


def sensor_timer_events(spark, root):
    """Readings plus one timer event per sensor five seconds after each reading time."""
    return timer_events(_readings(spark, root))


def split_routes(df: DataFrame, threshold: int = 30) -> DataFrame:
    """Main route (vc >= threshold, whole row), side route (id and vc) and invalid (null vc)."""
    route = (F.when(F.col("vc").isNull(), F.lit("invalid"))
             .when(F.col("vc") >= threshold, F.lit("main")).otherwise(F.lit("side")))
    return df.select("offset", route.alias("route"), "id",
                     F.when(route == "main", F.col("ts")).alias("ts"), "vc")


def sensor_split_routes(spark, root):
    """Readings routed to a main output and a side output."""
    return split_routes(_readings(spark, root))


# ------------------------------------------------------ keyed aggregates

def filtered_aggregate(df: DataFrame, above: int = 20) -> DataFrame:
    """Count and sum per sensor of readings strictly above ``above``."""
    return df.where(F.col("vc") > above).groupBy("id").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("vc").cast("bigint").alias("vc_sum"))


def sensor_filtered_aggregate(spark, root):
    """Count and sum per sensor of readings above 20."""
    return filtered_aggregate(_readings(spark, root))


def latest_per_sensor(df: DataFrame) -> DataFrame:
    """The row with the largest (ts, offset) per sensor: the state an upsert by id converges to."""
    last = df.groupBy("id").agg(F.max_by(F.struct("ts", "vc", "offset"), F.struct("ts", "offset")).alias("_r"))
    return last.select("id", "_r.ts", "_r.vc", "_r.offset")


def sensor_latest_upsert(spark, root):
    """Latest reading per sensor, as kept by an upsert on the sensor id."""
    return latest_per_sensor(_readings(spark, root))


def vc_sum_documents(df: DataFrame) -> DataFrame:
    """One document per sensor: doc_id (the group key joined by '-'), vc_sum and cnt."""
    agg = df.groupBy("id").agg(F.sum("vc").cast("bigint").alias("vc_sum"), F.count(F.lit(1)).alias("cnt"))
    return agg.select(F.concat_ws("-", "id").alias("doc_id"), "vc_sum", "cnt")


def sensor_vc_sum_documents(spark, root):
    """One search document per sensor with its reading sum."""
    return vc_sum_documents(_readings(spark, root))


def top2(df: DataFrame) -> DataFrame:
    """Each sensor's two largest non-null readings as Top1 and Top2 (duplicates count)."""
    ranked = topk.top_n(df.where(F.col("vc").isNotNull()), KEY, [F.col("vc").desc()], 2)
    return ranked.select("id", "rank", F.concat(F.lit("Top"), F.col("rank").cast("string")).alias("label"), "vc")


def sensor_top2(spark, root):
    """Each sensor's two largest readings."""
    return top2(_readings(spark, root))


def distinct_values(df: DataFrame) -> DataFrame:
    """The first reading (by ts, offset) of each distinct level per sensor; null is one level."""
    first = df.groupBy("id", "vc").agg(F.min(F.struct("ts", "offset")).alias("_f"))
    return first.select(F.col("_f.offset").alias("offset"), "id", F.col("_f.ts").alias("ts"), "vc")


def sensor_distinct_values(spark, root):
    """First reading of each distinct level per sensor."""
    return distinct_values(_readings(spark, root))


def dedup_key_time(df: DataFrame) -> DataFrame:
    """One reading per (sensor, ts): the one with the smallest offset."""
    first = df.groupBy("id", "ts").agg(F.min(F.struct("offset", "vc")).alias("_f"))
    return first.select("id", "ts", F.col("_f.vc").alias("vc"), F.col("_f.offset").alias("offset"))


def sensor_dedup_key_time(spark, root):
    """Readings de-duplicated on sensor and timestamp."""
    return dedup_key_time(_readings(spark, root))


# ------------------------------------------------------------ running top-k

TOPK_SCHEMA = "offset long, id string, top3 array<int>"


class _TopKRunner:
    """Keeps a ``k``-slot heap per chunk, seeded from the chunk's prefix; survives batch boundaries."""

    def __init__(self, k: int):
        self.k, self.heap = k, []

    def _push(self, item) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.k:
            heapq.heappop(self.heap)

    def feed(self, pdf: pd.DataFrame) -> pd.DataFrame:
        out_off, out_id, out_top = [], [], []
        rows = zip(pdf["_reset"].tolist(), pdf["offset"].tolist(), pdf["id"].tolist(), pdf["vc"].tolist(),
                   pdf["_prefix"].tolist(), pdf["_seq"].tolist())
        for reset, off, sid, vc, prefix, seq in rows:
            if reset:
                self.heap = []
                for i, v in enumerate(prefix if prefix is not None else []):
                    self._push((int(v), -i))
            if vc is not None and not pd.isna(vc):
                self._push((int(vc), -int(seq)))
            out_off.append(off)
            out_id.append(sid)
            out_top.append([v for v, _ in sorted(self.heap, reverse=True)])
        return pd.DataFrame({"offset": out_off, "id": out_id, "top3": out_top})

    def finish(self) -> None:
        return None


def running_top_k(df: DataFrame, k: int = 3) -> DataFrame:
    """After each reading, the sensor's ``k`` highest readings so far, largest first.

    Each (sensor, hour) chunk's own top ``k`` comes from a group-limited
    ranking; the top ``k`` of all earlier chunks is folded per sensor over
    the small chunk table; then each chunk is replayed once with a ``k``-slot
    heap seeded from that prefix. Only values are listed, so the tie rule
    (earlier reading first) does not change the lists.
    """
    chunk = _chunk()
    staged = df.withColumn("_c", chunk)
    best = topk.top_n(staged.where(F.col("vc").isNotNull()), ["id", "_c"], [F.col("vc").desc()], k, "_r")
    tops = best.groupBy("id", "_c").agg(F.sort_array(F.collect_list("vc"), asc=False).alias("_top"))
    per_chunk = staged.select("id", "_c").distinct().join(tops, ["id", "_c"], "left")

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_c")
        acc: list = []
        prefixes = []
        for top in pdf["_top"].tolist():
            prefixes.append(list(acc))
            top = [] if top is None else top
            acc = sorted(acc + [int(v) for v in top], reverse=True)[:k]
        return pd.DataFrame({"id": pdf["id"].tolist(), "_c": pdf["_c"].tolist(), "_prefix": prefixes})

    session.ship_package(df.sparkSession)
    prefix = per_chunk.groupBy("id").applyInPandas(fold, "id string, _c long, _prefix array<int>")
    rows = staged.join(prefix, ["id", "_c"], "left")
    rows = rows.withColumn(sequential.SEGMENT, F.struct(F.col("_c").alias("ts"), F.lit(0).alias("offset"))) \
        .withColumn("_seq", F.col("offset"))
    return sequential.run_by_segment(rows.select("id", "ts", "vc", "offset", "_prefix", "_seq", sequential.SEGMENT),
                                     KEY, ORDER, lambda: _TopKRunner(k), TOPK_SCHEMA)


def sensor_running_top3(spark, root):
    """After each reading, the sensor's three highest readings so far."""
    return running_top_k(_readings(spark, root))


# --------------------------------------------------------- user functions

def id_length_via_sql(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Length of each sensor id through a registered vectorised scalar function in SQL."""
    udfs.register_scalar(spark, "id_length", udfs.code_point_length, "int")
    view = "sensor_readings_for_udf"
    df.createOrReplaceTempView(view)
    return spark.sql(f"SELECT offset, id, id_length(id) AS id_length FROM {view}")


def sensor_id_length_udf(spark, root):
    """A scalar user function callable from SQL: the length of each sensor id."""
    return id_length_via_sql(spark, _readings(spark, root))


def id_parts_via_sql(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Sensor ids split on underscores by a table function in a lateral join."""
    udfs.register_table_function(spark, "split_parts")
    view = "sensor_readings_for_udtf"
    df.createOrReplaceTempView(view)
    return spark.sql(f"SELECT r.offset, r.id, p.pos, p.part FROM {view} r, LATERAL split_parts(r.id, '_') p")


def sensor_id_parts_udtf(spark, root):
    """A table function in a lateral join: each sensor id split on underscores."""
    return id_parts_via_sql(spark, _readings(spark, root))


def mean_via_accumulator(df: DataFrame) -> DataFrame:
    """Each sensor's mean reading from a user (sum, count) accumulator."""
    return udfs.aggregate(df.select("id", "vc"), KEY, udfs.MeanAccumulator("vc"), "vc_avg", "double")


def sensor_mean_udaf(spark, root):
    """A user aggregate: each sensor's mean reading."""
    return mean_via_accumulator(_readings(spark, root))


def window_apply(df: DataFrame, keys, ts: str, size: int, fn, schema: str) -> DataFrame:
    """Run ``fn(key, start, end, rows)`` once per key and tumbling window of ``size`` seconds.

    ``fn`` sees the window's bounds (epoch seconds) and its rows as a dict of
    numpy arrays (one per column), and returns a list of output tuples.
    Windows are spread over tasks by hash and replayed from sorted
    partitions, many per Arrow batch.
    """
    keys = list(keys)
    staged = df.withColumn("_ws", F.floor(F.col(ts) / size) * size)
    staged = staged.withColumn(sequential.SEGMENT, F.struct(F.col("_ws").alias(ts)))
    names = [f.strip().split()[0] for f in schema.split(",")]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        cols = {c: pdf[c].to_numpy() for c in pdf.columns if c != "_reset"}
        starts = np.flatnonzero(pdf["_reset"].to_numpy())
        bounds = list(starts) + [len(pdf)]
        out = []
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            rows = {c: v[lo:hi] for c, v in cols.items()}
            start = int(rows["_ws"][0])
            out.extend(fn(tuple(rows[k][0] for k in keys), start, start + size, rows))
        return pd.DataFrame(out, columns=names)

    return sequential.apply_by_segment(staged, keys, [ts], run, schema)


def _window_readings(key, start, end, rows):
    vc = rows["vc"]
    vcs = sorted(int(v) for v in vc[~pd.isna(vc)])
    return [(key[0], start, end, len(vc), vcs)]


def window_readings(df: DataFrame, size: int = 5) -> DataFrame:
    """Per sensor and window: bounds, number of readings and the sorted non-null readings."""
    out = window_apply(df, KEY, "ts", size, _window_readings,
                       "id string, _start long, _end long, readings long, vcs array<int>")
    return out.select("id", F.timestamp_seconds("_start").alias("window_start"),
                      F.timestamp_seconds("_end").alias("window_end"), "readings", "vcs")


def sensor_window_apply(spark, root):
    """User code over each five-second window's bounds and readings."""
    return window_readings(_readings(spark, root))


# ------------------------------------------------------------- encoding

def readings_json(df: DataFrame) -> DataFrame:
    """Each reading as a JSON message (id, ts, vc); a null vc is left out."""
    return df.select("offset", encode_json("id", "ts", "vc").alias("value"))


def sensor_readings_to_json(spark, root):
    """Each reading encoded as a JSON message."""
    return readings_json(_readings(spark, root))


def sql_filter_to_json(spark: SparkSession, df: DataFrame, sensor: str = "ws_hub") -> DataFrame:
    """The readings exposed as a SQL table; one sensor's rows selected by SQL and encoded as JSON."""
    view = "sensor_readings_sql"
    df.createOrReplaceTempView(view)
    picked = spark.sql(f"SELECT offset, id, ts, vc FROM {view} WHERE id = :sensor", args={"sensor": sensor})
    return readings_json(picked)


def sensor_sql_filter_to_json(spark, root):
    """A SQL filter over the readings table, written as JSON messages."""
    return sql_filter_to_json(spark, _readings(spark, root))


# --------------------------------------------------------- control stream

CONTROL_CASES = {"1": "case_1", "2": "case_2"}


def apply_control(data: DataFrame, control: DataFrame, cases: dict[str, str] = CONTROL_CASES,
                  default: str = "default") -> DataFrame:
    """Label each data row by the latest control value at or before its second.

    ``control`` has ``ts`` (epoch seconds), ``offset`` and ``switch``; control
    rows apply to data rows of the same second. Control rows are reduced to
    the latest one per second (a map-side combined aggregate), a prefix
    maximum over seconds, scanned hour by hour in parallel, carries the latest
    value forward, and data rows pick theirs up with an
    equi-join on ``ts``. Rows before any control value, or under a switch
    value without a case, get ``default``.
    """
    latest = control.groupBy("ts").agg(
        F.max(F.struct(F.col("ts").cast("bigint").alias("ts"), F.col("offset").cast("bigint").alias("offset"),
                       F.col("switch").cast("string").alias("switch"))).alias("_c"))
    seconds = data.select("ts").distinct().unionByName(latest.select("ts")).distinct()
    carried = scan.running(seconds.join(latest, "ts", "left"), [], ["ts"], scan.hour_chunk("ts"),
                           {"_latest": scan.Running("max", F.col("_c"))})
    labels = F.create_map(*[F.lit(x) for kv in cases.items() for x in kv])
    switch = F.col("_latest.switch")
    out = data.join(carried.select("ts", "_latest"), "ts", "left")
    return out.select("offset", "id", "ts", "vc", switch.alias("switch"),
                      F.coalesce(F.try_element_at(labels, switch), F.lit(default)).alias("label"))


def hub_control(readings: DataFrame, hub: str = "ws_hub") -> tuple[DataFrame, DataFrame]:
    """Split readings into data rows and a control stream from the hub sensor.

    The hub's reading selects a mode: ``switch`` is the reading modulo 3 as
    text ("1" and "2" are cases, "0" and null fall back to the default).
    """
    control = readings.where(F.col("id") == hub).select(
        "offset", "ts", F.pmod(F.col("vc"), F.lit(3)).cast("string").alias("switch"))
    return readings.where(F.col("id") != hub), control


def apply_control_labels(spark, root):
    """Sensor readings labelled by the latest mode broadcast by the hub sensor."""
    data, control = hub_control(_readings(spark, root))
    return apply_control(data, control)


# ------------------------------------------------------- arrival time

def with_arrival_clock(df: DataFrame) -> DataFrame:
    """Add ``arrival_ts``: the feed's clock when the row arrived, replayable from the data.

    The clock is the largest event time seen up to and including the row in
    arrival (offset) order, so it never runs backwards, as a processing-time
    clock would not; a live stream stamps ``current_timestamp()`` instead.
    """
    return scan.running(df, [], ["offset"], scan.block_chunk("offset"),
                        {"arrival_ts": scan.Running("max", F.col("ts"))})


def arrival_tumbling(df: DataFrame, size: int = 5) -> DataFrame:
    """Rows per sensor in tumbling windows of arrival time, labelled with the window start."""
    out = windows.tumbling(with_arrival_clock(df), KEY, "arrival_ts", size, {"readings": ("count", F.lit(1))})
    return out.select("id", "window_start", "readings")


def arrival_tumbling_counts(spark, root):
    """Counts per sensor in five-second windows of arrival time."""
    return arrival_tumbling(_readings(spark, root))


def arrival_sliding(df: DataFrame, size: int = 6, slide: int = 2) -> DataFrame:
    """Rows per sensor in sliding windows of arrival time."""
    out = windows.sliding(with_arrival_clock(df), KEY, "arrival_ts", size, slide, {"readings": ("count", F.lit(1))})
    return out.select("id", "window_start", "window_end", "readings")


def arrival_sliding_counts(spark, root):
    """Counts per sensor in six-second windows sliding by two seconds of arrival time."""
    return arrival_sliding(_readings(spark, root))


def arrival_session_counts(df: DataFrame, gap: int = 5) -> DataFrame:
    """Per-sensor sessions of arrival time that close after ``gap`` seconds without input."""
    out = windows.sessions(with_arrival_clock(df), KEY, "arrival_ts", gap, {"readings": ("count", F.lit(1))})
    return out.select("id", "session_start", "session_end", "readings")


def arrival_sessions(spark, root):
    """Per-sensor sessions of arrival time."""
    return arrival_session_counts(_readings(spark, root))


# ------------------------------------------------------- custom source

SENSOR_SCHEMA = "id string, ts long, vc int, offset long"


def custom_partitioned_source(spark, root):
    """Sensor readings, split by row group, from any store that Spark reads.

    ``sources.custom`` replays the same files as a stream.
    """
    session.prepare(spark)
    return spark.read.schema(SENSOR_SCHEMA).parquet(f"{root.rstrip('/')}/sensor_readings.parquet")


# ---------------------------------------------------- keyed user process

class LevelTracker:
    """Example keyed processor using value, list and map state.

    Per reading it emits the previous reading (value state), the last three
    readings including this one (list state) and how often this level has
    been seen so far (map state). Null readings pass with unchanged state.
    ``merge`` combines the state after an earlier stretch of rows with the
    state of a later stretch, which lets the batch form scan a busy key in
    parallel chunks.
    """

    schema = "offset long, id string, prev_vc int, recent array<int>, level_seen long"

    def initial(self) -> dict:
        return {"prev": None, "recent": [], "levels": {}}

    def process(self, key, row, state: dict):
        vc = row["vc"]
        if vc is None or pd.isna(vc):
            return [(row["offset"], key, state["prev"], list(state["recent"]), 0)]
        vc = int(vc)
        prev = state["prev"]
        state["prev"] = vc
        state["recent"] = (state["recent"] + [vc])[-3:]
        level = str(vc)
        state["levels"][level] = state["levels"].get(level, 0) + 1
        return [(row["offset"], key, prev, list(state["recent"]), state["levels"][level])]

    def merge(self, earlier: dict, later: dict) -> dict:
        levels = dict(earlier["levels"])
        for level, n in later["levels"].items():
            levels[level] = levels.get(level, 0) + n
        return {"prev": later["prev"] if later["prev"] is not None else earlier["prev"],
                "recent": (earlier["recent"] + later["recent"])[-3:], "levels": levels}


def keyed_process(df: DataFrame, key: str, order, processor, chunk_seconds: int = 3600) -> DataFrame:
    """Run ``processor.process(key, row, state)`` over each key's rows in ``order``.

    With a ``merge`` method the key is scanned in parallel chunks of
    ``chunk_seconds`` of the first order column: each (key, chunk) is folded to
    a summary state, summaries of earlier chunks are merged per key (one row
    per chunk), and each chunk is replayed from its prefix state, so no key's
    rows meet in one task. Without ``merge``, each key's rows stream through
    one task in order from sorted partitions, with only its state in memory.
    """
    import json

    order = list(order)
    names = [f.strip().split()[0] for f in processor.schema.split(",")]
    class Replay:
        """Feeds rows to the processor in order; the state starts fresh, or from a prefix, per segment."""

        def __init__(self, start):
            self.start, self.state = start, None

        def feed(self, pdf: pd.DataFrame) -> pd.DataFrame:
            out = []
            for rec in pdf.to_dict("records"):
                if rec["_reset"]:
                    self.state = self.start(rec)
                out.extend(processor.process(rec[key], rec, self.state))
            return pd.DataFrame(out, columns=names)

        def finish(self) -> None:
            return None

    if not hasattr(processor, "merge"):
        staged = df.withColumn(sequential.SEGMENT, F.struct(*[F.lit(0).alias(o) for o in order]))
        return sequential.run_by_segment(staged, [key], order, lambda: Replay(lambda rec: processor.initial()),
                                         processor.schema)

    chunked = df.withColumn("_chunk", F.floor(F.col(order[0]) / chunk_seconds))
    seg = F.struct(F.col("_chunk").alias(order[0]), *[F.lit(0).alias(o) for o in order[1:]])
    staged = chunked.withColumn(sequential.SEGMENT, seg)

    class Summarise:
        """Folds each (key, chunk) to its final state, emitted when the chunk ends."""

        def __init__(self):
            self.state, self.current = None, None

        def _emit(self, out: list) -> None:
            if self.state is not None:
                out.append((self.current[0], self.current[1], json.dumps(self.state)))

        def feed(self, pdf: pd.DataFrame) -> pd.DataFrame:
            out: list = []
            for rec in pdf.to_dict("records"):
                if rec["_reset"]:
                    self._emit(out)
                    self.state, self.current = processor.initial(), (rec[key], int(rec["_chunk"]))
                processor.process(rec[key], rec, self.state)
            return pd.DataFrame(out, columns=[key, "_chunk", "_state"])

        def finish(self) -> pd.DataFrame:
            out: list = []
            self._emit(out)
            self.state = None
            return pd.DataFrame(out, columns=[key, "_chunk", "_state"])

    key_type = dict(df.dtypes)[key]
    summaries = sequential.run_by_segment(staged, [key], order, Summarise,
                                          f"{key} {key_type}, _chunk long, _state string")

    def prefixes(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk")
        acc, out = processor.initial(), []
        for k, c, st in zip(pdf[key].tolist(), pdf["_chunk"].tolist(), pdf["_state"].tolist()):
            out.append((k, c, json.dumps(acc)))
            acc = processor.merge(acc, json.loads(st))
        return pd.DataFrame(out, columns=[key, "_chunk", "_prefix"])

    prefix = summaries.groupBy(key).applyInPandas(prefixes, f"{key} {key_type}, _chunk long, _prefix string")
    rows = staged.join(prefix, [key, "_chunk"])
    return sequential.run_by_segment(rows, [key], order, lambda: Replay(lambda rec: json.loads(rec["_prefix"])),
                                     processor.schema)


def keyed_process_custom(spark, root):
    """User code with per-sensor value, list and map state over the readings."""
    return keyed_process(_readings(spark, root), "id", ORDER, LevelTracker())


# ------------------------------------------------------------ text lines

SENSOR_LINE_FIELDS = [("id", "string", False), ("ts", "bigint", False), ("vc", "int", True)]


def parse_sensor_lines(lines: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(readings, quarantined) from ``id,ts,vc`` lines; other columns (such as offset) carry along."""
    from eventweave.sources.files import parse_delimited

    return parse_delimited(lines, col, SENSOR_LINE_FIELDS, ",")


# ---------------------------------------------------- reference SQL (DuckDB)

_W = 'WINDOW w AS (PARTITION BY id ORDER BY ts, "offset" ROWS UNBOUNDED PRECEDING)'

SENSOR_RUNNING_SUM_SQL = f'SELECT "offset", id, ts, sum(vc) OVER w::BIGINT AS vc_sum FROM sensor_readings {_W}'
SENSOR_RUNNING_AVG_SQL = f'SELECT "offset", id, avg(vc) OVER w AS vc_avg FROM sensor_readings {_W}'
SENSOR_RUNNING_MAX_SQL = f'''SELECT "offset", id, first_value(ts) OVER w AS ts, max(vc) OVER w AS vc_max
FROM sensor_readings {_W}'''
SENSOR_RUNNING_REDUCE_SQL = f'SELECT "offset", id, ts, max(vc) OVER w AS vc_max FROM sensor_readings {_W}'
SENSOR_RUNNING_MAX_BY_SQL = f'''
WITH m AS (SELECT "offset", id, max({{'vc': vc, 'ts': ts, 'o': "offset"}}) FILTER (WHERE vc IS NOT NULL) OVER w AS s
           FROM sensor_readings {_W})
SELECT "offset", id, s.o AS max_offset, s.ts AS max_ts, s.vc AS max_vc FROM m'''
SENSOR_CUMSUM_ARRIVAL_SQL = '''SELECT "offset", id,
  sum(vc) OVER (PARTITION BY id ORDER BY "offset" ROWS UNBOUNDED PRECEDING)::BIGINT AS vc_sum FROM sensor_readings'''
SENSOR_RUNNING_COUNT_SQL = 'SELECT "offset", row_number() OVER (ORDER BY "offset") AS n FROM sensor_readings'
SENSOR_CHANGELOG_AGG_SQL = f'''
WITH r AS (SELECT "offset", id, vc, count(*) OVER w AS cnt, sum(vc) OVER w AS s, count(vc) OVER w AS nn
           FROM sensor_readings {_W})
SELECT "offset", '+' AS op, id, cnt, s::BIGINT AS vc_sum FROM r
UNION ALL
SELECT "offset", '-', id, cnt - 1,
       (CASE WHEN vc IS NULL THEN s WHEN nn > 1 THEN s - vc END)::BIGINT FROM r WHERE cnt > 1'''
SENSOR_OVER_ROWS_SQL = '''SELECT "offset", id, sum(vc) OVER w::BIGINT AS vc_sum, count(vc) OVER w AS vc_cnt
FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY ts, "offset" ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)'''
SENSOR_OVER_EVENT_TIME_SQL = '''SELECT "offset", id, ts,
  count(*) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM sensor_readings'''
SENSOR_COUNT_TUMBLING_SQL = f'''
WITH r AS (SELECT *, row_number() OVER w AS rn FROM sensor_readings {_W})
SELECT id, (rn - 1) // 5 AS group_no, arg_min("offset", rn) AS first_offset, arg_max("offset", rn) AS last_offset,
       sum(vc)::BIGINT AS vc_sum
FROM r GROUP BY id, (rn - 1) // 5 HAVING count(*) = 5'''
SENSOR_COUNT_SLIDING_SQL = '''
WITH r AS (SELECT id, row_number() OVER w AS rn, count(*) OVER w5 AS readings, sum(vc) OVER w5 AS s
           FROM sensor_readings
           WINDOW w AS (PARTITION BY id ORDER BY ts, "offset"),
                  w5 AS (PARTITION BY id ORDER BY ts, "offset" ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT id, rn AS row_no, readings, s::BIGINT AS vc_sum FROM r WHERE rn % 2 = 0'''
SENSOR_TUMBLING_SUM_SQL = '''
SELECT id, make_timestamp(w * 5000000) AS window_start, make_timestamp((w + 1) * 5000000) AS window_end,
       count(*) AS readings, sum(vc)::BIGINT AS vc_sum
FROM (SELECT id, vc, floor(ts / 5)::BIGINT AS w FROM sensor_readings) GROUP BY id, w'''
SENSOR_SLIDING_SUM_SQL = '''
WITH x AS (SELECT id, vc, (floor(ts / 2)::BIGINT - k) * 2 AS ws FROM sensor_readings, range(0, 3) t(k))
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 6) * 1000000) AS window_end,
       count(*) AS readings, sum(vc)::BIGINT AS vc_sum FROM x GROUP BY id, ws'''
SENSOR_SESSIONS_SQL = '''
WITH a AS (SELECT id, ts, vc, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) <= 5 THEN 0 ELSE 1 END AS new
           FROM sensor_readings),
b AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY ts, new DESC ROWS UNBOUNDED PRECEDING) AS sid FROM a)
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp((max(ts) + 5) * 1000000) AS session_end,
       count(*) AS readings, sum(vc)::BIGINT AS vc_sum FROM b GROUP BY id, sid'''
SENSOR_LATE_ROWS_WINDOW_SQL = '''
WITH m AS (SELECT "offset", id, ts, max(ts) OVER (ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM sensor_readings)
SELECT "offset", id, make_timestamp(floor(ts / 5)::BIGINT * 5000000) AS window_start,
       CASE WHEN m IS NULL OR floor(ts / 5) * 5 + 5 > m - 2 THEN 'on_time'
            WHEN floor(ts / 5) * 5 + 5 + 3 > m - 2 THEN 'late_accepted' ELSE 'too_late' END AS class
FROM m'''
SENSOR_JUMP_ALERTS_SQL = '''
WITH r AS (SELECT "offset", id, ts, vc, lag(vc) OVER (PARTITION BY id ORDER BY ts, "offset") AS prev_vc
           FROM sensor_readings WHERE vc IS NOT NULL)
SELECT "offset", id, ts, vc, prev_vc FROM r WHERE abs(vc - prev_vc) > 10'''
SENSOR_TIMER_EVENTS_SQL = '''
SELECT 'row' AS kind, id, ts, vc, "offset" FROM sensor_readings
UNION ALL
SELECT DISTINCT 'timer', id, ts + 5, NULL::INTEGER, NULL::BIGINT FROM sensor_readings'''
SENSOR_SPLIT_ROUTES_SQL = '''
SELECT "offset", CASE WHEN vc IS NULL THEN 'invalid' WHEN vc >= 30 THEN 'main' ELSE 'side' END AS route, id,
       CASE WHEN vc >= 30 THEN ts END AS ts, vc FROM sensor_readings'''
SENSOR_FILTERED_AGGREGATE_SQL = '''
SELECT id, count(*) AS cnt, sum(vc)::BIGINT AS vc_sum FROM sensor_readings WHERE vc > 20 GROUP BY id'''
SENSOR_LATEST_UPSERT_SQL = '''
WITH l AS (SELECT id, arg_max({'ts': ts, 'vc': vc, 'o': "offset"}, (ts, "offset")) AS r
           FROM sensor_readings GROUP BY id)
SELECT id, r.ts AS ts, r.vc AS vc, r.o AS "offset" FROM l'''
SENSOR_VC_SUM_DOCUMENTS_SQL = '''
SELECT id AS doc_id, sum(vc)::BIGINT AS vc_sum, count(*) AS cnt FROM sensor_readings GROUP BY id'''
SENSOR_TOP2_SQL = '''
WITH r AS (SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS rk
           FROM sensor_readings WHERE vc IS NOT NULL)
SELECT id, rk::INTEGER AS rank, 'Top' || rk::VARCHAR AS label, vc FROM r WHERE rk <= 2'''
SENSOR_DISTINCT_VALUES_SQL = '''
SELECT arg_min("offset", (ts, "offset")) AS "offset", id, min(ts) AS ts, vc FROM sensor_readings GROUP BY id, vc'''
SENSOR_DEDUP_KEY_TIME_SQL = '''
WITH f AS (SELECT id, ts, arg_min({'vc': vc, 'o': "offset"}, "offset") AS r FROM sensor_readings GROUP BY id, ts)
SELECT id, ts, r.vc AS vc, r.o AS "offset" FROM f'''
SENSOR_ID_LENGTH_UDF_SQL = 'SELECT "offset", id, length(id)::INTEGER AS id_length FROM sensor_readings'
SENSOR_ID_PARTS_UDTF_SQL = '''
SELECT "offset", id, (generate_subscripts(string_split(id, '_'), 1) - 1)::INTEGER AS pos,
       unnest(string_split(id, '_')) AS part FROM sensor_readings'''
SENSOR_MEAN_UDAF_SQL = 'SELECT id, avg(vc) AS vc_avg FROM sensor_readings GROUP BY id'
SENSOR_WINDOW_APPLY_SQL = '''
SELECT id, make_timestamp(w * 5000000) AS window_start, make_timestamp((w + 1) * 5000000) AS window_end,
       count(*) AS readings, coalesce(list_sort(list(vc) FILTER (WHERE vc IS NOT NULL)), []::INTEGER[]) AS vcs
FROM (SELECT id, vc, floor(ts / 5)::BIGINT AS w FROM sensor_readings) GROUP BY id, w'''
SENSOR_READINGS_TO_JSON_SQL = '''
SELECT "offset", CASE WHEN vc IS NULL THEN json_object('id', id, 'ts', ts)
                      ELSE json_object('id', id, 'ts', ts, 'vc', vc) END::VARCHAR AS value FROM sensor_readings'''
SENSOR_SQL_FILTER_TO_JSON_SQL = SENSOR_READINGS_TO_JSON_SQL + " WHERE id = 'ws_hub'"

APPLY_CONTROL_LABELS_SQL = '''
WITH u AS (SELECT "offset", id, ts, vc, 1 AS kind, NULL::VARCHAR AS sw FROM sensor_readings WHERE id <> 'ws_hub'
           UNION ALL
           SELECT "offset", NULL, ts, NULL, 0, (((vc % 3) + 3) % 3)::VARCHAR FROM sensor_readings WHERE id = 'ws_hub'),
s AS (SELECT *, max(CASE WHEN kind = 0 THEN {'ts': ts, 'o': "offset", 'sw': sw} END)
                  OVER (ORDER BY ts, kind, "offset" ROWS UNBOUNDED PRECEDING) AS latest FROM u)
SELECT "offset", id, ts, vc, latest.sw AS switch,
       CASE latest.sw WHEN '1' THEN 'case_1' WHEN '2' THEN 'case_2' ELSE 'default' END AS label
FROM s WHERE kind = 1'''
_ARRIVAL = 'WITH a AS (SELECT id, max(ts) OVER (ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS arr FROM sensor_readings)'
ARRIVAL_TUMBLING_COUNTS_SQL = _ARRIVAL + '''
SELECT id, make_timestamp(floor(arr / 5)::BIGINT * 5000000) AS window_start, count(*) AS readings
FROM a GROUP BY id, floor(arr / 5)::BIGINT'''
ARRIVAL_SLIDING_COUNTS_SQL = _ARRIVAL + ''',
x AS (SELECT id, (floor(arr / 2)::BIGINT - k) * 2 AS ws FROM a, range(0, 3) t(k))
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 6) * 1000000) AS window_end,
       count(*) AS readings FROM x GROUP BY id, ws'''
ARRIVAL_SESSIONS_SQL = _ARRIVAL + ''',
b AS (SELECT id, arr, CASE WHEN arr - lag(arr) OVER (PARTITION BY id ORDER BY arr) <= 5 THEN 0 ELSE 1 END AS new FROM a),
c AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY arr, new DESC ROWS UNBOUNDED PRECEDING) AS sid FROM b)
SELECT id, make_timestamp(min(arr) * 1000000) AS session_start, make_timestamp((max(arr) + 5) * 1000000) AS session_end,
       count(*) AS readings FROM c GROUP BY id, sid'''
CUSTOM_PARTITIONED_SOURCE_SQL = 'SELECT id, ts, vc, "offset" FROM sensor_readings'
KEYED_PROCESS_CUSTOM_SQL = '''
SELECT "offset", id,
       last_value(vc IGNORE NULLS) OVER (PARTITION BY id ORDER BY ts, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_vc,
       coalesce(list_slice(list(vc) FILTER (WHERE vc IS NOT NULL) OVER (PARTITION BY id ORDER BY ts, "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -3, -1), []::INTEGER[]) AS recent,
       CASE WHEN vc IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY id, vc ORDER BY ts, "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS level_seen
FROM sensor_readings'''
SENSOR_RUNNING_TOP3_SQL = f'''
SELECT "offset", id,
       coalesce(list_slice(list_reverse_sort(list(vc) FILTER (WHERE vc IS NOT NULL) OVER w), 1, 3), []::INTEGER[]) AS top3
FROM sensor_readings {_W}'''
