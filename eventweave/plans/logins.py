"""Failed-login detection over ``login_log``.

Rows are ``(user_id, ip, event_type, ts, offset)``; ``offset`` is the arrival
position. A failure is ``event_type`` trimmed and lower-cased equal to
``fail``; anything else, null included, counts as a success.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave import session
from eventweave.functions.text import normalized
from eventweave.operators import scan, sequential
from eventweave.sources.tables import read_table


def _flagged(df: DataFrame) -> DataFrame:
    return df.withColumn("fail", F.coalesce(normalized("event_type") == "fail", F.lit(False)))


def fail_pairs(logins: DataFrame, gap: int = 2) -> DataFrame:
    """Failures that directly follow a failure of the same user in arrival order, ``|dt| <= gap``."""
    rows = _flagged(logins.select("user_id", "event_type", "ts", "offset"))
    rows = scan.previous(rows, ["user_id"], ["offset"], scan.block_chunk("offset"), ["fail", "ts"])
    hit = (F.col("fail") & F.col("prev.fail") & (F.abs(F.col("ts") - F.col("prev.ts")) <= gap))
    return rows.where(hit).select("offset", "user_id", F.col("prev.ts").alias("prev_ts"), "ts")


def login_fail_pairs(spark: SparkSession, root: str) -> DataFrame:
    """A failed login right after another failure of the user, within two seconds."""
    session.prepare(spark)
    return fail_pairs(read_table(spark, root, "login_log"))


_FAIL_SQL = "coalesce(lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) = 'fail', false)"

LOGIN_FAIL_PAIRS_SQL = f"""
WITH r AS (SELECT user_id, ts, "offset", {_FAIL_SQL} AS fail,
                  lag({_FAIL_SQL}) OVER (PARTITION BY user_id ORDER BY "offset") AS pfail,
                  lag(ts) OVER (PARTITION BY user_id ORDER BY "offset") AS pts
           FROM login_log)
SELECT "offset", user_id, pts AS prev_ts, ts FROM r WHERE fail AND pfail AND abs(ts - pts) <= 2
"""


def consecutive_fails(logins: DataFrame, within: int = 5) -> DataFrame:
    """Adjacent failures in event-time order (ts, then offset) less than ``within`` apart.

    Every adjacent pair is its own match, so a run of three gives two.
    """
    rows = _flagged(logins.select("user_id", "event_type", "ts", "offset"))
    rows = scan.previous(rows, ["user_id"], ["ts", "offset"], scan.hour_chunk("ts"), ["fail", "ts", "offset"])
    hit = F.col("fail") & F.col("prev.fail") & (F.col("ts") - F.col("prev.ts") < within)
    return rows.where(hit).select(
        F.col("prev.offset").alias("first_offset"), "user_id", F.col("offset").alias("second_offset"),
        F.col("prev.ts").alias("first_ts"), F.col("ts").alias("second_ts"))


def login_fail_consecutive(spark: SparkSession, root: str) -> DataFrame:
    """Two adjacent failed logins of a user less than five seconds apart."""
    session.prepare(spark)
    return consecutive_fails(read_table(spark, root, "login_log"))


LOGIN_FAIL_CONSECUTIVE_SQL = f"""
WITH r AS (SELECT user_id, ts, "offset", {_FAIL_SQL} AS fail,
                  lag({_FAIL_SQL}) OVER w AS pfail, lag(ts) OVER w AS pts, lag("offset") OVER w AS poff
           FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY ts, "offset"))
SELECT poff AS first_offset, user_id, "offset" AS second_offset, pts AS first_ts, ts AS second_ts
FROM r WHERE fail AND pfail AND ts - pts < 5
"""

BURST_SCHEMA = "user_id long, first_ts long, last_ts long, fails long"


class _BurstRunner:
    """Replays failure periods row by row; state survives between batches of one partition."""

    def __init__(self, horizon: int, min_count: int):
        self.horizon, self.min_count = horizon, min_count
        self.open, self.first, self.last, self.count, self.user = False, 0, 0, 0, 0

    def _close(self, out: list) -> None:
        if self.open and self.count >= self.min_count:
            out.append((self.user, self.first, self.last, self.count))
        self.open = False

    def feed(self, pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        rows = zip(pdf["_reset"].tolist(), pdf["user_id"].tolist(), pdf["ts"].tolist(), pdf["fail"].tolist())
        for reset, uid, ts, fail in rows:
            if reset:
                self._close(out)
                self.user = uid
            if self.open:
                if ts <= self.first + self.horizon:
                    if fail:
                        self.count, self.last = self.count + 1, ts
                    else:
                        self.open = False
                    continue
                self._close(out)
            if fail:
                self.open, self.first, self.last, self.count = True, ts, ts, 1
        return pd.DataFrame(out, columns=["user_id", "first_ts", "last_ts", "fails"])

    def finish(self) -> pd.DataFrame:
        out: list = []
        self._close(out)
        return pd.DataFrame(out, columns=["user_id", "first_ts", "last_ts", "fails"])


def fail_bursts(logins: DataFrame, horizon: int = 2, min_count: int = 2) -> DataFrame:
    """Failure periods of ``horizon`` seconds holding at least ``min_count`` failures.

    A failure opens a period at its ts; failures up to ``first + horizon``
    join it; a success inside closes it silently; the first later row closes
    it and reports it when it is big enough. State resets after every success
    and at every gap longer than ``horizon``, so those rows split the
    segments that are replayed in order.
    """
    rows = _flagged(logins.select("user_id", "event_type", "ts", "offset")).drop("event_type")
    tagged = sequential.segments(
        rows, ["user_id"], ["ts", "offset"], scan.hour_chunk("ts"), ["fail", "ts"],
        lambda prev: (~prev["fail"]) | (F.col("ts") - prev["ts"] > horizon))
    return sequential.run_by_segment(tagged, ["user_id"], ["ts", "offset"],
                                     lambda: _BurstRunner(horizon, min_count), BURST_SCHEMA)


def login_fail_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Two-second failure periods with at least two failed logins."""
    session.prepare(spark)
    return fail_bursts(read_table(spark, root, "login_log"))


def fail_runs(logins: DataFrame, times: int = 3, within: int = 5) -> DataFrame:
    """Runs of ``times`` adjacent failures of a user (event-time order) spanning less than ``within`` seconds."""
    from eventweave.operators import patterns

    rows = _flagged(logins.select("user_id", "event_type", "ts", "offset"))
    return patterns.consecutive(rows, ["user_id"], ["ts", "offset"], scan.hour_chunk("ts"), F.col("fail"),
                                times, within)


def login_fail_runs_of_three(spark: SparkSession, root: str) -> DataFrame:
    """Three adjacent failed logins of a user within less than five seconds; matches may overlap."""
    session.prepare(spark)
    return fail_runs(read_table(spark, root, "login_log"))


LOGIN_FAIL_RUNS_OF_THREE_SQL = f"""
WITH r AS (SELECT user_id, ts, "offset", {_FAIL_SQL} AS fail,
                  lag({_FAIL_SQL}, 1) OVER w AS f1, lag({_FAIL_SQL}, 2) OVER w AS f2,
                  lag(ts, 2) OVER w AS t2, lag("offset", 2) OVER w AS o2
           FROM login_log WINDOW w AS (PARTITION BY user_id ORDER BY ts, "offset"))
SELECT user_id, o2 AS first_offset, "offset" AS last_offset, t2 AS first_ts, ts AS last_ts
FROM r WHERE fail AND f1 AND f2 AND ts - t2 < 5
"""
