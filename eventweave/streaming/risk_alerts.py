"""One live alert stream for the risk desk, from ad clicks, logins and orders.

Every rule keeps its own state and its own alerts, so none affects another. Rows may be
late by their time; if one changes what a rule has found before, its alerts are replaced.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave import session
from eventweave.functions.text import normalized
from eventweave.plans import ads, logins, payments
from eventweave.sinks.versioned import VersionedTable
from eventweave.streaming import replay
from eventweave.streaming.carried import CarriedStream
from eventweave.streaming.click_guard import ClickGuard
from eventweave.streaming.stateful import ROCKSDB


class FailurePairs:
    """A failed login right after another of the same user, at most ``within`` seconds apart either way."""

    output = "user_id long, prev_ts long, ts long"

    def __init__(self, within: int = 2):
        self.within = within

    def initial(self) -> dict:
        return {"ts": None, "failed": False}

    def merge(self, earlier: dict, later: dict) -> dict:
        return earlier if later["ts"] is None else later

    def step(self, key: int, state: dict, rows: pd.DataFrame) -> list[tuple]:
        given = []
        for ts, failed in zip(rows["ts"].tolist(), rows["failed"].tolist()):
            if failed and state["failed"] and abs(ts - state["ts"]) <= self.within:
                given.append((key, state["ts"], ts))
            state.update(ts=ts, failed=bool(failed))
        return given

    def finish(self, key: int, state: dict) -> list[tuple]:
        return []


class FailureRuns:
    """Two failed logins of a user that follow each other in time, less than ``within`` seconds apart.

    A user's time is cut into cells of a minute. A batch finds the matches anew for the cells
    that its logins reach, from the logins of the same hours.
    """

    cell, hour = 60, 3600

    def __init__(self, spark: SparkSession, folder: str, within: int = 5):
        self.within = within
        self.logins = VersionedTable(spark, f"{folder}/logins", {"offset": "long", "hour": "long"},
                                     "user_id long, ts long, failed boolean", "hour")
        self.table = VersionedTable(spark, f"{folder}/runs", {"user_id": "long", "cell": "long"},
                                    "start_ts long, alert_ts long")

    def _cells(self, rows: DataFrame) -> DataFrame:
        """Each login in its own cell, and in the one before if it may complete a match there."""
        own, before = F.floor(F.col("ts") / self.cell), F.floor((F.col("ts") - self.within) / self.cell)
        return rows.withColumn("cell", F.explode(F.array_distinct(F.array(own, before))))

    def step(self, batch: DataFrame, number: int) -> None:
        self.logins.put(batch.withColumn("hour", F.floor(F.col("ts") / self.hour)), number)
        touched = session.cut_lineage(self._cells(batch).select("user_id", "cell").distinct())
        ends = F.array(*[F.floor((F.col("cell") + k) * self.cell / self.hour) for k in (0, 1)])
        hours = [r[0] for r in touched.select(F.explode(ends)).distinct().collect()]
        known = self.logins.read(before=number + 1).where(F.col("hour").isin(hours)).drop("hour")
        after = Window.partitionBy("user_id", "cell").orderBy("ts", "offset")
        matches = self._cells(known).join(touched, ["user_id", "cell"], "left_semi") \
            .withColumn("next", F.lead(F.struct("ts", "failed")).over(after)) \
            .where(F.col("failed") & F.col("next.failed") & (F.col("next.ts") - F.col("ts") < self.within)
                   & (F.floor(F.col("ts") / self.cell) == F.col("cell"))) \
            .select("user_id", "cell", F.col("ts").alias("start_ts"), F.col("next.ts").alias("alert_ts"))
        # A cell without a match is written too, as it may have had one.
        self.table.put(matches.unionByName(touched, allowMissingColumns=True), number)

    def read(self) -> DataFrame:
        return self.table.read().where("start_ts IS NOT NULL")


class UnpaidOrders:
    """Orders without a payment from their creation until ``within`` seconds after it."""

    def __init__(self, spark: SparkSession, folder: str, within: int = 900):
        self.within = within
        self.table = VersionedTable(spark, f"{folder}/unpaid", {"order_id": "long"}, "start_ts long, alert_ts long")

    @staticmethod
    def by_order(events: DataFrame) -> DataFrame:
        """The creations and payments of every order that a batch touches (``update`` mode)."""
        return events.where("event_type IN ('create', 'pay')").groupBy("order_id").agg(
            F.collect_list(F.when(F.col("event_type") == "create", F.col("ts"))).alias("created"),
            F.collect_set(F.when(F.col("event_type") == "pay", F.col("ts"))).alias("paid"))

    def step(self, touched: DataFrame, number: int) -> None:
        unpaid = F.filter("created", lambda c: ~F.exists("paid", lambda p: (p >= c) & (p < c + self.within)))
        # An order with nothing unpaid is written too, as it may have had an alert.
        self.table.put(touched.select("order_id", F.explode_outer(unpaid).alias("start_ts"))
                       .withColumn("alert_ts", F.col("start_ts") + self.within), number)

    def read(self, clock: int | None) -> DataFrame:
        """Alerts whose time is up by ``clock``, or all at the end of the input."""
        rows = self.table.read().where("start_ts IS NOT NULL")
        return rows if clock is None else rows.where(F.col("alert_ts") <= clock)


class RiskDesk:
    """All rules over the three logs, kept in ``folder``; logins are read in the order of their offsets."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = session.prepare(spark), folder
        self.guard = ClickGuard(spark, f"{folder}/clicks")
        self.pairs = CarriedStream(spark, f"{folder}/pairs", "user_id", "long", ["offset"], FailurePairs())
        self.runs = FailureRuns(spark, folder)
        self.unpaid = UnpaidOrders(spark, folder)

    def update(self, clicks: DataFrame, attempts: DataFrame, events: DataFrame, clock: int | None = None) -> DataFrame:
        """Take in what is new in each log; returns every alert due by ``clock``, or by the end of the input."""
        failed = F.coalesce(normalized("event_type") == "fail", F.lit(False))
        attempts = attempts.select("user_id", "ts", "offset", failed.alias("failed"))
        self.spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        capped = self.guard.update(clicks).where("kind = 'alert'")
        pairs = self.pairs.update(attempts)
        replay.run_available(attempts, f"{self.folder}/runs-checkpoint", self.runs.step)
        replay.run_available(self.unpaid.by_order(events), f"{self.folder}/unpaid-checkpoint", self.unpaid.step, "update")

        def alerts(rule: str, rows: DataFrame, subject: str, start: str, at: str) -> DataFrame:
            return rows.select(F.lit(rule).alias("rule"), F.col(subject).alias("subject_id"),
                               F.expr(start).cast("long").alias("start_ts"), F.col(at).alias("alert_ts"))

        return alerts("ad_cap", capped, "user_id", "NULL", "ts") \
            .unionByName(alerts("login_pair", pairs, "user_id", "prev_ts", "ts")) \
            .unionByName(alerts("login_run", self.runs.read(), "user_id", "start_ts", "alert_ts")) \
            .unionByName(alerts("order_unpaid", self.unpaid.read(clock), "order_id", "start_ts", "alert_ts"))


def risk_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every alert that ad clicks, logins and orders give rise to."""
    session.prepare(spark)
    desk = RiskDesk(spark, session.scratch_path(spark, "risk-desk"))
    return desk.update(*[replay.table_stream(spark, root, name) for name in ("ad_click_log", "login_log", "order_log")])


RISK_ALERTS_STREAM_SQL = f"""
SELECT 'ad_cap' AS rule, user_id AS subject_id, NULL::BIGINT AS start_ts, alert_ts FROM ({ads.AD_CLICK_FRAUD_FILTER_SQL})
UNION ALL SELECT 'login_pair', user_id, prev_ts, ts FROM ({logins.LOGIN_FAIL_PAIRS_SQL})
UNION ALL SELECT 'login_run', user_id, first_ts, second_ts FROM ({logins.LOGIN_FAIL_CONSECUTIVE_SQL})
UNION ALL SELECT 'order_unpaid', order_id, create_ts, timeout_ts FROM ({payments.ORDER_PAY_FOLLOWED_BY_SQL})
WHERE status = 'timeout'
"""
