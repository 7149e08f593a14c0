"""Honest ad clicks passed on from a live stream, with an alert at a user's daily cap on one ad."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave import session
from eventweave.functions.timecols import local_day
from eventweave.sinks.versioned import VersionedTable
from eventweave.streaming import replay

# The day comes first, so that rows sorted for ranking are also in the order of the table's folders.
KEYS = {"day": "date", "user_id": "long", "ad_id": "long"}


class ClickGuard:
    """The clicks that count towards the cap per user, ad and local day, up to the one that reaches it.

    Clicks are ranked by time, then province and city. If an earlier one arrives late, the
    ranks move up and the alert moves with them. No more than ``cap`` clicks are kept per
    user, ad and day, and a batch reads those of its own days only.
    """

    def __init__(self, spark: SparkSession, folder: str, cap: int = 100, zone: str = "+08:00"):
        self.spark, self.folder, self.cap, self.zone = session.prepare(spark), folder, cap, zone
        self.table = VersionedTable(spark, f"{folder}/clicks", KEYS, "province string, city string, ts long, place int",
                                    "day")

    def step(self, batch: DataFrame, number: int) -> None:
        clicks = session.cut_lineage(batch.select("user_id", "ad_id", local_day("ts", self.zone).alias("day"),
                                                  "province", "city", "ts"))
        days = [r[0] for r in clicks.select("day").distinct().collect()]
        known = self.table.read(before=number).where(F.col("day").isin(days)).drop("place") \
            .join(clicks.select(*KEYS).distinct(), list(KEYS), "left_semi")
        order = Window.partitionBy(*KEYS).orderBy("ts", F.asc_nulls_first("province"), F.asc_nulls_first("city"))
        ranked = known.unionByName(clicks).withColumn("place", F.row_number().over(order)).where(F.col("place") <= self.cap)
        self.table.put(ranked, number)

    def update(self, clicks: DataFrame) -> DataFrame:
        """Take in what is new in a stream; returns passing clicks and alerts."""
        replay.run_available(clicks, f"{self.folder}/checkpoint", self.step)
        kind = F.when(F.col("place") < self.cap, F.lit("pass")).otherwise(F.lit("alert"))
        return self.table.read().select(kind.alias("kind"), "user_id", "ad_id", "province", "city", "ts", "day")


def ad_click_guard_stream(spark: SparkSession, root: str) -> DataFrame:
    """The first 99 clicks per user, ad and local day, and an alert for the hundredth."""
    session.prepare(spark)
    guard = ClickGuard(spark, session.scratch_path(spark, "click-guard"))
    return guard.update(replay.table_stream(spark, root, "ad_click_log"))


AD_CLICK_GUARD_STREAM_SQL = """
WITH c AS (SELECT *, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) AS day FROM ad_click_log),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day
                                   ORDER BY ts, province NULLS FIRST, city NULLS FIRST) AS place FROM c)
SELECT CASE WHEN place < 100 THEN 'pass' ELSE 'alert' END AS kind, user_id, ad_id, province, city, ts, day
FROM r WHERE place <= 100
"""
