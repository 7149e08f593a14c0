"""Ad-click analytics over ``ad_click_log`` and marketing counts over ``marketing_log``.

Clicks are ``(user_id, ad_id, province, city, ts)`` with ``ts`` in epoch
seconds. Business days are local calendar days at UTC+08:00. ``province`` is
dirty (upper case, leading spaces), so grouping and joining use it trimmed
and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave import session
from eventweave.functions.text import normalized
from eventweave.functions.timecols import local_day, local_text
from eventweave.operators import windows
from eventweave.sources.tables import read_table

BUSINESS_TZ = "+08:00"
GROUP = ["user_id", "ad_id", "day"]


def _with_day(df: DataFrame, tz: str) -> DataFrame:
    return df.withColumn("day", local_day("ts", tz))


def fraud_alerts(clicks: DataFrame, limit: int = 100, tz: str = BUSINESS_TZ) -> DataFrame:
    """One alert per (user, ad, local day) that reaches ``limit`` clicks.

    Columns: user_id, ad_id, day, alert_ts (time of the ``limit``-th click),
    clicks (the day's total), before (clicks in earlier seconds than
    alert_ts). Clicks are first counted per second, so the ordered pass per
    group reads at most one row per second of the day, however many clicks a
    single user fires at one ad.
    """
    per_sec = _with_day(clicks, tz).groupBy(*GROUP, "ts").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*GROUP).orderBy("ts")
    per_sec = per_sec.withColumns({
        "_cum": F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "clicks": F.sum("_n").over(Window.partitionBy(*GROUP)),
    })
    hit = per_sec.where((F.col("_cum") >= limit) & (F.col("_cum") - F.col("_n") < limit))
    return hit.select(*GROUP, F.col("ts").alias("alert_ts"), F.col("clicks").cast("bigint"),
                      (F.col("_cum") - F.col("_n")).alias("before"))


def passing_clicks(clicks: DataFrame, limit: int = 100, tz: str = BUSINESS_TZ) -> DataFrame:
    """The main output of the fraud filter: clicks 1 .. limit-1 of each (user, ad, day).

    Clicks are ordered by ts, then province, then city (nulls first). Only
    clicks in the very second of the alert need that full order; every other
    click passes or drops by comparing its ts with the alert time, so the
    big side is never ranked as a whole. Adds a ``day`` column.
    """
    alerts = fraud_alerts(clicks, limit, tz).select(*GROUP, "alert_ts", "before")
    tagged = _with_day(clicks, tz).join(alerts, GROUP, "left")
    clear = tagged.where(F.col("alert_ts").isNull() | (F.col("ts") < F.col("alert_ts")))
    edge = tagged.where(F.col("ts") == F.col("alert_ts"))
    w = Window.partitionBy(*GROUP, "ts").orderBy(F.col("province").asc_nulls_first(),
                                                 F.col("city").asc_nulls_first())
    edge = edge.withColumn("_r", F.row_number().over(w)) \
        .where(F.col("before") + F.col("_r") < limit).drop("_r")
    return clear.unionByName(edge).drop("alert_ts", "before")


def ad_click_fraud_filter(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for users who click one ad 100 times in a local day (the side output)."""
    session.prepare(spark)
    return fraud_alerts(read_table(spark, root, "ad_click_log")).drop("before")


_CLICK_RANK_SQL = """
c AS (SELECT user_id, ad_id, CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) AS day,
             ts, province, city FROM ad_click_log),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, day
                  ORDER BY ts, province NULLS FIRST, city NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY user_id, ad_id, day) AS clicks FROM c)"""

AD_CLICK_FRAUD_FILTER_SQL = "WITH" + _CLICK_RANK_SQL + """
SELECT user_id, ad_id, day, ts AS alert_ts, clicks FROM r WHERE rn = 100
"""


def province_sliding_clicks(clicks: DataFrame, size: int = 3600, slide: int = 5,
                            limit: int = 100, tz: str = BUSINESS_TZ) -> DataFrame:
    """Sliding click counts per province over clicks that pass the fraud filter.

    Counts come from running sums over change points per province (a pane
    enters 720 windows and leaves them again), so no click or pane count is
    copied into each of its 720 windows.
    """
    ok = passing_clicks(clicks, limit, tz).select(normalized("province").alias("province"), "ts")
    counted = windows.sliding_dense(ok, ["province"], "ts", size, slide, "clicks")
    return counted.select("window_end", "province", "clicks")


def ad_clicks_by_province_sliding(spark: SparkSession, root: str) -> DataFrame:
    """One-hour click counts per province every five seconds, after the fraud filter."""
    session.prepare(spark)
    return province_sliding_clicks(read_table(spark, root, "ad_click_log"))


AD_CLICKS_BY_PROVINCE_SLIDING_SQL = "WITH" + _CLICK_RANK_SQL + """,
p AS (SELECT lower(regexp_replace(province, '^\\s+|\\s+$', '', 'g')) AS province, ts
      FROM r WHERE rn < 100),
w AS (SELECT province, (floor(ts / 5)::BIGINT - k) * 5 AS ws FROM p, range(0, 720) t(k))
SELECT make_timestamp((ws + 3600) * 1000000) AS window_end, province, count(*) AS clicks
FROM w GROUP BY ws, province
"""


def blacklist(clicks: DataFrame, threshold: int = 20, tz: str = BUSINESS_TZ) -> DataFrame:
    """(day, user_id) for users who clicked any one ad ``threshold`` times in a local day."""
    counts = _with_day(clicks, tz).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= threshold).select("day", "user_id").distinct()


def daily_ad_blacklist(spark: SparkSession, root: str) -> DataFrame:
    """Users who clicked one ad at least 20 times in a local day."""
    session.prepare(spark)
    return blacklist(read_table(spark, root, "ad_click_log"))


DAILY_AD_BLACKLIST_SQL = """
SELECT DISTINCT day, user_id FROM (
  SELECT CAST(make_timestamp((ts + 28800) * 1000000) AS DATE) AS day, user_id, ad_id, count(*) AS n
  FROM ad_click_log GROUP BY 1, 2, 3) WHERE n >= 20
"""


def blacklist_keys(blocked: DataFrame) -> DataFrame:
    """Key-value set payload: key ``day:blackList:<yyyy-MM-dd>``, member user id."""
    return blocked.select(
        F.concat(F.lit("day:blackList:"), F.date_format("day", "yyyy-MM-dd")).alias("key"),
        F.col("user_id").cast("string").alias("member"))


def daily_click_counts(clicks: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Clicks per local day, area (province), city and ad, with the hash field name."""
    shaped = clicks.select(local_text("ts", "yyyy-MM-dd", tz).alias("day"),
                           normalized("province").alias("area"), "city", "ad_id")
    counts = shaped.groupBy("day", "area", "city", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    field = F.concat_ws(":", "day", "area", F.coalesce("city", F.lit("")), F.col("ad_id").cast("string"))
    return counts.select("day", "area", "city", "ad_id", field.alias("field"), "clicks")


def daily_ad_click_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per local day, area, city and ad, shaped as fields of one hash."""
    session.prepare(spark)
    return daily_click_counts(read_table(spark, root, "ad_click_log"))


DAILY_AD_CLICK_COUNTS_SQL = """
WITH s AS (SELECT strftime(make_timestamp((ts + 28800) * 1000000), '%Y-%m-%d') AS day,
                  lower(regexp_replace(province, '^\\s+|\\s+$', '', 'g')) AS area, city, ad_id
           FROM ad_click_log)
SELECT day, area, city, ad_id, day || ':' || area || ':' || coalesce(city, '') || ':' || ad_id::VARCHAR AS field,
       count(*) AS clicks
FROM s GROUP BY day, area, city, ad_id
"""


def with_province(clicks: DataFrame, province: DataFrame, how: str = "inner") -> DataFrame:
    """Clicks joined to the province dimension on trimmed, case-insensitive name.

    The dimension is small and fixed; Spark broadcasts it from its measured
    size, so the click side is not shuffled.
    """
    dim = province.select(F.col("id").alias("province_id"), F.col("name").alias("province_name"),
                          "region_id", F.lower("name").alias("_name"))
    keyed = clicks.select("user_id", "ad_id", "city", "ts", normalized("province").alias("_name"))
    return keyed.join(dim, "_name", how).select(
        "user_id", "ad_id", "city", "ts", "province_id", "province_name", "region_id")


def ad_clicks_with_province(spark: SparkSession, root: str) -> DataFrame:
    """Clicks with their province record; unknown provinces are dropped."""
    session.prepare(spark)
    return with_province(read_table(spark, root, "ad_click_log"), read_table(spark, root, "province"))


def ad_clicks_with_province_left(spark: SparkSession, root: str) -> DataFrame:
    """Clicks with their province record; unknown provinces give nulls."""
    session.prepare(spark)
    return with_province(read_table(spark, root, "ad_click_log"), read_table(spark, root, "province"),
                         "left")


_PROVINCE_JOIN_SQL = """
SELECT c.user_id, c.ad_id, c.city, c.ts, p.id AS province_id, p.name AS province_name, p.region_id
FROM ad_click_log c {how} JOIN province p
  ON lower(regexp_replace(c.province, '^\\s+|\\s+$', '', 'g')) = lower(p.name)
"""
AD_CLICKS_WITH_PROVINCE_SQL = _PROVINCE_JOIN_SQL.format(how="")
AD_CLICKS_WITH_PROVINCE_LEFT_SQL = _PROVINCE_JOIN_SQL.format(how="LEFT")


def dedup_clicks(clicks: DataFrame) -> DataFrame:
    """One click per (user_id, ad_id, ts); province and city come from one kept row."""
    kept = clicks.groupBy("user_id", "ad_id", "ts").agg(
        F.any_value(F.struct("province", "city")).alias("_row"))
    return kept.select("user_id", "ad_id", "ts", "_row.province", "_row.city")


def ad_click_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Keeps one click per user, ad and second."""
    session.prepare(spark)
    return dedup_clicks(read_table(spark, root, "ad_click_log"))


def channel_counts(events: DataFrame) -> DataFrame:
    """Events per (channel, behavior) exactly as stored; null is its own group."""
    return events.groupBy("channel", "behavior").agg(F.count(F.lit(1)).alias("events"))


def marketing_channel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count of marketing events per channel and action."""
    session.prepare(spark)
    return channel_counts(read_table(spark, root, "marketing_log"))


MARKETING_CHANNEL_COUNTS_SQL = """
SELECT channel, behavior, count(*) AS events FROM marketing_log GROUP BY channel, behavior
"""
