"""Shop clickstream analytics over ``user_behavior``.

Rows are ``(user_id, item_id, category_id, behavior, ts)`` with ``ts`` in
epoch seconds. ``behavior`` is dirty (case and white-space variants), so every
job compares it trimmed and lower-cased. Views are ``pv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave import session
from eventweave.functions.text import normalized
from eventweave.functions.timecols import derive_time_columns, local_day
from eventweave.operators import topk, windows
from eventweave.sources.tables import read_table

HOUR = 3600


def _behavior(df: DataFrame, kind: str) -> DataFrame:
    return df.where(normalized("behavior") == kind)


def views(df: DataFrame) -> DataFrame:
    """Rows whose behavior, trimmed and lower-cased, is ``pv``."""
    return _behavior(df, "pv")


# ---------------------------------------------------------------- hot items

def hot_items(df: DataFrame, size: int = HOUR, slide: int = 300, n: int = 5) -> DataFrame:
    """The ``n`` most viewed items per sliding window; ties rank by item id.

    Uses the exact pruned sliding top-n: view counts per (item, pane) are
    fanned out to windows only for items whose bound says they can still
    rank, so the long tail of rarely viewed items is counted once per block
    instead of once per window.
    """
    return topk.sliding_top_n(views(df).select("item_id", "ts"), "item_id", "ts", size, slide, n, count="views")


def hot_items_top5(spark: SparkSession, root: str) -> DataFrame:
    """Five most viewed items in each one-hour window sliding by five minutes."""
    session.prepare(spark)
    return hot_items(read_table(spark, root, "user_behavior"))


HOT_ITEMS_TOP5_SQL = """
WITH v AS (
  SELECT item_id, ts FROM user_behavior
  WHERE lower(regexp_replace(behavior, '^\\s+|\\s+$', '', 'g')) = 'pv'),
w AS (SELECT item_id, (floor(ts / 300)::BIGINT - k) * 300 + 3600 AS we
      FROM v, range(0, 12) t(k)),
c AS (SELECT we, item_id, count(*) AS views FROM w GROUP BY we, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY we ORDER BY views DESC, item_id) AS rk FROM c)
SELECT make_timestamp(we * 1000000) AS window_end, rk::INTEGER AS rank, item_id, views
FROM r WHERE rk <= 5
"""


# --------------------------------------------------------------- page views

def page_views_total(spark: SparkSession, root: str) -> DataFrame:
    """Total number of page views."""
    session.prepare(spark)
    return views(read_table(spark, root, "user_behavior")).agg(F.count(F.lit(1)).alias("pv"))


PAGE_VIEWS_TOTAL_SQL = """
SELECT count(*) AS pv FROM user_behavior
WHERE lower(regexp_replace(behavior, '^\\s+|\\s+$', '', 'g')) = 'pv'
"""


def hourly_views(df: DataFrame, size: int = HOUR) -> DataFrame:
    """Views per epoch-aligned tumbling window: window_start, window_end, pv."""
    return windows.tumbling(views(df).select("ts"), [], "ts", size, {"pv": ("count", F.lit(1))})


def salted_hourly_views(df: DataFrame, size: int = HOUR, salts: int = 8) -> DataFrame:
    """:func:`hourly_views` in two stages: count per (window, salt), then sum per window.

    The salt is a hash of the whole row modulo ``salts``, so a replay puts a
    row in the same bucket, and no single window's rows meet in one task even
    without map-side combining. The result equals :func:`hourly_views`.
    """
    v = views(df)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in v.columns]), F.lit(salts))
    stage1 = v.groupBy(F.floor(F.col("ts") / size).alias("_w"), salt.alias("_salt")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    stage2 = stage1.groupBy("_w").agg(F.sum("_n").alias("pv"))
    return stage2.select(
        F.timestamp_seconds(F.col("_w") * size).alias("window_start"),
        F.timestamp_seconds(F.col("_w") * size + size).alias("window_end"),
        F.col("pv"))


def page_views_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Page views per hour of event time."""
    session.prepare(spark)
    return hourly_views(read_table(spark, root, "user_behavior"))


def page_views_hourly_salted(spark: SparkSession, root: str) -> DataFrame:
    """Page views per hour, counted in two salted stages."""
    session.prepare(spark)
    return salted_hourly_views(read_table(spark, root, "user_behavior"))


PAGE_VIEWS_HOURLY_SQL = PAGE_VIEWS_HOURLY_SALTED_SQL = """
SELECT make_timestamp(h * 3600 * 1000000) AS window_start,
       make_timestamp((h + 1) * 3600 * 1000000) AS window_end, count(*) AS pv
FROM (SELECT floor(ts / 3600)::BIGINT AS h FROM user_behavior
      WHERE lower(regexp_replace(behavior, '^\\s+|\\s+$', '', 'g')) = 'pv')
GROUP BY h
"""


# ----------------------------------------------------------- unique visitors

def unique_visitors_total(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct viewing users."""
    session.prepare(spark)
    v = views(read_table(spark, root, "user_behavior"))
    return v.agg(F.count_distinct("user_id").alias("uv"))


UNIQUE_VISITORS_TOTAL_SQL = """
SELECT count(DISTINCT user_id) AS uv FROM user_behavior
WHERE lower(regexp_replace(behavior, '^\\s+|\\s+$', '', 'g')) = 'pv'
"""


def hourly_unique_visitors(df: DataFrame, size: int = HOUR) -> DataFrame:
    """Exact distinct users per window, labelled by window end.

    De-duplicating on (window, user) first shuffles on that pair, so a busy
    hour spreads over many tasks; the second stage counts per window.
    """
    pairs = views(df).select(F.floor(F.col("ts") / size).alias("_w"), "user_id").distinct()
    out = pairs.groupBy("_w").agg(F.count(F.lit(1)).alias("uv"))
    return out.select(F.timestamp_seconds(F.col("_w") * size + size).alias("window_end"), "uv")


def unique_visitors_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct viewing users per hour, labelled by window end."""
    session.prepare(spark)
    return hourly_unique_visitors(read_table(spark, root, "user_behavior"))


UNIQUE_VISITORS_HOURLY_SQL = """
SELECT make_timestamp((h + 1) * 3600 * 1000000) AS window_end, count(DISTINCT user_id) AS uv
FROM (SELECT floor(ts / 3600)::BIGINT AS h, user_id FROM user_behavior
      WHERE lower(regexp_replace(behavior, '^\\s+|\\s+$', '', 'g')) = 'pv')
GROUP BY h
"""


def bitmap_unique_visitors(df: DataFrame, size: int = HOUR, bits: int = 1 << 30,
                           method: str = "positions") -> DataFrame:
    """Approximate distinct users per window from a one-hash bitmap of ``bits`` bits.

    Each user id is hashed (xxhash64, well mixed) to one of ``bits`` positions;
    the estimate is the number of distinct positions set, so it never exceeds
    the exact count and errs only by collisions. ``positions`` counts the set
    positions directly (one shuffle on (window, position), map-side
    de-duplicated); ``bitmaps`` keeps Spark bitmaps per (window, 32768-bit
    bucket), which can be stored and OR-merged with later data.
    """
    pos = F.pmod(F.xxhash64("user_id"), F.lit(bits)) + 1
    v = views(df).select(F.floor(F.col("ts") / size).alias("_w"), pos.alias("_pos"))
    if method == "bitmaps":
        per_bucket = v.groupBy("_w", F.bitmap_bucket_number("_pos").alias("_b")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("_pos")).alias("_bm"))
        out = per_bucket.groupBy("_w").agg(F.sum(F.bitmap_count("_bm")).alias("uv_approx"))
    else:
        out = v.distinct().groupBy("_w").agg(F.count(F.lit(1)).alias("uv_approx"))
    return out.select(F.timestamp_seconds(F.col("_w") * size + size).alias("window_end"),
                      F.col("uv_approx").cast("bigint").alias("uv_approx"))


def unique_visitors_hourly_bitmap(spark: SparkSession, root: str) -> DataFrame:
    """Approximate hourly distinct viewers from a 2^30-bit one-hash bitmap."""
    session.prepare(spark)
    return bitmap_unique_visitors(read_table(spark, root, "user_behavior"))


def daily_unique_visitors_approx(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per UTC day from HyperLogLog sketches.

    Sketches (``2^lg_k`` registers, about 0.8 % standard error at 14) are
    built per bucket of users and merged. Only merged sketches give estimates
    that don't depend on row order and partitioning; daily sketches could be
    merged further into longer spans.
    """
    v = views(df).select(local_day("ts").alias("day"), "user_id")
    parts = v.groupBy("day", F.pmod(F.xxhash64("user_id"), F.lit(16)).alias("_bucket")) \
        .agg(F.hll_sketch_agg("user_id", lg_k).alias("_part"))
    out = parts.groupBy("day").agg(F.hll_union_agg("_part").alias("_sk"))
    return out.select("day", F.hll_sketch_estimate("_sk").cast("bigint").alias("uv_approx"))


def unique_visitors_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct viewing users per UTC day."""
    session.prepare(spark)
    return daily_unique_visitors_approx(read_table(spark, root, "user_behavior"))


# ------------------------------------------------------------ buys and views

def views_before_buys(df: DataFrame, within: int = HOUR) -> DataFrame:
    """Each buy with the same user's views of the same item in ``[buy - within, buy]``.

    A buy without such a view gives one row with null ``view_ts``. The range
    join is bucketed: buys key on their ``within``-long bucket and each view
    is offered to its own bucket and the next one, so the join is an equi-join
    on (user, item, bucket) plus the exact range, and a busy (user, item) pair
    is split by time instead of meeting in one task.
    """
    buys = _behavior(df, "buy").select(
        "user_id", "item_id", F.col("ts").alias("buy_ts"),
        F.floor(F.col("ts") / within).alias("_b"))
    seen = _behavior(df, "pv").select(
        F.col("user_id").alias("_vu"), F.col("item_id").alias("_vi"), F.col("ts").alias("view_ts"),
        F.explode(F.array(F.floor(F.col("ts") / within), F.floor(F.col("ts") / within) + 1)).alias("_vb"))
    cond = ((buys.user_id == seen._vu) & (buys.item_id == seen._vi) & (buys._b == seen._vb)
            & seen.view_ts.between(buys.buy_ts - within, buys.buy_ts))
    return buys.join(seen, cond, "left").select("user_id", "item_id", "buy_ts", "view_ts")


def view_then_buy_within_hour(spark: SparkSession, root: str) -> DataFrame:
    """Purchases with the views of the same item by the same user in the hour before."""
    session.prepare(spark)
    return views_before_buys(read_table(spark, root, "user_behavior"))


VIEW_THEN_BUY_WITHIN_HOUR_SQL = """
WITH b AS (SELECT user_id, item_id, ts FROM user_behavior
           WHERE lower(regexp_replace(behavior, '^\\s+|\\s+$', '', 'g')) = 'buy'),
v AS (SELECT user_id, item_id, ts FROM user_behavior
      WHERE lower(regexp_replace(behavior, '^\\s+|\\s+$', '', 'g')) = 'pv')
SELECT b.user_id, b.item_id, b.ts AS buy_ts, v.ts AS view_ts
FROM b LEFT JOIN v ON b.user_id = v.user_id AND b.item_id = v.item_id
 AND v.ts BETWEEN b.ts - 3600 AND b.ts
"""


def cart_buy_pairs_of(df: DataFrame) -> DataFrame:
    """Every add-to-cart paired with every buy of the same user and item."""
    carts = _behavior(df, "cart").select("user_id", "item_id", F.col("ts").alias("cart_ts"))
    buys = _behavior(df, "buy").select("user_id", "item_id", F.col("ts").alias("buy_ts"))
    return carts.join(buys, ["user_id", "item_id"]).select("user_id", "item_id", "cart_ts", "buy_ts")


def cart_buy_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs every add-to-cart with every purchase of the same user and item."""
    session.prepare(spark)
    return cart_buy_pairs_of(read_table(spark, root, "user_behavior"))


CART_BUY_PAIRS_SQL = """
WITH c AS (SELECT user_id, item_id, ts FROM user_behavior
           WHERE lower(regexp_replace(behavior, '^\\s+|\\s+$', '', 'g')) = 'cart'),
b AS (SELECT user_id, item_id, ts FROM user_behavior
      WHERE lower(regexp_replace(behavior, '^\\s+|\\s+$', '', 'g')) = 'buy')
SELECT c.user_id, c.item_id, c.ts AS cart_ts, b.ts AS buy_ts
FROM c JOIN b ON c.user_id = b.user_id AND c.item_id = b.item_id
"""


# ------------------------------------------------------------ category views

def category_roots(category: DataFrame, root_level: int = 1) -> DataFrame:
    """For every category id, the id and name of its ancestor at ``root_level``.

    Every category points to its parent, a root to itself. Each round replaces
    the pointers by those of the categories they point to, so a tree of any
    depth resolves in rounds that grow with the logarithm of its depth. A chain
    that breaks before the root level gives a null root; a cycle raises an error.
    """
    top = F.coalesce(F.col("level") == root_level, F.lit(False))
    up = category.select("id", F.when(top, F.col("id")).otherwise(F.col("parent_id")).alias("up"), top.alias("at_root"))
    for _ in range(category.count().bit_length() + 1):
        above = up.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("at_root").alias("_at_root"))
        up = session.cut_lineage(up.join(above, "up", "left").select(
            "id", F.col("_up").alias("up"), F.col("_at_root").alias("at_root")))
        if up.where("up IS NOT NULL AND NOT at_root").isEmpty():
            break
    else:
        raise ValueError("the category tree has a cycle")
    names = category.select(F.col("id").alias("root_id"), F.col("name").alias("root_name"))
    return up.withColumnRenamed("up", "root_id").join(names, "root_id", "left").select("id", "root_id", "root_name")


def daily_category_views(behavior: DataFrame, category: DataFrame) -> DataFrame:
    """Views per UTC day and top-level category.

    Views are counted per (day, category_id) first, so only one row per day
    and category meets the small category table in the join.
    """
    per_cat = views(behavior).groupBy(local_day("ts").alias("day"), "category_id") \
        .agg(F.count(F.lit(1)).alias("_n"))
    roots = category_roots(category)
    joined = per_cat.join(roots, per_cat.category_id == roots.id, "left")
    out = joined.groupBy("day", F.col("root_id").alias("category1_id"),
                         F.regexp_replace("root_name", r"\s+$", "").alias("category1_name")) \
        .agg(F.sum("_n").alias("views"))
    return out.select("day", F.col("category1_id").cast("bigint").alias("category1_id"),
                      "category1_name", F.col("views").cast("bigint").alias("views"))


def category_views_daily(spark: SparkSession, root: str) -> DataFrame:
    """Page views per UTC day and top-level category."""
    session.prepare(spark)
    return daily_category_views(read_table(spark, root, "user_behavior"),
                                read_table(spark, root, "category"))


CATEGORY_VIEWS_DAILY_SQL = """
WITH RECURSIVE up(leaf, cur, lvl, parent, name, depth) AS (
  SELECT id, id, level, parent_id, name, 0 FROM category
  UNION ALL
  SELECT up.leaf, c.id, c.level, c.parent_id, c.name, up.depth + 1
  FROM up JOIN category c ON c.id = up.parent WHERE up.lvl <> 1 AND up.depth < 8),
roots AS (SELECT leaf, any_value(cur) AS root_id, any_value(name) AS root_name
          FROM up WHERE lvl = 1 GROUP BY leaf),
v AS (SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day, category_id FROM user_behavior
      WHERE lower(regexp_replace(behavior, '^\\s+|\\s+$', '', 'g')) = 'pv')
SELECT v.day, r.root_id AS category1_id,
       regexp_replace(r.root_name, '\\s+$', '') AS category1_name, count(*) AS views
FROM v LEFT JOIN roots r ON v.category_id = r.leaf
GROUP BY v.day, r.root_id, r.root_name
"""


# -------------------------------------------------------------- time columns

def behavior_time_columns(spark: SparkSession, root: str) -> DataFrame:
    """Clickstream rows with event time and its local day, minute and date-time text at UTC+8."""
    session.prepare(spark)
    return derive_time_columns(read_table(spark, root, "user_behavior"), "ts", "+08:00")


BEHAVIOR_TIME_COLUMNS_SQL = """
SELECT user_id, item_id, category_id, behavior, ts,
       make_timestamp(ts * 1000000) AS event_time,
       strftime(make_timestamp((ts + 28800) * 1000000), '%Y-%m-%d') AS day,
       strftime(make_timestamp((ts + 28800) * 1000000), '%H:%M') AS minute,
       strftime(make_timestamp((ts + 28800) * 1000000), '%Y-%m-%d %H:%M:%S') AS datetime
FROM user_behavior
"""


# ----------------------------------------------------- sorted window counts

def behavior_windows(df: DataFrame, size: int = 600, slide: int = 180) -> DataFrame:
    """Events per normalised behavior in sliding windows, sorted by window then behavior.

    The slide need not divide the size: panes of ``gcd(size, slide)`` seconds
    make a row count in the three or four windows that contain it. Rows with a
    null behavior form their own group.
    """
    shaped = df.select(normalized("behavior").alias("behavior"), "ts")
    counted = windows.sliding(shaped, ["behavior"], "ts", size, slide, {"events": ("count", F.lit(1))})
    return counted.select("window_start", "window_end", "behavior", "events") \
        .orderBy("window_start", F.col("behavior").asc_nulls_first())


def behavior_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clickstream events per behavior in ten-minute windows sliding by three minutes, sorted by window."""
    session.prepare(spark)
    return behavior_windows(read_table(spark, root, "user_behavior"))


BEHAVIOR_WINDOW_COUNTS_SQL = """
WITH b AS (SELECT lower(regexp_replace(behavior, '^\\s+|\\s+$', '', 'g')) AS behavior, ts FROM user_behavior),
w AS (SELECT behavior, (floor(ts / 180)::BIGINT - k) * 180 AS ws, ts FROM b, range(0, 4) t(k))
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 600) * 1000000) AS window_end,
       behavior, count(*) AS events
FROM w WHERE ws + 600 > ts GROUP BY ws, behavior
"""
