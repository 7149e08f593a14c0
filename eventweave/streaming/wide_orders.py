"""The wide order table kept current from the live order feed.

The first query decodes every message once and appends each kind of fact to its own
topic, a folder. The second keeps the facts of each order in Spark's state store. A batch
reads and rewrites only the orders it brings facts for, so its work does not grow with
the feed's history. However late a fact arrives, its order's rows are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventweave import session
from eventweave.plans import orders
from eventweave.sinks.versioned import VersionedTable
from eventweave.streaming import replay
from eventweave.streaming.stateful import ROCKSDB

# A detail that names no order is a group of its own.
KEYS = {"order_key": "long", "lone_detail": "long"}
WIDE = ("detail_id long, order_id long, user_id long, province_id int, order_time timestamp, detail_time timestamp, "
        "sku_id long, sku_num int, order_price decimal(10,2), activity_fact_id long, activity_id long, "
        "activity_rule_id long, coupon_fact_id long, coupon_id long")
TOPIC_FIELDS = f"f struct<{orders.FACT_SCHEMA}>, timestamp timestamp, partition int, offset long, topic string"


def route_facts(feed: DataFrame, topics: str, checkpoint: str) -> StreamingQuery:
    """Append every fact of the feed to its topic below ``topics``."""
    topic = F.create_map(*[F.lit(x) for pair in orders.FACTS.items() for x in pair])
    routed = orders.fact_messages(feed).withColumn("topic", topic[F.col("f.table")])
    return routed.writeStream.format("parquet").option("path", topics).partitionBy("topic") \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def facts_by_order(facts: DataFrame) -> DataFrame:
    """All facts seen so far of every order that a batch touches (``update`` mode)."""
    order = F.when(F.col("f.table") == "OrderMain", F.col("f.id")).otherwise(F.col("f.order_id"))
    is_detail = F.col("f.table") == "OrderDeatail"
    keyed = facts.select(order.alias("order_key"), F.when(order.isNull() & is_detail, F.col("f.id")).alias("lone_detail"),
                         F.struct("f.table", "f.id", *orders.ARRIVAL, "f").alias("fact"))
    return keyed.where("order_key IS NOT NULL OR lone_detail IS NOT NULL") \
        .groupBy(*KEYS).agg(F.collect_set("fact").alias("facts"))


def wide_rows(touched: DataFrame, within: int = 3600) -> DataFrame:
    """The wide rows of each order from its facts, without another shuffle.

    Of messages with the same kind and id the first to arrive counts. The time ranges are
    those of :func:`eventweave.plans.orders.wide_orders`.
    """
    def second(fact: Column) -> Column:
        return F.floor(fact["create_time"] / 1000)

    def of(table: str) -> Column:
        return F.filter("firsts", lambda f: f["table"] == table)

    def in_time(table: str) -> Column:
        start = second(F.col("o"))
        return F.filter(of(table), lambda f: (second(f) >= start) & (second(f) < start + within))

    ordered = touched.select(*KEYS, F.array_sort("facts").alias("facts"))
    firsts = F.filter("facts", lambda x, i: (i == 0) | (F.get("facts", i - 1)["table"] != x["table"])
                      | (F.get("facts", i - 1)["id"] != x["id"]))
    parts = ordered.select(*KEYS, F.transform(firsts, lambda x: x["f"]).alias("firsts")) \
        .select("*", F.get(of("OrderMain"), F.lit(0)).alias("o"))
    details = parts.select(*KEYS, "o", in_time("PreferentialActivities").alias("activities"),
                           in_time("Coupon").alias("coupons"), F.explode(of("OrderDeatail")).alias("d"))
    start, at = second(F.col("o")), second(F.col("d"))
    known = at.between(start, start + within)
    joined = details.select(*KEYS, "d", F.when(known, F.col("o")).alias("o"),
                            F.explode_outer(F.when(known, F.col("activities"))).alias("a"), "coupons") \
        .select(*KEYS, "d", "o", "a", F.explode_outer(F.when(F.col("o").isNotNull(), F.col("coupons"))).alias("c"))
    return joined.select(
        *KEYS, F.col("d.id").alias("detail_id"), "d.order_id", "o.user_id", "o.province_id",
        F.timestamp_seconds(start).alias("order_time"), F.timestamp_seconds(at).alias("detail_time"), "d.sku_id",
        "d.sku_num", F.col("d.order_price").try_cast("decimal(10,2)").alias("order_price"),
        F.col("a.id").alias("activity_fact_id"), "a.activity_id", "a.activity_rule_id",
        F.col("c.id").alias("coupon_fact_id"), "c.coupon_id")


def build_table(spark: SparkSession, topics: str, table: VersionedTable, checkpoint: str,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Bring the wide table up to date with the topics."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    facts = replay.parquet_stream(spark, topics, TOPIC_FIELDS, max_files_per_trigger)
    return facts_by_order(facts).writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda touched, batch: table.put(wide_rows(touched), batch)).trigger(availableNow=True).start()


def update(feed: DataFrame, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in what is new in the feed and return the wide table.

    ``folder`` keeps the topics, the table and both checkpoints; a later call, or one after
    a stop, goes on from there.
    """
    spark = session.prepare(feed.sparkSession)
    route_facts(feed, f"{folder}/topics", f"{folder}/routed").awaitTermination()
    table = VersionedTable(spark, f"{folder}/wide", KEYS, WIDE)
    build_table(spark, f"{folder}/topics", table, f"{folder}/built", max_files_per_trigger).awaitTermination()
    return table.read().drop(*KEYS)


def order_wide_stream(spark: SparkSession, root: str) -> DataFrame:
    """The wide order table after the whole feed has been streamed into it."""
    session.prepare(spark)
    return update(replay.table_stream(spark, root, "order_feed"), session.scratch_path(spark, "wide-orders"))
