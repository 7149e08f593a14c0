"""The order warehouse as two checkpointed streaming queries.

1. **Route**: the mixed feed is split per micro-batch; fact messages land in a
   fact store partitioned by fact kind and order bucket, dimension changes in
   a change store. Output folders carry the batch id, so a retried batch
   replaces its own files and a restart neither loses nor repeats messages.
2. **Build**: a stream over the fact store; for each micro-batch the orders it
   touches are rebuilt from all their facts (reading only their buckets),
   enriched with dimensions re-read from the change store, reduced to one row
   per detail and written under the batch id. The wide table is the latest
   row per row key across batches, so replaying a batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.functions import jsonx
from eventweave.plans import orders

BUCKETS = 64
FEED_COLUMNS = ["value", "topic", "partition", "offset", "timestamp"]


def _order_key() -> F.Column:
    table = jsonx.json_field_text("value", "$.table")
    own = jsonx.json_field_text("value", "$.id")
    parent = jsonx.json_field_text("value", "$.order_id")
    return F.when(table == "OrderMain", own).otherwise(parent).try_cast("bigint")


def route_batch(store: str, buckets: int = BUCKETS):
    """``foreachBatch`` step of the route query."""
    def step(batch: DataFrame, batch_id: int) -> None:
        routed = orders.route(batch)
        facts = routed.where(F.col("route") == "fact").withColumn("order_key", _order_key()) \
            .withColumn("bucket", F.pmod(F.xxhash64("order_key"), F.lit(buckets)))
        facts.select(*FEED_COLUMNS, "target", "bucket", "order_key").write.mode("overwrite") \
            .partitionBy("target", "bucket").parquet(os.path.join(store, "facts", f"batch={batch_id}"))
        routed.where(F.col("route") == "dimension").select(*FEED_COLUMNS).write.mode("overwrite") \
            .parquet(os.path.join(store, "dimensions", f"batch={batch_id}"))
    return step


def start_route(feed: DataFrame, store: str, checkpoint: str, available_now: bool = True,
                trigger_seconds: int = 5):
    """Start the route query over a feed stream."""
    writer = feed.writeStream.foreachBatch(route_batch(store)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return writer.start()


FACT_SCHEMA = ("value string, topic string, partition int, offset long, timestamp timestamp, "
               "order_key long, batch int, target string, bucket int")


def build_batch(spark: SparkSession, store: str, table: str):
    """``foreachBatch`` step of the build query."""
    def step(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("order_key", "bucket").where(F.col("order_key").isNotNull()).distinct()
        buckets = [r[0] for r in touched.select("bucket").distinct().collect()]
        if not buckets:
            return
        facts = spark.read.parquet(os.path.join(store, "facts")).where(F.col("bucket").isin(buckets))
        facts = facts.join(touched.select("order_key"), "order_key", "left_semi").select(*FEED_COLUMNS)
        dims = orders.current_dimensions(spark.read.parquet(os.path.join(store, "dimensions")))
        rows = orders.warehouse_rows(orders.enrich(orders.wide_orders(facts), dims))
        rows.write.mode("overwrite").parquet(os.path.join(table, f"batch={batch_id}"))
    return step


def start_build(spark: SparkSession, store: str, table: str, checkpoint: str, available_now: bool = True,
                trigger_seconds: int = 5, max_files_per_trigger: int | None = None):
    """Start the build query over the fact store written by the route query."""
    reader = spark.readStream.schema(FACT_SCHEMA).option("basePath", os.path.join(store, "facts"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    facts = reader.parquet(os.path.join(store, "facts", "batch=*"))
    writer = facts.writeStream.foreachBatch(build_batch(spark, store, table)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The wide table: for every row key, the row from the latest batch that wrote it."""
    rows = spark.read.parquet(table)
    latest = rows.groupBy("row_key").agg(F.max_by(F.struct(*orders.WAREHOUSE_COLUMNS), "batch").alias("r"))
    return latest.select("r.*")
