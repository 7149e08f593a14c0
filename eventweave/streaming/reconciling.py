"""Live payments reconciled with provider receipts, whichever comes first and however late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave import session
from eventweave.sinks.versioned import VersionedTable
from eventweave.streaming import replay
from eventweave.streaming.stateful import ROCKSDB

# Receipts without a transaction id match nothing; each kind of them is a group of its own.
KEYS = {"tx_id": "string", "lone_receipt": "string"}


def by_transaction(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """All payments and receipts seen so far of each transaction a batch touches (``update`` mode).

    Equal rows are kept once.
    """
    pays = events.where("event_type = 'pay' AND tx_id <> ''").select(
        "tx_id", F.struct("order_id", F.col("ts").alias("pay_ts")).alias("pay"))
    lone = F.when(F.col("tx_id") == "", F.to_json(F.struct("ts", "pay_channel")))
    notes = receipts.select("tx_id", lone.alias("lone_receipt"),
                            F.struct("pay_channel", F.col("ts").alias("receipt_ts")).alias("receipt"))
    return pays.unionByName(notes, allowMissingColumns=True).groupBy(*KEYS) \
        .agg(F.collect_set("pay").alias("pays"), F.collect_set("receipt").alias("receipts"))


class Reconciliation:
    """The current pairs and leftovers of a stream of order events and one of receipts.

    A receipt matches a payment from ``earliest`` to ``latest`` seconds after it. A row
    without a match has a ``final_ts``: it is given once the clock, the largest event time
    seen, has passed that time. If its match comes later still, the pair replaces it. As
    every late row counts, Spark's state store keeps each transaction.
    """

    output = "status string, order_id long, pay_ts long, pay_channel string, receipt_ts long"

    def __init__(self, spark: SparkSession, folder: str, earliest: int = -5, latest: int = 10):
        self.spark, self.folder, self.earliest, self.latest = session.prepare(spark), folder, earliest, latest
        self.table = VersionedTable(spark, f"{folder}/reconciled", KEYS, f"{self.output}, final_ts long")

    def rows(self, touched: DataFrame) -> DataFrame:
        """The rows of each transaction from its payments and receipts, without another shuffle."""
        def matches(pay: Column, receipt: Column) -> Column:
            return (receipt["receipt_ts"] - pay["pay_ts"]).between(self.earliest, self.latest)

        def row(status: str, pay: Column | None, receipt: Column | None, final: Column) -> Column:
            return F.struct(
                F.lit(status).alias("status"), *((pay[c] if pay is not None else F.lit(None).cast("long")).alias(c)
                                                 for c in ("order_id", "pay_ts")),
                (receipt["pay_channel"] if receipt is not None else F.lit(None).cast("string")).alias("pay_channel"),
                (receipt["receipt_ts"] if receipt is not None else F.lit(None).cast("long")).alias("receipt_ts"),
                final.cast("long").alias("final_ts"))

        pairs = F.flatten(F.transform("pays", lambda p: F.transform(
            F.filter("receipts", lambda r: matches(p, r)), lambda r: row("matched", p, r, F.lit(None)))))
        unpaid = F.transform(F.filter("receipts", lambda r: ~F.exists("pays", lambda p: matches(p, r))),
                             lambda r: row("receipt_without_pay", None, r, r["receipt_ts"] - self.earliest))
        unseen = F.transform(F.filter("pays", lambda p: ~F.exists("receipts", lambda r: matches(p, r))),
                             lambda p: row("pay_without_receipt", p, None, p["pay_ts"] + self.latest))
        return touched.select(*KEYS, F.explode(F.concat(pairs, unseen, unpaid)).alias("r")).select(*KEYS, "r.*")

    def update(self, events: DataFrame, receipts: DataFrame) -> None:
        """Take in what is new in both streams."""
        self.spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        replay.run_available(by_transaction(events, receipts), f"{self.folder}/checkpoint",
                             lambda touched, batch: self.table.put(self.rows(touched), batch), "update")

    def read(self, clock: int | None = None) -> DataFrame:
        """What has been given by ``clock``, or by the end of the input."""
        rows = self.table.read()
        if clock is not None:
            rows = rows.where(F.col("final_ts").isNull() | (F.col("final_ts") < clock))
        return rows.drop("lone_receipt", "final_ts")

    def side_outputs(self, clock: int | None = None) -> tuple[DataFrame, DataFrame]:
        """Payments without a receipt, and receipts without a payment."""
        given = self.read(clock)
        return given.where("status = 'pay_without_receipt'"), given.where("status = 'receipt_without_pay'")


def payments_reconcile_stream(spark: SparkSession, root: str) -> DataFrame:
    """Matched payments and receipts, and those of either side without a match, from two streams."""
    session.prepare(spark)
    books = Reconciliation(spark, session.scratch_path(spark, "reconciled"))
    books.update(replay.table_stream(spark, root, "order_log"), replay.table_stream(spark, root, "receipt_log"))
    return books.read()


PAYMENTS_RECONCILE_STREAM_SQL = """
WITH p AS (SELECT DISTINCT tx_id, order_id, ts AS pay_ts FROM order_log WHERE event_type = 'pay' AND tx_id <> ''),
r AS (SELECT DISTINCT tx_id, pay_channel, ts AS receipt_ts FROM receipt_log)
SELECT coalesce(p.tx_id, r.tx_id) AS tx_id,
       CASE WHEN r.receipt_ts IS NULL THEN 'pay_without_receipt' WHEN p.pay_ts IS NULL THEN 'receipt_without_pay'
            ELSE 'matched' END AS status, order_id, pay_ts, pay_channel, receipt_ts
FROM p FULL JOIN r ON p.tx_id = r.tx_id AND receipt_ts BETWEEN pay_ts - 5 AND pay_ts + 10
"""
