"""Order payment and provider-receipt analytics over ``order_log`` and ``receipt_log``.

``order_log`` rows are ``(order_id, event_type, tx_id, ts)`` with
``event_type`` ``create`` or ``pay`` (compared exactly); ``receipt_log``
rows are ``(tx_id, pay_channel, ts)``. Times are epoch seconds. Every join
here is on an order id or a transaction id, which have a handful of rows
each, so the shuffles are balanced; range conditions ride on the equi-key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave import session
from eventweave.sources.tables import read_table

PAY_TIMEOUT = 900


def payments(orders: DataFrame) -> DataFrame:
    """``pay`` rows with a usable transaction id: tx_id, order_id, pay_ts."""
    return orders.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != "")) \
        .select("tx_id", "order_id", F.col("ts").alias("pay_ts"))


def receipts_of(receipts: DataFrame) -> DataFrame:
    return receipts.select("tx_id", F.col("ts").alias("receipt_ts"), "pay_channel")


_PAYMENTS_SQL = """
p AS (SELECT tx_id, order_id, ts AS pay_ts FROM order_log
      WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> '')"""


# ----------------------------------------------------------- payment timeout

def payment_outcomes(orders: DataFrame, timeout: int = PAY_TIMEOUT) -> DataFrame:
    """Per order: ``paid`` (paid within ``timeout`` of creation), ``timeout`` and ``pay_unmatched``.

    ``c`` and ``p`` are the earliest create and pay times. A late or early
    payment yields both ``timeout`` and ``pay_unmatched``.
    """
    per = orders.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("create_ts"),
        F.min(F.when(F.col("event_type") == "pay", F.col("ts"))).alias("pay_ts"))
    paid = (F.col("create_ts").isNotNull() & F.col("pay_ts").isNotNull()
            & (F.col("pay_ts") - F.col("create_ts")).between(0, timeout))
    status = F.when(paid, F.array(F.lit("paid"))).otherwise(F.array_compact(F.array(
        F.when(F.col("create_ts").isNotNull(), F.lit("timeout")),
        F.when(F.col("pay_ts").isNotNull(), F.lit("pay_unmatched")))))
    return per.select("order_id", F.explode(status).alias("status"), "create_ts", "pay_ts")


def order_payment_timeout(spark: SparkSession, root: str) -> DataFrame:
    """Orders paid in time, created but not paid in time, or paid without a creation."""
    session.prepare(spark)
    return payment_outcomes(read_table(spark, root, "order_log"))


ORDER_PAYMENT_TIMEOUT_SQL = """
WITH o AS (SELECT order_id, min(CASE WHEN event_type = 'create' THEN ts END) AS c,
                  min(CASE WHEN event_type = 'pay' THEN ts END) AS p
           FROM order_log GROUP BY order_id),
f AS (SELECT *, c IS NOT NULL AND p IS NOT NULL AND p - c BETWEEN 0 AND 900 AS ok FROM o)
SELECT order_id, 'paid' AS status, c AS create_ts, p AS pay_ts FROM f WHERE ok
UNION ALL SELECT order_id, 'timeout', c, p FROM f WHERE NOT ok AND c IS NOT NULL
UNION ALL SELECT order_id, 'pay_unmatched', c, p FROM f WHERE NOT ok AND p IS NOT NULL
"""


def pay_followed_by(orders: DataFrame, within: int = PAY_TIMEOUT) -> DataFrame:
    """Each creation with its first payment in ``[create, create + within)``, else a timeout.

    Identical create rows each give a row. Creations are de-duplicated with a
    multiplicity before the join and expanded again afterwards.
    """
    creates = orders.where(F.col("event_type") == "create").groupBy("order_id", F.col("ts").alias("create_ts")) \
        .agg(F.count(F.lit(1)).alias("_m"))
    pays = orders.where(F.col("event_type") == "pay").select(F.col("order_id").alias("_o"), F.col("ts").alias("_p")) \
        .distinct()
    cond = (creates.order_id == pays._o) & (pays._p >= creates.create_ts) & (pays._p < creates.create_ts + within)
    first = creates.join(pays, cond, "left").groupBy("order_id", "create_ts", "_m").agg(F.min("_p").alias("pay_ts"))
    out = first.select(
        "order_id", "create_ts",
        F.when(F.col("pay_ts").isNotNull(), F.lit("paid")).otherwise(F.lit("timeout")).alias("status"),
        "pay_ts",
        F.when(F.col("pay_ts").isNull(), F.col("create_ts") + within).alias("timeout_ts"),
        F.explode(F.array_repeat(F.lit(0), F.col("_m").cast("int"))).alias("_x"))
    return out.drop("_x")


def order_pay_followed_by(spark: SparkSession, root: str) -> DataFrame:
    """Each creation followed by its first payment within 15 minutes, else a timeout."""
    session.prepare(spark)
    return pay_followed_by(read_table(spark, root, "order_log"))


ORDER_PAY_FOLLOWED_BY_SQL = """
WITH c AS (SELECT order_id, ts FROM order_log WHERE event_type = 'create'),
p AS (SELECT order_id, ts FROM order_log WHERE event_type = 'pay'),
m AS (SELECT c.order_id, c.ts AS create_ts,
             (SELECT min(p.ts) FROM p WHERE p.order_id = c.order_id AND p.ts >= c.ts AND p.ts < c.ts + 900) AS pay_ts
      FROM c)
SELECT order_id, create_ts, CASE WHEN pay_ts IS NULL THEN 'timeout' ELSE 'paid' END AS status, pay_ts,
       CASE WHEN pay_ts IS NULL THEN create_ts + 900 END AS timeout_ts
FROM m
"""


# ---------------------------------------------------------- receipts joins

def receipt_pairs(orders: DataFrame, receipts: DataFrame, lower: int | None = None,
                  upper: int | None = None, how: str = "inner") -> DataFrame:
    """Payments joined to receipts of the same tx_id, optionally with receipt ts in
    ``[pay + lower, pay + upper]``. Columns: tx_id, order_id, pay_ts, receipt_ts, pay_channel."""
    p = payments(orders)
    r = receipts_of(receipts).withColumnRenamed("tx_id", "_tx")
    cond = p.tx_id == r._tx
    if lower is not None:
        cond = cond & r.receipt_ts.between(p.pay_ts + lower, p.pay_ts + upper)
    return p.join(r, cond, how).select("tx_id", "order_id", "pay_ts", "receipt_ts", "pay_channel")


def payment_receipt_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each payment with every receipt of its transaction, with no time limit."""
    session.prepare(spark)
    return receipt_pairs(read_table(spark, root, "order_log"), read_table(spark, root, "receipt_log"))


def payment_receipt_within(spark: SparkSession, root: str) -> DataFrame:
    """Payments with receipts from five seconds before to ten seconds after."""
    session.prepare(spark)
    return receipt_pairs(read_table(spark, root, "order_log"), read_table(spark, root, "receipt_log"), -5, 10)


def payments_left_receipts_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Final state of the updating left join of payments to receipts."""
    session.prepare(spark)
    return receipt_pairs(read_table(spark, root, "order_log"), read_table(spark, root, "receipt_log"),
                         how="left")


_PAIRS_SQL = "WITH" + _PAYMENTS_SQL + """
SELECT p.tx_id, p.order_id, p.pay_ts, r.ts AS receipt_ts, r.pay_channel
FROM p {how} JOIN receipt_log r ON p.tx_id = r.tx_id {extra}
"""
PAYMENT_RECEIPT_PAIRS_SQL = _PAIRS_SQL.format(how="", extra="")
PAYMENT_RECEIPT_WITHIN_SQL = _PAIRS_SQL.format(how="", extra="AND r.ts BETWEEN p.pay_ts - 5 AND p.pay_ts + 10")
PAYMENTS_LEFT_RECEIPTS_CHANGELOG_SQL = _PAIRS_SQL.format(how="LEFT", extra="")


def left_join_changelog(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """The left join as a retract stream in event-time order.

    Each payment first emits ``+`` with a padded (null) receipt. A receipt
    that arrives later than its payment withdraws the padded row (``-``) once
    and adds the pair (``+``); receipts already present when the payment
    arrives pair at once. Columns: op, at (the causing event's ts) and the
    pair columns. Summing ``+`` minus ``-`` rows gives the final left join.
    """
    p = payments(orders)
    r = receipts_of(receipts).withColumnRenamed("tx_id", "_tx")
    pairs = p.join(r, p.tx_id == r._tx).drop("_tx")
    at = F.greatest("pay_ts", "receipt_ts")
    # One withdrawal per payment row, so repeated payments lose a padded row each.
    earliest = r.groupBy(F.col("_tx").alias("tx_id")).agg(F.min("receipt_ts").alias("_earliest"))
    first = p.join(earliest, "tx_id").withColumn("_first", F.greatest("pay_ts", "_earliest"))
    padded_plus = p.select(F.lit("+").alias("op"), F.col("pay_ts").alias("at"), "tx_id", "order_id", "pay_ts",
                           F.lit(None).cast("bigint").alias("receipt_ts"),
                           F.lit(None).cast("string").alias("pay_channel"))
    padded_minus = first.select(F.lit("-").alias("op"), F.col("_first").alias("at"), "tx_id", "order_id", "pay_ts",
                                F.lit(None).cast("bigint").alias("receipt_ts"),
                                F.lit(None).cast("string").alias("pay_channel"))
    pair_plus = pairs.select(F.lit("+").alias("op"), at.alias("at"), "tx_id", "order_id", "pay_ts",
                             "receipt_ts", "pay_channel")
    return padded_plus.unionByName(padded_minus).unionByName(pair_plus)


def reconcile(orders: DataFrame, receipts: DataFrame, lower: int = -5, upper: int = 10) -> DataFrame:
    """One-to-one reconciliation per tx_id of the earliest payment and earliest receipt.

    ``matched`` when the receipt lies in ``[pay + lower, pay + upper]``;
    otherwise each existing side gives ``pay_without_receipt`` or
    ``receipt_without_pay``.
    """
    p = payments(orders).groupBy("tx_id").agg(F.min("pay_ts").alias("pay_ts"))
    r = receipts.groupBy("tx_id").agg(F.min("ts").alias("receipt_ts"))
    both = p.join(r, "tx_id", "full_outer")
    matched = (F.col("pay_ts").isNotNull() & F.col("receipt_ts").isNotNull()
               & F.col("receipt_ts").between(F.col("pay_ts") + lower, F.col("pay_ts") + upper))
    sides = F.when(matched, F.array(F.lit("matched"))).otherwise(F.array_compact(F.array(
        F.when(F.col("pay_ts").isNotNull(), F.lit("pay_without_receipt")),
        F.when(F.col("receipt_ts").isNotNull(), F.lit("receipt_without_pay")))))
    out = both.select("tx_id", F.explode(sides).alias("status"), "pay_ts", "receipt_ts")
    return out.select(
        "tx_id", "status",
        F.when(F.col("status") != "receipt_without_pay", F.col("pay_ts")).alias("pay_ts"),
        F.when(F.col("status") != "pay_without_receipt", F.col("receipt_ts")).alias("receipt_ts"))


def payment_receipt_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Payments and receipts reconciled one to one with time bounds."""
    session.prepare(spark)
    return reconcile(read_table(spark, root, "order_log"), read_table(spark, root, "receipt_log"))


PAYMENT_RECEIPT_RECONCILE_SQL = "WITH" + _PAYMENTS_SQL + """,
pp AS (SELECT tx_id, min(pay_ts) AS pay_ts FROM p GROUP BY tx_id),
rr AS (SELECT tx_id, min(ts) AS receipt_ts FROM receipt_log GROUP BY tx_id),
b AS (SELECT coalesce(pp.tx_id, rr.tx_id) AS tx_id, pay_ts, receipt_ts,
             pay_ts IS NOT NULL AND receipt_ts IS NOT NULL
             AND receipt_ts BETWEEN pay_ts - 5 AND pay_ts + 10 AS ok
      FROM pp FULL OUTER JOIN rr ON pp.tx_id = rr.tx_id)
SELECT tx_id, 'matched' AS status, pay_ts, receipt_ts FROM b WHERE ok
UNION ALL SELECT tx_id, 'pay_without_receipt', pay_ts, NULL FROM b WHERE NOT ok AND pay_ts IS NOT NULL
UNION ALL SELECT tx_id, 'receipt_without_pay', NULL, receipt_ts FROM b WHERE NOT ok AND receipt_ts IS NOT NULL
"""


def merged_payment_events(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Order events and receipts as one typed event stream, tagged by source."""
    o = orders.select(F.lit("order").alias("source"), "tx_id", "order_id", "event_type",
                      F.lit(None).cast("string").alias("pay_channel"), "ts")
    r = receipts.select(F.lit("receipt").alias("source"), "tx_id", F.lit(None).cast("bigint").alias("order_id"),
                        F.lit("receipt").alias("event_type"), "pay_channel", "ts")
    return o.unionByName(r)


def payment_events_merged(spark: SparkSession, root: str) -> DataFrame:
    """Order events and receipts merged into one event stream."""
    session.prepare(spark)
    return merged_payment_events(read_table(spark, root, "order_log"), read_table(spark, root, "receipt_log"))


PAYMENT_EVENTS_MERGED_SQL = """
SELECT 'order' AS source, tx_id, order_id, event_type, NULL::VARCHAR AS pay_channel, ts FROM order_log
UNION ALL
SELECT 'receipt', tx_id, NULL::BIGINT, 'receipt', pay_channel, ts FROM receipt_log
"""


def settlement_status(orders: DataFrame, receipts: DataFrame, timeout: int = PAY_TIMEOUT,
                      lower: int = -5, upper: int = 10) -> DataFrame:
    """Per created order: its first usable payment, whether in time, whether a receipt confirms it."""
    created = orders.where(F.col("event_type") == "create").groupBy("order_id").agg(F.min("ts").alias("create_ts"))
    first_pay = payments(orders).groupBy("order_id").agg(
        F.min(F.struct("pay_ts", "tx_id")).alias("_p"))
    o = created.join(first_pay, "order_id", "left").select(
        "order_id", "create_ts", F.col("_p.pay_ts").alias("pay_ts"), F.col("_p.tx_id").alias("tx_id"))
    r = receipts.select(F.col("tx_id").alias("_tx"), F.col("ts").alias("_rts")).distinct()
    cond = (o.tx_id == r._tx) & r._rts.between(o.pay_ts + lower, o.pay_ts + upper)
    confirmed = o.join(r, cond, "left").groupBy("order_id", "create_ts", "pay_ts", "tx_id") \
        .agg(F.max(F.col("_rts").isNotNull()).alias("receipt_ok"))
    in_time = F.coalesce((F.col("pay_ts") - F.col("create_ts")).between(0, timeout), F.lit(False))
    return confirmed.select("order_id", "create_ts", "pay_ts", "tx_id", in_time.alias("paid_in_time"),
                            F.coalesce("receipt_ok", F.lit(False)).alias("receipt_ok"))


def order_settlement_status(spark: SparkSession, root: str) -> DataFrame:
    """Per order: paid within 15 minutes, and confirmed by a receipt within bounds."""
    session.prepare(spark)
    return settlement_status(read_table(spark, root, "order_log"), read_table(spark, root, "receipt_log"))


ORDER_SETTLEMENT_STATUS_SQL = "WITH" + _PAYMENTS_SQL + """,
c AS (SELECT order_id, min(ts) AS create_ts FROM order_log WHERE event_type = 'create' GROUP BY order_id),
fp AS (SELECT order_id, arg_min(tx_id, (pay_ts, tx_id)) AS tx_id, min(pay_ts) AS pay_ts FROM p GROUP BY order_id),
o AS (SELECT c.order_id, c.create_ts, fp.pay_ts, fp.tx_id FROM c LEFT JOIN fp ON c.order_id = fp.order_id)
SELECT order_id, create_ts, pay_ts, tx_id,
       coalesce(pay_ts - create_ts BETWEEN 0 AND 900, false) AS paid_in_time,
       coalesce(EXISTS (SELECT 1 FROM receipt_log r WHERE r.tx_id = o.tx_id
                        AND r.ts BETWEEN o.pay_ts - 5 AND o.pay_ts + 10), false) AS receipt_ok
FROM o
"""
