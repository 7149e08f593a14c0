"""Readings labelled by the switch value in force when they arrived, from two live streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave import session
from eventweave.operators import scan
from eventweave.sinks.versioned import VersionedTable
from eventweave.streaming import replay

LABELS = {"1": "1", "2": "2"}


def label(readings: DataFrame, switches: DataFrame, labels: dict[str, str], default: str) -> DataFrame:
    """Each reading with the label of the latest switch at or before its ``timestamp``.

    Of switches with equal timestamps the highest ``offset`` counts. Both sides are scanned
    second by second in parallel.
    """
    switch = F.struct("timestamp", "offset", "value")
    both = readings.withColumn("is_reading", F.lit(True)).unionByName(
        switches.select("timestamp", "offset", switch.alias("switch"), F.lit(False).alias("is_reading")),
        allowMissingColumns=True)
    in_force = scan.running(both, [], ["timestamp", "is_reading", "offset"], F.date_trunc("second", "timestamp"),
                            {"latest": scan.Running("max", F.col("switch"))})
    names = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair])
    found = F.coalesce(F.try_element_at(names, F.col("latest.value")), F.lit(default))
    return in_force.where("is_reading").select(*readings.columns, found.alias("label"))


class SwitchLabels:
    """Labels that don't depend on which of the two streams is read first.

    A reading is labelled as soon as it is read. A switch that is read later than readings
    after it has these labelled again, and nothing before it.
    """

    columns = "id string, ts long, vc int, timestamp timestamp, label string"

    def __init__(self, spark: SparkSession, folder: str, labels: dict[str, str] | None = None, default: str = "other"):
        self.spark, self.folder, self.default = session.prepare(spark), folder, default
        self.labels = labels or LABELS
        self.table = VersionedTable(spark, f"{folder}/labelled", {"offset": "long"}, self.columns)

    def _seen(self, kind: str, schema: str, batch: int) -> DataFrame:
        """Rows of one stream up to and including a batch."""
        return replay.batches(self.spark, f"{self.folder}/{kind}", schema, batch + 1)

    def step(self, batch: DataFrame, number: int) -> None:
        reading = "offset long, id string, ts long, vc int, timestamp timestamp"
        switch = "offset long, value string, timestamp timestamp"
        batch = session.cut_lineage(batch)
        for kind, schema, rows in (("readings", reading, batch.where("is_reading")),
                                   ("switches", switch, batch.where("NOT is_reading"))):
            rows.select(*[c.split()[0] for c in schema.split(", ")]).write.mode("overwrite") \
                .parquet(f"{self.folder}/{kind}/batch={number}")
        first = batch.groupBy("is_reading").agg(F.min("timestamp").alias("first")).collect()
        first = {r["is_reading"]: r["first"] for r in first}
        fresh = batch.where("is_reading").select("offset", "id", "ts", "vc", "timestamp")
        if False in first:
            again = self._seen("readings", reading, number).where(F.col("timestamp") >= first[False])
            fresh = fresh.where(F.col("timestamp") < first[False]).unionByName(again)
        switches = self._seen("switches", switch, number)
        # Switches before the one in force at the first of these readings have no say.
        if first:
            start = switches.where(F.col("timestamp") <= min(first.values())).agg(F.max("timestamp")).first()[0]
            switches = switches.where(F.col("timestamp") >= start) if start is not None else switches
        self.table.put(label(fresh, switches, self.labels, self.default), number)

    def update(self, readings: DataFrame, switches: DataFrame) -> DataFrame:
        """Take in what is new in both streams and return all readings with their labels."""
        both = readings.select("offset", "id", "ts", "vc", "timestamp", F.lit(True).alias("is_reading")).unionByName(
            switches.select("offset", "value", "timestamp", F.lit(False).alias("is_reading")), allowMissingColumns=True)
        replay.run_available(both, f"{self.folder}/checkpoint", self.step)
        return self.table.read().drop("timestamp")


def sensor_control_labels_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each live reading with the label of the switch value in force when it arrived."""
    session.prepare(spark)
    labels = SwitchLabels(spark, session.scratch_path(spark, "switch-labels"))
    return labels.update(replay.table_stream(spark, root, "sensor_feed"), replay.table_stream(spark, root, "control_log"))


SENSOR_CONTROL_LABELS_STREAM_SQL = """
SELECT r."offset", r.id, r.ts, r.vc, CASE WHEN c.value IN ('1', '2') THEN c.value ELSE 'other' END AS label
FROM sensor_feed r ASOF LEFT JOIN (SELECT "timestamp", arg_max({'v': value}, "offset").v AS value FROM control_log
                                   GROUP BY "timestamp") c ON r."timestamp" >= c."timestamp"
"""
