"""User-defined rules on streams: each micro-batch goes on from the state that the last one left."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.operators import carried
from eventweave.session import cut_lineage, prepare
from eventweave.sinks.versioned import VersionedTable
from eventweave.streaming import replay


class CarriedStream:
    """A rule applied to a stream's rows by key, for rows that arrive in ``order`` of each key.

    ``folder`` keeps the output, the states and the checkpoint. A batch reads the states of
    its own keys only. A repeated batch starts from the same states and writes the same
    output again.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, key_type: str, order: Sequence[str],
                 rule: carried.Rule):
        self.spark, self.folder, self.key, self.order, self.rule = prepare(spark), folder, key, list(order), rule
        self.states = VersionedTable(spark, f"{folder}/states", {key: key_type}, f"{carried.STATE} string")

    def step(self, batch: DataFrame, number: int) -> None:
        known = self.states.read(before=number).join(batch.select(self.key).distinct(), self.key, "left_semi")
        found = cut_lineage(carried.apply(batch, self.key, self.order, self.rule, known, last=False))
        found.where(F.col(carried.STATE).isNull()).drop(carried.STATE) \
            .write.mode("overwrite").parquet(f"{self.folder}/rows/batch={number}")
        self.states.put(found.where(F.col(carried.STATE).isNotNull()).select(self.key, carried.STATE), number)

    def update(self, rows: DataFrame) -> DataFrame:
        """Take in what is new in a stream and return all rows given so far."""
        replay.run_available(rows, f"{self.folder}/checkpoint", self.step)
        return replay.batches(self.spark, f"{self.folder}/rows", self.rule.output)
