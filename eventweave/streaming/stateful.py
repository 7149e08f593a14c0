"""Keyed user processors on streams, with state kept in Spark's state store.

The processor sees each key's new rows per micro-batch (applied in the key's
order within the batch) and keeps value, list and map state between batches,
so a key's history is never gathered in one place. The RocksDB state store
keeps large state off the heap.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class LevelTrackerProcessor(StatefulProcessor):
    """Stream twin of the batch level tracker: previous reading, last three readings, level counts."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.previous = handle.getValueState("previous", "vc int")
        self.recent = handle.getListState("recent", "vc int")
        self.levels = handle.getMapState("levels", "vc int", "seen long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows)).sort_values(["ts", "offset"])
        prev = self.previous.get()[0] if self.previous.exists() else None
        recent = [r[0] for r in self.recent.get()] if self.recent.exists() else []
        out = []
        for off, vc in zip(batch["offset"].tolist(), batch["vc"].tolist()):
            if vc is None or pd.isna(vc):
                out.append((off, key[0], prev, list(recent), 0))
                continue
            vc = int(vc)
            seen = (self.levels.getValue((vc,))[0] if self.levels.containsKey((vc,)) else 0) + 1
            self.levels.updateValue((vc,), (seen,))
            recent = (recent + [vc])[-3:]
            out.append((off, key[0], prev, list(recent), seen))
            prev = vc
        if prev is not None:
            self.previous.update((prev,))
        self.recent.put([(v,) for v in recent])
        yield pd.DataFrame(out, columns=["offset", "id", "prev_vc", "recent", "level_seen"])

    def close(self) -> None:
        pass


def keyed_levels(readings: DataFrame) -> DataFrame:
    """Run :class:`LevelTrackerProcessor` per sensor over a reading stream (append mode)."""
    import sys

    from pyspark import cloudpickle

    from eventweave.session import ship_package

    ship_package(readings.sparkSession)
    # The state planner runs in its own Python process; ship the processor's code with it.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    readings.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return readings.groupBy("id").transformWithStateInPandas(
        LevelTrackerProcessor(), "offset long, id string, prev_vc int, recent array<int>, level_seen long",
        "Append", "None")
