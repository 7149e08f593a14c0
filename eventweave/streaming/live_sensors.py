"""Live figures per sensor after each arriving reading."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from eventweave import session
from eventweave.streaming import replay
from eventweave.streaming.carried import CarriedStream

ARRIVAL = ["timestamp", "offset"]


class LiveMetrics:
    """Running figures, the three highest readings, new levels and count windows in one state.

    A reading without a level counts as a reading and adds nothing else. Sums over the last
    readings come from the last five, null ones included.
    """

    output = ("offset long, id string, readings long, vc_sum long, vc_avg double, vc_max int, max_offset long, "
              "top3 array<int>, new_level boolean, last3_sum long, tumbling5_sum long, sliding5_sum long")

    def initial(self) -> dict:
        return {"readings": 0, "known": 0, "sum": 0, "max": None, "max_offset": None, "top": [], "levels": [], "last": []}

    def merge(self, earlier: dict, later: dict) -> dict:
        highest = later if later["known"] and (not earlier["known"] or later["max"] >= earlier["max"]) else earlier
        return {**{name: earlier[name] + later[name] for name in ("readings", "known", "sum")},
                "max": highest["max"], "max_offset": highest["max_offset"],
                "top": heapq.nlargest(3, earlier["top"] + later["top"]),
                "levels": sorted({*earlier["levels"], *later["levels"]}),
                "last": (earlier["last"] + later["last"])[-5:]}

    def step(self, key: str, state: dict, rows: pd.DataFrame) -> list[tuple]:
        def total(some: list) -> int | None:
            known = [v for v in some if v is not None]
            return sum(known) if known else None

        levels, given = set(state["levels"]), []
        for offset, vc in zip(rows["offset"].tolist(), rows["vc"].tolist()):
            vc = None if pd.isna(vc) else int(vc)
            new = vc is not None and vc not in levels
            state["readings"] += 1
            state["last"] = last = [*state["last"], vc][-5:]
            if vc is not None:
                levels.add(vc)
                state["known"] += 1
                state["sum"] += vc
                state["top"] = sorted([*state["top"], vc], reverse=True)[:3]
                if state["max"] is None or vc >= state["max"]:
                    state["max"], state["max_offset"] = vc, offset
            n, known = state["readings"], state["known"]
            given.append((offset, key, n, state["sum"] if known else None, state["sum"] / known if known else None,
                          state["max"], state["max_offset"], list(state["top"]), new, total(last[-3:]),
                          total(last) if n % 5 == 0 else None, total(last) if n % 2 == 0 else None))
        state["levels"] = sorted(levels)
        return given

    def finish(self, key: str, state: dict) -> list[tuple]:
        return []


def live_metrics(spark: SparkSession, folder: str) -> CarriedStream:
    """The live figures kept in ``folder``; ``update`` takes in a stream of readings."""
    return CarriedStream(spark, folder, "id", "string", ARRIVAL, LiveMetrics())


def sensor_live_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's running figures, top three and count-window sums after every reading."""
    session.prepare(spark)
    feed = replay.table_stream(spark, root, "sensor_feed")
    return live_metrics(spark, session.scratch_path(spark, "live-metrics")).update(feed)


_LAST = "(PARTITION BY id ORDER BY \"timestamp\", \"offset\" ROWS BETWEEN {} PRECEDING AND CURRENT ROW)"
SENSOR_LIVE_METRICS_SQL = f"""
WITH r AS (SELECT *, count(*) OVER w AS n, sum(vc) OVER w AS s, avg(vc) OVER w AS a, max(vc) OVER w AS m,
             max(CASE WHEN vc IS NOT NULL THEN {{'vc': vc, 't': "timestamp", 'o': "offset"}} END) OVER w AS best,
             list(vc) FILTER (WHERE vc IS NOT NULL) OVER w AS seen,
             vc IS NOT NULL AND row_number() OVER (PARTITION BY id, vc ORDER BY "timestamp", "offset") = 1 AS fresh,
             sum(vc) OVER {_LAST.format(2)} AS s3, sum(vc) OVER {_LAST.format(4)} AS s5
           FROM sensor_feed WINDOW w AS {_LAST.format("UNBOUNDED")})
SELECT "offset", id, n AS readings, s::BIGINT AS vc_sum, a AS vc_avg, m AS vc_max, best.o AS max_offset,
       coalesce(list_reverse_sort(seen)[:3], []) AS top3, fresh AS new_level, s3::BIGINT AS last3_sum,
       CASE WHEN n % 5 = 0 THEN s5::BIGINT END AS tumbling5_sum, CASE WHEN n % 2 = 0 THEN s5::BIGINT END AS sliding5_sum
FROM r
"""
