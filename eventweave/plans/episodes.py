"""Periods in which a sensor's level stayed high, as a user-defined table aggregate."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave import session
from eventweave.operators import carried
from eventweave.sources.tables import read_table


class HighWater:
    """Runs of consecutive readings of at least ``level``, each given once the level has fallen.

    A stretch of readings comes down to how many runs it has begun, whether it opens within
    a run, and the run it ends in.
    """

    output = "id string, episode_no long, start_ts long, end_ts long, readings long, peak_vc int, fell_ts long"

    def __init__(self, level: int = 30):
        self.level = level

    def initial(self) -> dict:
        return {"any": False, "opens_high": False, "all_high": True, "begun": 0, "run": None}

    def merge(self, earlier: dict, later: dict) -> dict:
        if not (earlier["any"] and later["any"]):
            return earlier if earlier["any"] else later
        goes_on = bool(earlier["run"]) and later["opens_high"]
        run = later["run"]
        if goes_on and later["all_high"]:
            (start, _, n, peak), (_, end, more, other) = earlier["run"], run
            run = [start, end, n + more, max(peak, other)]
        return {"any": True, "opens_high": earlier["opens_high"], "all_high": earlier["all_high"] and later["all_high"],
                "begun": earlier["begun"] + later["begun"] - goes_on, "run": run}

    def step(self, key: str, state: dict, rows: pd.DataFrame) -> list[tuple]:
        given = []
        for ts, vc in zip(rows["ts"].tolist(), rows["vc"].tolist()):
            high, run = vc >= self.level, state["run"]
            if not state["any"]:
                state["any"], state["opens_high"] = True, high
            if high and run:
                state["run"] = [run[0], ts, run[2] + 1, max(run[3], vc)]
            elif high:
                state["begun"] += 1
                state["run"] = [ts, ts, 1, vc]
            else:
                if run:
                    given.append((key, state["begun"], *run, ts))
                state["run"], state["all_high"] = None, False
        return given

    def finish(self, key: str, state: dict) -> list[tuple]:
        return [(key, state["begun"], *state["run"], None)] if state["run"] else []


def high_water_episodes(readings: DataFrame, level: int = 30) -> DataFrame:
    """Each sensor's periods at or above ``level``, numbered by time; readings without a level don't count."""
    known = readings.where(F.col("vc").isNotNull()).select("id", "ts", "offset", "vc")
    return carried.apply(known, "id", ["ts", "offset"], HighWater(level)) \
        .where(F.col(carried.STATE).isNull()).drop(carried.STATE)


def sensor_high_water_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a sensor's level stayed at 30 or more."""
    return high_water_episodes(read_table(session.prepare(spark), root, "sensor_readings"))


SENSOR_HIGH_WATER_EPISODES_SQL = """
WITH r AS (SELECT *, lead(ts) OVER w AS next_ts, row_number() OVER w AS n FROM sensor_readings
           WHERE vc IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY ts, "offset")),
h AS (SELECT *, n - row_number() OVER (PARTITION BY id ORDER BY n) AS run FROM r WHERE vc >= 30)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY run) AS episode_no, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS readings, max(vc) AS peak_vc, arg_max({'t': next_ts}, n).t AS fell_ts
FROM h GROUP BY id, run
"""
