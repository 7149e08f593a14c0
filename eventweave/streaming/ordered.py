"""Order-dependent per-key rules on streams, driven by event time.

Rows reach a stream in no guaranteed order. :class:`OrderedProcessor` keeps
each key's rows in list state until the watermark passes them, then hands
them to the rule in (time, tie-breaker) order, and fires the rule's own
timers through event-time timers, so a rule written once as ``step`` /
``due`` gives the same result on a stream as the batch job on the table
(late rows beyond the watermark excepted).
"""

from __future__ import annotations

import json
import sys
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventweave.streaming.stateful import ROCKSDB


class NoDropRule:
    """Timer alerts when a level does not drop for ``duration`` seconds (per key).

    A first or non-decreasing reading arms a timer at ``ts + duration`` unless
    one is armed; a drop disarms it; a timer due at or before a reading's time
    fires before that reading is handled.
    """

    output = "id string, armed_ts long, fire_ts long"

    def __init__(self, duration: int = 10):
        self.duration = duration

    def initial(self) -> dict:
        return {"prev": None, "armed": None}

    def timer(self, state: dict):
        return None if state["armed"] is None else state["armed"] + self.duration

    def due(self, key, state: dict, now: int) -> list:
        if state["armed"] is not None and state["armed"] + self.duration <= now:
            out = [(key, state["armed"], state["armed"] + self.duration)]
            state["armed"] = None
            return out
        return []

    def step(self, key, state: dict, row: dict) -> list:
        vc = row["vc"]
        if vc is None or pd.isna(vc):
            return []
        vc, ts = int(vc), int(row["ts"])
        out = self.due(key, state, ts)
        if state["prev"] is not None and vc < state["prev"]:
            state["armed"] = None
        elif state["armed"] is None:
            state["armed"] = ts
        state["prev"] = vc
        return out


class FailureBurstRule:
    """Failure periods of ``horizon`` seconds with at least ``min_count`` failed logins (per user).

    A failure opens a period; failures up to ``first + horizon`` join it; a
    success inside closes it silently; the period is reported once a later
    row arrives or the watermark passes its end.
    """

    output = "user_id long, first_ts long, last_ts long, fails long"

    def __init__(self, horizon: int = 2, min_count: int = 2):
        self.horizon, self.min_count = horizon, min_count

    def initial(self) -> dict:
        return {"open": False, "first": 0, "last": 0, "count": 0}

    def timer(self, state: dict):
        return state["first"] + self.horizon + 1 if state["open"] else None

    def _close(self, key, state: dict) -> list:
        out = [(key, state["first"], state["last"], state["count"])] if state["count"] >= self.min_count else []
        state["open"] = False
        return out

    def due(self, key, state: dict, now: int) -> list:
        if state["open"] and state["first"] + self.horizon < now:
            return self._close(key, state)
        return []

    def step(self, key, state: dict, row: dict) -> list:
        ts = int(row["ts"])
        kind = row["event_type"]
        fail = kind is not None and str(kind).strip().lower() == "fail"
        out = []
        if state["open"]:
            if ts <= state["first"] + self.horizon:
                if fail:
                    state["count"], state["last"] = state["count"] + 1, ts
                else:
                    state["open"] = False
                return out
            out = self._close(key, state)
        if fail:
            state.update(open=True, first=ts, last=ts, count=1)
        return out


class ClickCapRule:
    """Per (user, ad) and local day: the ``limit``-th click raises one alert, reported when the day ends.

    The report carries the alert time and the day's total clicks, so it is
    final; the counter restarts at local midnight.
    """

    output = "user_id long, ad_id long, day date, alert_ts long, clicks long"

    def __init__(self, limit: int = 100, offset_seconds: int = 8 * 3600):
        self.limit, self.offset = limit, offset_seconds

    def initial(self) -> dict:
        return {"day": None, "count": 0, "alert": None}

    def _day(self, ts: int) -> int:
        return (ts + self.offset) // 86400

    def timer(self, state: dict):
        return None if state["day"] is None else (state["day"] + 1) * 86400 - self.offset

    def _report(self, key, state: dict) -> list:
        import datetime as dt

        out = []
        if state["alert"] is not None:
            day = dt.date(1970, 1, 1) + dt.timedelta(days=state["day"])
            out = [(key[0], key[1], day, state["alert"], state["count"])]
        state.update(day=None, count=0, alert=None)
        return out

    def due(self, key, state: dict, now: int) -> list:
        if state["day"] is not None and now >= (state["day"] + 1) * 86400 - self.offset:
            return self._report(key, state)
        return []

    def step(self, key, state: dict, row: dict) -> list:
        ts = int(row["ts"])
        out = []
        if state["day"] is not None and self._day(ts) != state["day"]:
            out = self._report(key, state)
        state["day"] = self._day(ts)
        state["count"] += 1
        if state["count"] == self.limit:
            state["alert"] = ts
        return out


class JumpRule:
    """Alerts when a reading differs from the key's previous non-null reading by more than ``threshold``."""

    output = "offset long, id string, ts long, vc int, prev_vc int"

    def __init__(self, threshold: int = 10):
        self.threshold = threshold

    def initial(self) -> dict:
        return {"prev": None}

    def timer(self, state: dict):
        return None

    def due(self, key, state: dict, now: int) -> list:
        return []

    def step(self, key, state: dict, row: dict) -> list:
        vc = row["vc"]
        if vc is None or pd.isna(vc):
            return []
        vc, prev = int(vc), state["prev"]
        state["prev"] = vc
        if prev is not None and abs(vc - prev) > self.threshold:
            return [(int(row["offset"]), key, int(row["ts"]), vc, prev)]
        return []


class TimerRule:
    """Passes each row on and fires one timer event per key ``after`` seconds past each row's time.

    Pending timer times are a set, so equal key and time fire once.
    """

    output = "kind string, id string, ts long, vc int, offset long"

    def __init__(self, after: int = 5):
        self.after = after

    def initial(self) -> dict:
        return {"pending": []}

    def timer(self, state: dict):
        return min(state["pending"]) if state["pending"] else None

    def due(self, key, state: dict, now: int) -> list:
        fired = sorted(t for t in state["pending"] if t <= now)
        state["pending"] = [t for t in state["pending"] if t > now]
        return [("timer", key, t, None, None) for t in fired]

    def step(self, key, state: dict, row: dict) -> list:
        ts = int(row["ts"])
        out = self.due(key, state, ts - 1)
        if ts + self.after not in state["pending"]:
            state["pending"].append(ts + self.after)
        vc = row["vc"]
        out.append(("row", key, ts, None if vc is None or pd.isna(vc) else int(vc), int(row["offset"])))
        return out


class LeftJoinChangelogRule:
    """Payments left-joined to receipts of the same transaction, as a retract stream.

    Input rows are a tagged union (``kind`` ``pay`` or ``receipt``). A payment
    emits a padded ``+`` row; the first receipt it meets withdraws that row
    (``-``) and every receipt adds a pair (``+``). Keys idle for ``ttl``
    seconds of event time drop their state, which bounds it.
    """

    output = ("op string, at long, tx_id string, order_id long, pay_ts long, receipt_ts long, "
              "pay_channel string")

    def __init__(self, ttl: int = 86400):
        self.ttl = ttl

    def initial(self) -> dict:
        return {"pays": [], "receipts": [], "last": None}

    def timer(self, state: dict):
        return None if state["last"] is None else state["last"] + self.ttl

    def due(self, key, state: dict, now: int) -> list:
        if state["last"] is not None and now >= state["last"] + self.ttl:
            state.update(pays=[], receipts=[], last=None)
        return []

    def step(self, key, state: dict, row: dict) -> list:
        ts = int(row["ts"])
        out = self.due(key, state, ts)
        state["last"] = ts
        if row["kind"] == "pay":
            pay = {"order_id": row["order_id"], "ts": ts, "paired": False}
            out.append(("+", ts, key, pay["order_id"], ts, None, None))
            for r in state["receipts"]:
                if not pay["paired"]:
                    out.append(("-", ts, key, pay["order_id"], ts, None, None))
                    pay["paired"] = True
                out.append(("+", ts, key, pay["order_id"], ts, r["ts"], r["channel"]))
            state["pays"].append(pay)
        else:
            rec = {"ts": ts, "channel": row["pay_channel"]}
            for pay in state["pays"]:
                if not pay["paired"]:
                    out.append(("-", ts, key, pay["order_id"], pay["ts"], None, None))
                    pay["paired"] = True
                out.append(("+", ts, key, pay["order_id"], pay["ts"], ts, rec["channel"]))
            state["receipts"].append(rec)
        return out


def payment_receipt_union(order_events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payments and receipts as one tagged stream keyed by tx_id (input of the changelog rule)."""
    pays = order_events.where((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != "")) \
        .select("tx_id", F.lit("pay").alias("kind"), "order_id", "ts", F.lit(None).cast("string").alias("pay_channel"))
    recs = receipts.select("tx_id", F.lit("receipt").alias("kind"), F.lit(None).cast("bigint").alias("order_id"),
                           "ts", "pay_channel")
    return pays.unionByName(recs)


class OrderedProcessor(StatefulProcessor):
    """Buffers a key's rows until the watermark passes them and replays them in order through a rule."""

    def __init__(self, rule, row_schema: str, order=("ts", "offset")):
        self.rule, self.row_schema, self.order = rule, row_schema, list(order)
        fields = [f.strip().split() for f in row_schema.split(",")]
        self.names = [f[0] for f in fields]
        numeric = {"long", "bigint", "int", "integer", "short", "smallint", "tinyint", "byte"}
        self.casts = [int if f[1].lower() in numeric else (lambda v: v) for f in fields]
        self.out_names = [f.strip().split()[0] for f in rule.output.split(",")]

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.buffer = handle.getListState("buffer", self.row_schema)
        self.state = handle.getValueState("state", "json string")

    def _load(self):
        return json.loads(self.state.get()[0]) if self.state.exists() else self.rule.initial()

    def _release(self, key, extra: list, watermark_s: int) -> pd.DataFrame:
        held = [dict(zip(self.names, r)) for r in self.buffer.get()] if self.buffer.exists() else []
        rows = sorted(held + extra, key=lambda r: tuple((r[o] is not None, r[o]) for o in self.order))
        ready = [r for r in rows if r[self.order[0]] <= watermark_s]
        later = [r for r in rows if r[self.order[0]] > watermark_s]
        state, out = self._load(), []
        k = key[0] if len(key) == 1 else tuple(key)
        for r in ready:
            out.extend(self.rule.step(k, state, r))
        out.extend(self.rule.due(k, state, watermark_s))
        self.state.update((json.dumps(state),))
        self.buffer.clear()
        if later:
            self.buffer.put([tuple(r[n] for n in self.names) for r in later])
        for t in self.handle.listTimers():
            self.handle.deleteTimer(t)
        wake = [t for t in [self.rule.timer(state), later[0][self.order[0]] if later else None] if t is not None]
        if wake:
            self.handle.registerTimer(min(wake) * 1000)
        return pd.DataFrame(out, columns=self.out_names)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        extra = [dict(zip(self.names, (None if pd.isna(v) else cast(v) for v, cast in zip(rec, self.casts))))
                 for frame in rows for rec in frame[self.names].itertuples(index=False, name=None)]
        yield self._release(key, extra, timerValues.getCurrentWatermarkInMs() // 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self._release(key, [], timerValues.getCurrentWatermarkInMs() // 1000)

    def close(self) -> None:
        pass


def ordered_stream(readings: DataFrame, rule, key="id", delay: str = "1 minute",
                   row_schema: str = "id string, ts long, vc int, offset long", order=("ts", "offset")) -> DataFrame:
    """Apply an ordered rule per key (a column or a list) to a stream with an epoch-seconds ``ts`` (append mode)."""
    from pyspark import cloudpickle

    from eventweave.session import ship_package

    spark = readings.sparkSession
    ship_package(spark)
    # The state planner runs in its own Python process; ship the rule's code with it.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    names = [f.strip().split()[0] for f in row_schema.split(",")]
    timed = readings.select(*names, F.timestamp_seconds("ts").alias("event_time")).withWatermark("event_time", delay)
    keys = [key] if isinstance(key, str) else list(key)
    return timed.groupBy(*keys).transformWithStateInPandas(
        OrderedProcessor(rule, row_schema, order), rule.output, "Append", "EventTime")
