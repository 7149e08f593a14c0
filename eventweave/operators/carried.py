"""User-defined rules over each key's rows in order, with a hot key spread over many tasks.

Rows are sorted by key and order across the whole cluster and cut into even stretches, so
a busy key fills several. A rule keeps a small state per key, and the state after two
neighbouring stretches can be merged from theirs. First every task folds the last key of
its stretch, the only one that may go on in the next; then each task runs the rule from
the state that its first key has reached. One Arrow batch is in memory at a time.

A state that an earlier run has left behind is one more row, ahead of its key's rows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from eventweave.session import cut_lineage, ship_package

STATE = "_state"


class Rule(Protocol):
    """What a key's rows mean; states hold only what JSON can."""

    output: str  # columns of the rows that the rule gives, the key among them

    def initial(self) -> dict:
        """The state before a stretch of rows."""

    def merge(self, earlier: dict, later: dict) -> dict:
        """The state after two neighbouring stretches, from the state of each alone."""

    def step(self, key, state: dict, rows: pd.DataFrame) -> list[tuple]:
        """Take in the next rows of a key: change ``state`` and return the rows they give."""

    def finish(self, key, state: dict) -> list[tuple]:
        """Rows to give when a key has no more rows."""


def _by_key(batch: pd.DataFrame, key: str) -> Iterator[tuple[object, pd.DataFrame]]:
    """The stretches of equal keys in a sorted batch; keys are not null."""
    keys = batch[key]
    starts = [*(keys != keys.shift()).to_numpy().nonzero()[0], len(batch)]
    for start, end in zip(starts, starts[1:]):
        yield keys.iloc[start], batch.iloc[start:end]


def apply(rows: DataFrame, key: str, order: Sequence[str], rule: Rule, states: DataFrame | None = None,
          last: bool = True) -> DataFrame:
    """What ``rule`` gives for every key's rows in ``order``, and each key's final state.

    Final states are rows of their own, with the key and the column ``_state``; elsewhere
    that column is null. ``states`` are those of an earlier run; with ``last`` every key's
    rows end here. Rows with a null key are left out.
    """
    spark = rows.sparkSession
    ship_package(spark)
    names = [c.split()[0] for c in rule.output.split(", ")]
    rows = rows.where(F.col(key).isNotNull()).withColumn(STATE, F.lit(None).cast("string"))
    if states is not None:
        # Zeros keep whole numbers whole in pandas, where a null would turn them into doubles.
        unused = [F.lit(0 if isinstance(f.dataType, NumericType) else None).cast(f.dataType).alias(f.name)
                  for f in rows.schema if f.name not in (key, STATE)]
        rows = rows.unionByName(states.select(key, STATE, *unused))
    sorting = [F.col(key), F.col(STATE).isNull(), *map(F.col, order)]
    rows = cut_lineage(rows.repartitionByRange(*sorting).sortWithinPartitions(*sorting))

    def take(name, state: dict | None, some: pd.DataFrame) -> tuple[dict, list[tuple]]:
        """Run the rule over some rows of a key, whose first may be a state."""
        saved = some[STATE].iloc[0]
        if isinstance(saved, str):
            state, some = json.loads(saved), some.iloc[1:]
        state = rule.initial() if state is None else state
        return state, rule.step(name, state, some) if len(some) else []

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = name = state = None
        for batch in batches:
            if batch.empty:
                continue
            first = batch[key].iloc[0] if first is None else first
            latest = batch[key].iloc[-1]
            state = state if latest == name else None
            name = latest
            state, _ = take(name, state, batch[batch[key] == name])
        if name is not None:
            yield pd.DataFrame({"task": [TaskContext.get().partitionId()], "alone": [bool(first == name)],
                                "first": [str(first)], "name": [str(name)],
                                "state": [json.dumps(state)]})

    # One row per task, however many rows or keys there are.
    ends = rows.mapInPandas(fold, "task int, alone boolean, first string, name string, state string").collect()
    starts, goes_on, before, reached = {}, set(), None, None
    for end in sorted(ends, key=lambda e: e.task):
        own = json.loads(end.state)
        if before and end.first == before.name:
            starts[end.task] = reached
            goes_on.add(before.task)
            own = rule.merge(reached, own) if end.alone else own
        before, reached = end, own
    edges = spark.sparkContext.broadcast((starts, goes_on))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        starts, goes_on = edges.value
        name, state = None, None

        def end() -> list[tuple]:
            """What the rule gives at the end of a key, then the key's final state."""
            final = tuple(name if c == key else None for c in names) + (json.dumps(state),)
            return [*((*row, None) for row in (rule.finish(name, state) if last else [])), final]

        for batch in batches:
            found = []
            for latest, some in _by_key(batch, key):
                if name is None:
                    state = json.loads(json.dumps(starts.get(task)))
                elif latest != name:
                    found += end()
                    state = None
                name = latest
                state, given = take(name, state, some)
                found += ((*row, None) for row in given)
            yield pd.DataFrame(found, columns=[*names, STATE], dtype=object)
        if name is not None and task not in goes_on:
            yield pd.DataFrame(end(), columns=[*names, STATE], dtype=object)

    return rows.mapInPandas(run, f"{rule.output}, {STATE} string")
