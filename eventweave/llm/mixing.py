"""Mixing sources to target weights when documents may belong to several sources.

Documents are first summed by membership pattern, the set of sources they belong
to. A min-cost flow routes each pattern's words to the sources' quotas; reading a
pattern a second or third time costs more each time, so repeats are spread evenly.
Only one row per pattern reaches the driver, whatever the number of documents.
"""

from __future__ import annotations

import json
from collections import deque
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventweave.llm.columns import words
from eventweave.session import cut_lineage, prepare
from eventweave.sources.tables import read_table

MAX_REPEATS = 3
MAX_BROADCAST_ROWS = 100_000
WEIGHTS = (1, 2, 3)
_DIGIT, _LEVELS = 10, 3  # bits of the seeded order looked at per pass, and passes


@dataclass
class Mix:
    """How often to take the documents of each pattern, and the sources' sizes and targets.

    A document is taken ``times`` times, and once more if its place in the seeded
    order comes before ``cut``.
    """

    patterns: list[tuple[str, int, int]]
    sources: dict[str | None, tuple[int, float]]


def targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
            most: int = MAX_REPEATS) -> dict[str | None, float]:
    """Share the sum of all sizes by weight, with at most ``most`` times its size for a source.

    Sources take the weights in turn, ordered by name with null last. What goes
    beyond a source's limit is shared among the others by weight, until no
    target is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, open_, out = float(sum(sizes.values())), list(order), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if share * weight[s] > most * sizes[s]]
        for s in full or open_:
            out[s] = float(most * sizes[s]) if full else share * weight[s]
        left -= sum(out[s] for s in full)
        open_ = [s for s in open_ if s not in out]
    return out


def cheapest_flow(patterns: dict[str, int], members: dict[str, list], quotas: dict, most: int) -> dict[str, float]:
    """Words to take from each pattern, by successive cheapest paths.

    The n-th reading of a pattern's words costs n - 1 per word. Every path fills
    a reading or a quota, so their number follows that of patterns and sources.
    """
    left = {s: float(q) for s, q in quotas.items()}
    used = dict.fromkeys(patterns, 0.0)
    sent = {(p, s): 0.0 for p in patterns for s in members[p]}
    by_source: dict = {}
    for p, s in sent:
        by_source.setdefault(s, []).append(p)
    tiny = 1e-6
    for reading in range(1, most + 1):
        # With all cheaper readings spent, every path from here costs the same: find any, breadth first.
        for start in sorted(patterns):
            while reading * patterns[start] - used[start] > tiny:
                came: dict = {("p", start): None}
                queue, end = deque([("p", start)]), None
                while queue and end is None:
                    kind, at = node = queue.popleft()
                    if kind == "s" and left[at] > tiny:
                        end = node
                    following = [("s", s) for s in members[at]] if kind == "p" else [
                        ("p", p) for p in by_source[at] if sent[p, at] > tiny]
                    for x in following:
                        if x not in came:
                            came[x] = node
                            queue.append(x)
                if end is None:
                    break
                path = [end]
                while came[path[-1]]:
                    path.append(came[path[-1]])
                steps = list(zip(path[1:], path))
                room = min([left[end[1]], reading * patterns[start] - used[start],
                            *(sent[b[1], a[1]] for a, b in steps if a[0] == "s")])
                for a, b in steps:
                    sent[(a[1], b[1]) if a[0] == "p" else (b[1], a[1])] += room if a[0] == "p" else -room
                left[end[1]] -= room
                used[start] += room
    return used


def pattern_of(sources: Column) -> Column:
    """The set of sources as text; null is a source of its own."""
    return F.to_json(F.array_sort(F.array_distinct(sources)))


def place(doc: Column, seed: int = 0) -> Column:
    """A document's place in the seeded order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc), 64 - _DIGIT * _LEVELS)


def measure(docs: DataFrame, doc: str, text: str, sources: Column, seed: int = 0) -> DataFrame:
    """``(doc, pattern, place, size)`` of every document, its size being its number of words."""
    return cut_lineage(docs.select(F.col(doc).alias("doc"), pattern_of(sources).alias("pattern"),
                                   place(F.col(doc), seed).alias("place"),
                                   F.size(words(F.col(text))).cast("long").alias("size")))


def plan(measured: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_REPEATS) -> Mix:
    """Solve the mix for measured documents."""
    patterns = {r["pattern"]: r["size"] for r in measured.groupBy("pattern").agg(F.sum("size").alias("size")).collect()}
    members = {p: json.loads(p) for p in patterns}
    sizes: dict = {}
    for p, names in members.items():
        for s in names:
            sizes[s] = sizes.get(s, 0) + patterns[p]
    # Overlapping sources count shared documents in each of their sizes, but only once in the total.
    quotas = targets(sizes, weights, most)
    scale = sum(patterns.values()) / max(sum(quotas.values()), 1)
    quotas = {s: q * min(1.0, scale) for s, q in quotas.items()}
    taken = cheapest_flow(patterns, members, quotas, most)
    times = {p: min(int(taken[p] / n + 1e-9), most) if n else 0 for p, n in patterns.items()}
    rest = {p: taken[p] - times[p] * n for p, n in patterns.items()}
    cuts = _cuts(measured, {p: r for p, r in rest.items() if r > 0.5})
    return Mix([(p, times[p], cuts.get(p, 0)) for p in patterns], {s: (sizes[s], quotas[s]) for s in sizes})


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Rows held by the driver as a table, sent to every task if there are few enough.

    That spares the documents a shuffle by pattern, in which one source may hold
    a third of them.
    """
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= MAX_BROADCAST_ROWS else table


def _cuts(measured: DataFrame, wanted: dict[str, float]) -> dict[str, int]:
    """Where to cut each pattern's seeded order so that the words before come nearest to ``wanted``.

    Each pass sums the words by the next ten bits of the order and goes on within
    the one cell where the sum is reached, so no pattern is ever sorted.
    """
    if not wanted:
        return {}
    spark = measured.sparkSession
    state = [(p, 0, float(w)) for p, w in wanted.items()]
    for level in range(1, _LEVELS + 1):
        shift = _DIGIT * (_LEVELS - level)
        cell = F.shiftright("place", shift)
        found = _table(spark, state, "pattern string, prefix long, want double")
        sums = measured.join(found, "pattern").where(F.shiftright("place", shift + _DIGIT) == F.col("prefix")) \
            .groupBy("pattern", "want", cell.alias("cell")).agg(F.sum("size").alias("size"))
        upto = F.sum("size").over(Window.partitionBy("pattern").orderBy("cell"))
        inside = F.struct("cell", F.col("want") - F.col("upto") + F.col("size"), "size")
        reached = sums.withColumn("upto", upto).where("upto >= want - 0.5").groupBy("pattern").agg(F.min(inside).alias("x"))
        last = reached.collect()
        state = [(r["pattern"], r["x"][0], r["x"][1]) for r in last]
    # The last cell holds a document or so: take it if that brings the sum nearer.
    return {r["pattern"]: r["x"][0] + (2 * r["x"][1] >= r["x"][2]) for r in last}


def repeats(rows: DataFrame, mix: Mix) -> DataFrame:
    """``rows``, which have ``pattern`` and ``place``, with the number of times to take each."""
    chosen = _table(rows.sparkSession, mix.patterns, "pattern string, times int, cut long")
    return rows.join(chosen, "pattern").withColumn("times", F.col("times") + (F.col("place") < F.col("cut")).cast("int"))


def mixed(docs: DataFrame, doc: str = "doc_id", text: str = "text", source: str = "source", seed: int = 0,
          weights: tuple[int, ...] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """The documents of the mix; one taken several times is there as often.

    Documents without a word take no part. Rows with the same id share one fate,
    and reruns with the same seed agree.
    """
    mix = plan(measure(docs, doc, text, F.array(source), seed), weights, most)
    rows = docs.select(F.struct("*").alias("row"), pattern_of(F.array(source)).alias("pattern"),
                       place(F.col(doc), seed).alias("place"))
    return repeats(rows, mix).where("times > 0") \
        .select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words in a mix of sources weighted 1, 2, 3 in turn."""
    docs = read_table(prepare(spark), tables_dir, "documents")
    rows = measure(docs, "doc_id", "text", F.array("source"))
    mix = plan(rows)
    sources = _table(spark, [(s, *x) for s, x in mix.sources.items()], "source string, source_size long, target double")
    sources = sources.select(pattern_of(F.array("source")).alias("pattern"), "source_size", "target")
    return repeats(rows, mix).join(sources, "pattern") \
        .select(F.col("doc").alias("doc_id"), "size", "source_size", "target",
                (F.col("size") * F.col("times")).alias("taken"))
