"""Near-duplicate documents by SimHash with a generalised pigeonhole search.

Fingerprints are compared on groups of bits. Correlated bits share a group, and
each group gets its own distance threshold, so that uneven groups do not flood
the search with candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from eventweave.llm.components import connected_groups
from eventweave.session import cut_lineage, prepare
from eventweave.sources.tables import read_table

BITS = 64
_CHUNK = 1 << 15
# A bucket with more fingerprints than this is resolved by shared neighbours, not pair by pair.
MAX_BUCKET = 64


def simhash(text: str | None, width: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of the word shingles of a text, as a signed integer.

    A-Z is lower-cased and words end at ASCII white space. A bit is set when over
    half of the shingles' XXH64 hashes have it. A text of fewer than ``width``
    words is one shingle; a null or blank text gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    starts = [islice(words, k, None) for k in range(min(width, len(words)))]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*starts)), repeat(seed))
    counts, n = np.zeros(BITS, np.int64), 0
    while len(block := np.fromiter(islice(hashes, _CHUNK), "<u8")):
        bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += np.add.reduce(bits, axis=0, dtype=np.uint32)
        n += len(block)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """The SimHash of every text of a column, in Arrow batches."""
    @F.pandas_udf(LongType())
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, width) for t in batch], dtype="int64")

    return hashed(text)


def bit_statistics(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bit i and bit j set, over all of them: 64 x 64 counts."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            for at in range(0, len(batch), _CHUNK):
                raw = batch["fp"].to_numpy("<i8")[at:at + _CHUNK].view(np.uint8).reshape(-1, 8)
                bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
                both += bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS), "n": both.ravel().astype(np.int64)})

    out = np.zeros(BITS * BITS)
    for row in prints.select("fp").mapInPandas(counted, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out.reshape(BITS, BITS)


def group_bits(both: np.ndarray, n: int, groups: int) -> list[list[int]]:
    """Split the bits into groups of near-equal size, each grown from its most correlated bits."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    related = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    free, out = list(range(BITS)), []
    for k in range(groups, 0, -1):
        group = [free.pop(0)]
        while len(group) < -(-(len(free) + len(group)) // k):
            group.append(free.pop(int(np.argmax(related[np.ix_(group, free)].sum(axis=0)))))
        out.append(sorted(group))
    return out


def agreement(both: np.ndarray, n: int, group: list[int], most: int) -> np.ndarray:
    """Estimated chance that two fingerprints differ in at most 0, 1, ... ``most`` bits of a group.

    Walks along the group's bits; the chance to agree on a bit depends on
    whether the pair agreed on the one before, as their joint frequencies say.
    """
    p = np.diag(both) / max(n, 1)
    agree = p ** 2 + (1 - p) ** 2
    state = np.zeros((2, most + 1))  # by disagreement on the last bit, then by differing bits so far
    state[0, 0] = 1
    for k, b in enumerate(group):
        stay = [agree[b], agree[b]]
        if k:
            a, x = group[k - 1], both[group[k - 1], b] / max(n, 1)
            joint = x ** 2 + (p[a] - x) ** 2 + (p[b] - x) ** 2 + (1 - p[a] - p[b] + x) ** 2
            stay = [joint / agree[a], (agree[b] - joint) / max(1 - agree[a], 1e-12)]
        stay = np.clip(stay, 0, 1)
        step = np.zeros_like(state)
        step[0] = stay @ state
        step[1, 1:] = (1 - stay) @ state[:, :-1]
        state = step
    return np.cumsum(state.sum(axis=0))


def plan_masks(both: np.ndarray, n: int, max_bits: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_bits`` agree under at least one.

    If the thresholds t of the groups satisfy sum(t + 1) = max_bits + 1, a pair
    within ``max_bits`` is within t in some group. For every number of groups,
    dynamic programming spends this sum where keys plus estimated candidates
    cost least; the cheapest plan wins. A threshold t becomes one mask for each
    choice of t bits of the group to ignore.
    """
    plans = []
    for count in range(1, max_bits + 2):
        groups = group_bits(both, n, count)
        best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            near = agreement(both, n, group, max_bits)
            step: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, chosen) in best.items():
                for t in range(-1, max_bits - spent + 1):
                    masks = list(combinations(group, t)) if t >= 0 else []
                    total = cost + len(masks) * n + (near[t] * n * n / 2 if t >= 0 else 0)
                    if total < step.get(spent + t + 1, (np.inf,))[0]:
                        full = sum(1 << b for b in group)
                        step[spent + t + 1] = (total, chosen + [full - sum(1 << b for b in m) for m in masks])
            best = step
        plans.append(best[max_bits + 1])
    return min(plans, key=lambda x: x[0])[1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def similar_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at ``max_bits`` or fewer differing bits.

    Fingerprints meet in buckets, one for each mask and masked value. In small
    buckets every pair is verified. Members of large buckets are instead linked
    through the values between them: a pair within d bits has a value within
    d // 2 of one and the rest of the other, and all that share a value as near
    members are linked to the smallest of them. That takes work in proportion to
    the members, never to their pairs, and loses no connection.
    """
    n = prints.count()
    masks = plan_masks(bit_statistics(prints), n, max_bits)
    keys = cut_lineage(prints.select("fp", F.posexplode(F.array(
        *[F.col("fp").bitwiseAND(F.lit(_signed(m)).cast("long")) for m in masks])).alias("mask", "value")))
    at = ["mask", "value"]
    large = keys.groupBy(at).agg(F.count("*").alias("n")).where(F.col("n") > MAX_BUCKET).select(at)
    small = keys.join(large, at, "left_anti")
    pairs = small.withColumnRenamed("fp", "a").join(small.withColumnRenamed("fp", "b"), at) \
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)) \
        .select("a", "b")
    crowd = keys.join(large, at, "left_semi").select("fp").distinct()
    return pairs.union(_through_neighbours(crowd, max_bits))


def _through_neighbours(prints: DataFrame, max_bits: int) -> DataFrame:
    near, far = max_bits // 2, max_bits - max_bits // 2

    def moved(least: int, most: int, close: bool) -> Column:
        flips = F.array(*[F.lit(_signed(sum(1 << b for b in bits))).cast("long")
                          for r in range(least, most + 1) for bits in combinations(range(BITS), r)])
        return F.transform(flips, lambda m: F.struct(F.col("fp").bitwiseXOR(m).alias("value"), F.lit(close).alias("near")))

    around = moved(0, near, True) if near == far else F.concat(moved(0, near, True), moved(far, far, False))
    around = prints.select("fp", F.explode(around).alias("x")).select("fp", "x.*")
    centre = around.groupBy("value").agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("b"), F.count("*").alias("n")) \
        .where("n > 1 AND b IS NOT NULL").select("value", "b")
    return around.join(centre, "value").where("fp <> b").select(F.col("fp").alias("a"), "b")


def near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text", width: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """One row per document: ``(doc, fp, component)``.

    Documents are linked when their fingerprints differ in ``max_bits`` or fewer
    bits; ``component`` is the smallest id reachable over links, the document's
    own included. Equal fingerprints are one node of the graph, so thousands of
    copies cost one. Null and blank texts share fingerprint zero and are linked
    like any others. Repeated rows give repeated results.
    """
    rows = cut_lineage(docs.select(F.col(doc).alias("doc"), fingerprint(F.col(text), width).alias("fp")))
    prints = cut_lineage(rows.groupBy("fp").agg(F.min("doc").alias("first")))
    groups = connected_groups(similar_pairs(prints.select("fp"), max_bits), "a", "b").withColumnRenamed("node", "fp")
    rooted = prints.join(groups, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"), "first")
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return rows.join(rooted.join(lowest, "root").select("fp", "component"), "fp").select("doc", "fp", "component")


def one_of_each(docs: DataFrame, doc: str = "doc_id", text: str = "text", width: int = 3,
                max_bits: int = 2) -> DataFrame:
    """The documents without near-duplicates: the one with the smallest id of each group stays.

    Rows are told apart by id and text together, so ids may repeat or be null; a row
    without an id stays only if its whole group has none.
    """
    key = F.xxhash64(F.col(doc).isNull(), F.col(doc), F.col(text).isNull(), F.col(text))
    rows = docs.select(F.struct(F.col(doc).isNull().alias("unnamed"), F.col(doc).alias("id"), key.alias("key")).alias("doc"),
                       F.col(text).alias("text"))
    found = near_duplicates(rows, "doc", "text", width, max_bits) \
        .where(F.col("doc").eqNullSafe(F.col("component"))).select(F.col("doc.key").alias("_key")).distinct()
    return docs.withColumn("_key", key).join(found, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(prepare(spark), tables_dir, "documents"))
    return found.select(F.col("doc").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))
