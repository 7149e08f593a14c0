"""Hard negatives: rows of another label that score almost as high as an anchor's own kind.

Scores are exact whole-number products. Components are shifted to be non-negative,
and those of several candidates share one wide integer, each in a field of its own.
One multiplication per anchor component then serves all of them, and the fields of
the sum hold their products. A double holds integers of 53 bits exactly, so these
sums run as ordinary matrix products.

Anchors meet all other rows block by block. Blocks have a bounded number of rows,
whatever their labels, so no label, vector or anchor can fill a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventweave.session import cut_lineage

# Rows in a block on average, and candidates scored at once within it.
BLOCK, TILE = 16_384, 4_096
# Larger components have no 64-bit score in 4,096 dimensions.
LARGEST = 1 << 24


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector`` with every component ``x`` turned into ``floor(scale * x)``.

    Rows with a null label, a null or empty vector, or a component that is null, not
    finite or beyond ``LARGEST`` after scaling are left out.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))
    return rows.where(F.col("label").isNotNull() & (F.size("embedding") > 0) & usable) \
        .select("vec_id", "label", F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector"))


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every candidate, one row per anchor."""
    n, width = candidates.shape
    low_a, low_c = anchors.min(), candidates.min()
    a, c = anchors - low_a, candidates - low_c
    field = max(1, int(width * int(a.max()) * int(c.max())).bit_length())
    fields = 53 // field
    if fields:
        c = np.pad(c, ((0, -n % fields), (0, 0))).reshape(fields, -1, width)
        wide = sum(c[k].astype(np.float64) * 2.0 ** (k * field) for k in range(fields))
        sums = (a.astype(np.float64) @ wide.T).astype(np.int64)
        mask = (1 << field) - 1
        raw = np.concatenate([sums >> (k * field) & mask for k in range(fields)], axis=1)[:, :n]
    else:
        raw = a @ c.T
    # Take back what the shifts have added.
    return raw + low_c * anchors.sum(axis=1)[:, None] + low_a * (candidates.sum(axis=1) - width * low_c)


def best(scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, the earlier position first among equals."""
    at = np.arange(len(scores))
    if len(scores) > count:
        at = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return at[np.argsort(-scores[at], kind="stable")][:count]


def _meet(anchors: DataFrame, rows: DataFrame, pick: Callable, schema: str) -> DataFrame:
    """``pick(anchor, candidates, their scores)`` for every anchor and every block of rows.

    Vectors of different length have no product and never meet.
    """
    blocks = max(rows.count() // BLOCK + 1, rows.sparkSession.sparkContext.defaultParallelism)
    anchor_blocks = anchors.count() // BLOCK + 1

    def spread(of: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        # Fresh column names keep the two sides apart, as both come from the same rows.
        return of.toDF(*of.columns).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))) \
            .withColumn("width", F.size("vector"))

    def block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            right = right.sort_values("vec_id")
            ours = np.stack(left["vector"].to_numpy()).astype(np.int64)
            theirs = np.stack(right["vector"].to_numpy()).astype(np.int64)
            ids, labels = right["vec_id"].to_numpy(), right["label"].to_numpy()
            some = list(left.drop(columns="vector").itertuples(index=False))
            for start in range(0, len(some), 256):
                for at in range(0, len(ids), TILE):
                    part = slice(at, at + TILE)
                    scores = packed_scores(ours[start:start + 256], theirs[part])
                    for anchor, row in zip(some[start:start + 256], scores):
                        found.extend(pick(anchor, ids[part], labels[part], row))
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    keys = ["row_block", "anchor_block", "width"]
    return spread(anchors, "anchor_block", anchor_blocks, "row_block", blocks).groupBy(keys) \
        .cogroup(spread(rows, "row_block", blocks, "anchor_block", anchor_blocks).groupBy(keys)) \
        .applyInPandas(block, schema)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   near: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of another label.

    ``rows`` are those of :func:`whole_vectors`. A row's score is its product with
    the anchor; higher scores come first, and the smaller ``vec_id`` among equals. An
    anchor's positives are its best rows of the same label. Negatives score no higher
    than the positive and at least ``near`` percent of it, so a positive below zero
    has none. Rows that repeat an id count one by one, but never for an anchor of
    that id; of anchors with the same id the least label and vector counts.
    """
    rows = cut_lineage(rows.select("vec_id", "label", "vector"))
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("a")) \
        .select("vec_id", "a.*")

    def same_label(anchor, ids, labels, scores) -> Iterator[tuple]:
        own = np.flatnonzero((labels == anchor.label) & (ids != anchor.vec_id))
        for i in own[best(scores[own], positives)]:
            yield anchor.vec_id, ids[i], scores[i]

    def ranked(found: DataFrame, keys: list[str], other: str, score: str, count: int) -> DataFrame:
        order = Window.partitionBy(keys).orderBy(F.desc(score), other)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    kin = cut_lineage(ranked(_meet(anchors, rows, same_label, "anchor_id long, positive_id long, positive_score long"),
                             ["anchor_id"], "positive_id", "positive_score", positives).drop("rank"))
    goals = kin.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")) \
        .agg(F.collect_set("positive_score").alias("goals"))

    def other_label(anchor, ids, labels, scores) -> Iterator[tuple]:
        goals = anchor.goals
        near_enough = (100 * scores >= near * goals.min()) & (scores <= goals.max())
        other = np.flatnonzero(near_enough & (labels != anchor.label) & (ids != anchor.vec_id))
        for goal in goals if len(other) else ():
            fit = other[(100 * scores[other] >= near * goal) & (scores[other] <= goal)]
            for i in fit[best(scores[fit], negatives)]:
                yield anchor.vec_id, goal, ids[i], scores[i]

    found = _meet(anchors.join(goals, "vec_id"), rows, other_label,
                  "anchor_id long, positive_score long, negative_id long, negative_score long")
    found = ranked(found, ["anchor_id", "positive_score"], "negative_id", "negative_score", negatives)
    return kin.join(found, ["anchor_id", "positive_score"]) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
