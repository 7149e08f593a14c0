"""Document quality by a factorisation machine over hashed words, structure and metadata."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.hashing import pieces, span_hashes, spans
from eventweave.session import prepare
from eventweave.sources.tables import read_table

WORDS = 1 << 15  # buckets for hashed words
MEASURES = 10  # structure statistics and metadata, in columns after the words
RANK = 8
MAX_TRAINING_ROWS = 8000
THRESHOLD = 0.3
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_KINDS = [np.isin(np.arange(256), list(chars)) for chars in (
    b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&|<>", b"!?", b".,;:", b"\n")]


@dataclass
class Features:
    """Sparse rows: ``index`` and ``value`` of row r lie from ``start[r]`` to ``start[r + 1]``."""

    start: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def take(self, rows: np.ndarray) -> Features:
        size = np.diff(self.start)[rows]
        start = np.concatenate([[0], np.cumsum(size)])
        at = np.arange(start[-1]) + np.repeat(self.start[rows] - start[:-1], size)
        return Features(start, self.index[at], self.value[at])


def features(texts: list[str], n_chars: np.ndarray) -> Features:
    """Features of some texts; ``n_chars`` is the stated length, negative if unknown.

    Word counts are scaled to length one, so long texts weigh no more than short
    ones. Every row has all measures, also that of an empty text.
    """
    raw = "\n".join(texts).encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, np.uint8)
    size = np.array([len(t.encode("utf-8", "surrogatepass")) for t in texts])
    begin = np.concatenate([[0], np.cumsum(size + 1)[:-1]])
    starts, ends = spans(~_SPACE[data])
    row = np.searchsorted(begin, starts, side="right") - 1
    words = (span_hashes(data.astype(np.uint64), starts, ends) % np.uint64(WORDS)).astype(np.int64)
    cells, counts = np.unique(row * WORDS + words, return_counts=True)
    at = cells // WORDS
    norm = np.sqrt(np.bincount(at, counts.astype(float) ** 2, len(texts)))
    n_words = np.bincount(row, minlength=len(texts))
    each = np.maximum(size, 1)
    measures = [np.log1p(n_words) / 8, np.log1p(np.maximum(n_chars, 0)) / 10,
                np.bincount(row, ends - starts, len(texts)) / np.maximum(n_words, 1) / 10,
                np.bincount(at, minlength=len(texts)) / np.maximum(n_words, 1)]
    for kind in _KINDS:
        upto = np.concatenate([[0], np.cumsum(kind[data])])
        measures.append(np.minimum(10 * (upto[begin + size] - upto[begin]) / each, 3))
    dense = np.arange(WORDS, WORDS + MEASURES)
    order = np.argsort(np.concatenate([at, np.repeat(np.arange(len(texts)), MEASURES)]), kind="stable")
    index = np.concatenate([cells % WORDS, np.tile(dense, len(texts))])[order]
    value = np.concatenate([counts / norm[at], np.stack(measures, axis=1).ravel()])[order]
    start = np.concatenate([[0], np.cumsum(np.bincount(at, minlength=len(texts)) + MEASURES)])
    return Features(start, index.astype(np.int32), value.astype(np.float32))


class FactorisationMachine:
    """Logistic model with a weight and ``RANK`` factors for each feature."""

    def __init__(self, seed: int = 0):
        self.bias = 0.0
        # Column 0 holds the linear weights.
        self.table = np.random.default_rng(seed).normal(0, 0.01, (WORDS + MEASURES, 1 + RANK)).astype(np.float32)
        self.table[:, 0] = 0

    def parts(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits, each row's factor sums, and the weighted table rows they come from.

        The sum over all pairs of features is half of the square of the sum minus
        the sum of the squares, so it takes one pass over the features.
        """
        used = self.table[x.index] * x.value[:, None]
        total = np.add.reduceat(used, x.start[:-1], axis=0)
        squares = np.add.reduceat(used[:, 1:] ** 2, x.start[:-1], axis=0)
        pairs = 0.5 * (total[:, 1:] ** 2 - squares).sum(axis=1)
        return self.bias + total[:, 0] + pairs, total[:, 1:], used

    def score(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.parts(x)[0].astype(float), -30, 30)))

    def fit(self, x: Features, y: np.ndarray, epochs: int = 12, batch: int = 64, rate: float = 0.1,
            decay: float = 1e-5, seed: int = 0) -> FactorisationMachine:
        """Stochastic gradient descent with a step size of its own for each parameter."""
        rng = np.random.default_rng(seed)
        seen, seen_bias = np.full_like(self.table, 1e-3), 1e-3
        for _ in range(epochs):
            order = rng.permutation(len(y))
            for i in range(0, len(order), batch):
                rows = order[i:i + batch]
                part = x.take(rows)
                logit, total, used = self.parts(part)
                error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[rows]) / len(rows)
                each = np.repeat(np.arange(len(rows)), np.diff(part.start))
                step = np.empty_like(used)
                step[:, 0] = 1
                step[:, 1:] = total[each] - used[:, 1:]
                step *= (error[each] * part.value)[:, None]
                touched, where = np.unique(part.index, return_inverse=True)
                grad = np.zeros((len(touched), 1 + RANK), np.float32)
                np.add.at(grad, where, step)
                grad += decay * self.table[touched]
                seen[touched] += grad ** 2
                self.table[touched] -= rate * grad / np.sqrt(seen[touched])
                seen_bias += float(error.sum()) ** 2
                self.bias -= rate * float(error.sum()) / seen_bias ** 0.5
        return self


def held_out(doc: Column) -> Column:
    """One in five documents, by its id, takes no part in training."""
    return F.crc32(F.coalesce(doc.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_features(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_ROWS) -> tuple[Features, np.ndarray]:
    """Features and labels of at most ``most`` labelled documents, drawn by a hash of their ids."""
    drawn = labels.where(F.col("label").isNotNull() & ~held_out(F.col("doc"))).select("doc", "label") \
        .orderBy(F.xxhash64("doc"), "doc", "label").limit(most)
    rows = docs.join(F.broadcast(drawn), "doc").select("doc", "text", "n_chars", "label")

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rest, texts in pieces(batch):
                x = features(texts, rest["n_chars"].fillna(-1).to_numpy())
                cut = list(zip(x.start, x.start[1:]))
                yield pd.DataFrame({"doc": rest["doc"], "label": rest["label"],
                                    "index": [x.index[a:b].tobytes() for a, b in cut],
                                    "value": [x.value[a:b].tobytes() for a, b in cut]})

    found = rows.mapInPandas(made, f"doc {dict(docs.dtypes)['doc']}, label double, index binary, value binary").collect()
    found.sort(key=lambda r: (str(r["doc"]), r["label"], r["index"]))
    index = [np.frombuffer(r["index"], np.int32) for r in found]
    start = np.concatenate([[0], np.cumsum([len(i) for i in index])]).astype(np.int64)
    value = [np.frombuffer(r["value"], np.float32) for r in found]
    empty = [np.zeros(0, np.float32)]
    return (Features(start, np.concatenate(index or empty).astype(np.int32), np.concatenate(value or empty)),
            np.array([r["label"] for r in found]))


def train(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """Fit a model on ``docs`` ``(doc, text, n_chars)`` and ``labels`` ``(doc, label)``.

    Without any usable label the model gives 0.5 for every text.
    """
    x, y = training_features(docs, labels, most)
    model = FactorisationMachine()
    if not len(y):
        model.table[:] = 0
        return model
    return model.fit(x, y)


def scored(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``(doc, score)`` of every document; null texts count as empty."""
    # The model's size is fixed by WORDS and RANK.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rest, texts in pieces(batch):
                x = features(texts, rest["n_chars"].fillna(-1).to_numpy())
                yield pd.DataFrame({"doc": rest["doc"], "score": shared.value.score(x)})

    return docs.select("doc", "text", "n_chars").mapInPandas(made, f"doc {dict(docs.dtypes)['doc']}, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    prepare(spark)
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("doc"), "text", "n_chars")
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("doc"), F.col("quality").alias("label"))
    return scored(docs, train(docs, labels)).select(
        F.col("doc").alias("doc_id"), held_out(F.col("doc")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
