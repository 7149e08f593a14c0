"""Counts the tokens of whole texts under a byte-pair vocabulary without producing any of them.

A word starts as a linked list of its characters. A heap holds the adjacent pairs
that the vocabulary can join, best one first; joining a pair takes one symbol away.
What is left when the heap runs empty is the number of tokens.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.session import prepare
from eventweave.sources.tables import read_table

BLANK = "▁"  # stands for a blank in the vocabulary, and opens every text
_WORD = re.compile(f"{BLANK}+[^{BLANK}]*")
# Words that a task remembers, and the longest such word.
_REMEMBERED, _LONGEST = 300_000, 100


def read_ranks(path: str) -> dict[str, float]:
    """The rank of every piece that merging can produce, lowest first to merge.

    Pieces for single bytes and for the start or end of a text are not made by merging.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in range(model.get_piece_size())
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    if any(BLANK in piece.lstrip(BLANK) for piece in ranks):
        raise ValueError("the vocabulary joins words across blanks")
    return ranks


def merges(word: str, ranks: dict[str, float]) -> int:
    """How many pairs of ``word`` are merged: the lowest rank first, the leftmost among equals."""
    end = len(word)
    symbol = list(word)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(map(str.__add__, word, word[1:])) if pair in ranks]
    heapify(heap)
    merged = 0
    while heap:
        _, left, text = heappop(heap)
        right = after[left]
        # An entry is out of date once a neighbour has merged one of its symbols.
        if not symbol[left] or right == end or symbol[left] + symbol[right] != text:
            continue
        merged += 1
        symbol[left], symbol[right] = text, ""
        follower = after[left] = after[right]
        if follower < end:
            before[follower] = left
            pair = text + symbol[follower]
            if pair in ranks:
                heappush(heap, (ranks[pair], left, pair))
        if before[left] >= 0:
            pair = symbol[before[left]] + text
            if pair in ranks:
                heappush(heap, (ranks[pair], before[left], pair))
    return merged


class WordCounts(dict):
    """Token counts of words by word, worked out when first asked for.

    Once half of the words to remember are in use, they are set aside, and those set aside
    before are forgotten. A word that is still asked for comes back from there.
    """

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks
        self.characters = {piece for piece in ranks if len(piece) == 1}
        self.aside: dict[str, int] = {}

    def _count(self, word: str) -> int:
        symbols = len(word)
        if not self.characters.issuperset(word):
            # A character that the vocabulary lacks is spelled out in bytes.
            symbols = sum(1 if c in self.characters else len(c.encode()) for c in word)
        return symbols - merges(word, self.ranks)

    def __missing__(self, word: str) -> int:
        count = self.aside.pop(word, None)
        if count is None:
            count = self._count(word)
        if len(word) <= _LONGEST:
            if len(self) >= _REMEMBERED // 2:
                self.aside.clear()
                self.aside.update(self)
                self.clear()
            self[word] = count
        return count

    def text(self, text: str) -> int:
        """Tokens of a whole text; no piece reaches across the blank before a word."""
        if not text:
            return 0
        return sum(map(self.__getitem__, _WORD.findall(BLANK + text.replace(" ", BLANK))))


def token_count(spark: SparkSession, text: Column, path: str) -> Column:
    """The number of tokens of a text under the vocabulary file ``path``; null and empty texts have none.

    The file is read on the driver and broadcast; its size does not depend on the data.
    """
    ranks = spark.sparkContext.broadcast(read_ranks(path))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = WordCounts(ranks.value)
        for texts in batches:
            yield texts.map(counts.text).astype("int64")

    return counted(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, path: str, limit: int = 4096) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it has more than ``limit`` tokens.

    One row per row of ``docs``, repeated ids included; other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    sizes = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        token_count(docs.sparkSession, text, path).alias("n_tokens"))
    return sizes.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of every document; the vocabulary defaults to a file in ``$TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(prepare(spark), tables_dir, "documents"), path)
