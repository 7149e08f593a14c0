"""Byte-pair encoding and decoding of whole documents with a given vocabulary file.

Words are merged many at a time. Each word has a segment tree over the ranks of
its adjacent pairs: the root names the leftmost merge of lowest rank, and a merge
updates three leaves and their ancestors. One NumPy step advances all words of
similar length by one merge.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventweave.llm.hashing import pieces
from eventweave.session import prepare
from eventweave.sources.tables import read_table

_NONE = np.iinfo(np.int64).max
_WHITE = regex.compile(r"\p{White_Space}+")
# Control characters that str.split() takes for white space, though Unicode doesn't.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
# Letters and numbers added after Unicode 16, whose classes the vocabulary's rules use: there they are marks.
_LATER = regex.compile(
    r"[\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F]")
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_WORD_WITH_LATER = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|(?:(?!LATER)\p{L})+|(?!LATER)\p{N}|(?:LATER|[^\p{White_Space}\p{L}\p{N}])+"
    .replace("LATER", _LATER.pattern))
# Capitals that Unicode 16 and 17 added, and their small letters.
_NEW_CAPITALS = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5,
                 0xA7DA: 0xA7DB, 0xA7DC: 0x19B, **{c: c + 32 for c in range(0x10D50, 0x10D66)},
                 **{c: c + 27 for c in range(0x16EA0, 0x16EB9)}}
_NEW_CAPITAL = regex.compile("[" + "".join(map(chr, _NEW_CAPITALS)) + "]")


def words_of(chunk: str) -> list[str]:
    """The words of a stretch without white space: runs of letters, single numbers, runs of marks."""
    return (_WORD_WITH_LATER if _LATER.search(chunk) else _WORD).findall(chunk)
# Leaves of all trees that one NumPy step works on, and words that a task remembers.
_LEAVES = 1 << 20
_REMEMBERED = 300_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Tokenizer:
    """Encoder and decoder for a lower-casing byte-level vocabulary with word ends."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + end] for c in letters])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        codes = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs])
        self.order = np.argsort(codes)
        self.codes = codes[self.order]
        self.merged = np.array([vocab[a + b] for a, b in pairs])
        self.known: dict[str, bytes] = {}
        self.stop = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        with open(path, encoding="utf-8") as f:
            return cls(json.load(f))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, or a number above every rank."""
        code = left << 32 | right
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[at] == code, self.order[at], _NONE)

    def merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of at most ``width`` bytes, ``width`` being a power of two."""
        n, rows = len(words), np.arange(len(words))
        size = np.array([len(w) for w in words])
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        ids = np.full((n, width + 2), -1)  # the last two columns take what falls off either end
        ids[:, :width] = np.where(np.arange(width) < size[:, None], self.inner[raw], -1)
        ids[rows, size - 1] = self.last[raw[rows, size - 1]]
        after = np.tile(np.arange(1, width + 3), (n, 1))
        after[rows, size - 1] = width
        before = np.tile(np.arange(-1, width + 1), (n, 1))
        before[:, 0] = width + 1

        def keys(left, right, at):
            rank = self.ranks(left, right)
            return np.where((left < 0) | (right < 0) | (rank == _NONE), _NONE, rank * width + at)

        tree = np.full((n, 2 * width), _NONE)
        tree[:, width:2 * width - 1] = keys(ids[:, :width - 1], ids[:, 1:width], np.arange(width - 1))
        for k in range(width - 1, 0, -1):
            tree[:, k] = np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1])
        live = rows[tree[:, 1] < _NONE]
        while len(live):
            rank, a = np.divmod(tree[live, 1], width)
            b = after[live, a]
            c, z = after[live, b], before[live, a]
            ids[live, a], ids[live, b] = self.merged[rank], -1
            after[live, a], before[live, c] = c, a
            tree[live, width + b] = _NONE
            tree[live, width + a] = keys(ids[live, a], ids[live, c], a)
            inside = z < width
            tree[live[inside], width + z[inside]] = keys(ids[live, z], ids[live, a], z)[inside]
            for leaf in (b, a, np.where(inside, z, a)):
                node = (width + leaf) >> 1
                while node[0]:
                    tree[live, node] = np.minimum(tree[live, 2 * node], tree[live, 2 * node + 1])
                    node = node >> 1
            live = live[tree[live, 1] < _NONE]
        kept = ids[:, :width]
        flat, ends = kept[kept >= 0].astype("<u4").tobytes(), (4 * np.cumsum((kept >= 0).sum(axis=1))).tolist()
        return [flat[i:j] for i, j in zip([0, *ends], ends)]

    def learn(self, chunks: set[str]) -> None:
        """Encode stretches between white space, and the words in them, that are not known yet."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new = chunks.difference(self.known)
        split = {c: words_of(c) for c in new if not (c.isascii() and c.isalpha())}
        new.difference_update(split)
        new.update(w for words in split.values() for w in words if w not in self.known)
        by_width: dict[int, list[str]] = {}
        for w in new:
            by_width.setdefault(max(2, 1 << (len(w.encode()) - 1).bit_length()), []).append(w)
        for width, group in by_width.items():
            step = max(1, _LEAVES // width)
            for i in range(0, len(group), step):
                some = group[i:i + step]
                self.known.update(zip(some, self.merge([w.encode() for w in some], width)))
        self.known.update({c: b"".join(map(self.known.__getitem__, words)) for c, words in split.items()})

    def chunks(self, text: str) -> list[str]:
        """The normalised text split at white space; no word reaches across it."""
        # Letter by letter: no special form for a sigma that ends a word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if not text.isascii() and _NEW_CAPITAL.search(text):
            text = text.translate(_NEW_CAPITALS)
        return _WHITE.split(text) if _SEPARATORS.search(text) else text.split()

    def encode_batch(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; strings of special tokens in a text become those tokens."""
        split = []
        for text in texts:
            parts = self.stop.split(text) if self.stop else [text]
            split.append([p if k % 2 else self.chunks(p) for k, p in enumerate(parts)])
        # Known words are dropped only here, before a batch, so that all of its words stay known.
        self.learn(set().union(*(p for parts in split for p in parts[::2])))
        for parts in split:
            yield np.frombuffer(b"".join(
                np.uint32(self.special[p]).tobytes() if k % 2 else b"".join(map(self.known.__getitem__, p))
                for k, p in enumerate(parts)), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: their vocabulary entries in order, separated by blanks."""
        return " ".join(map(self.pieces.__getitem__, ids.tolist()))


def encode_documents(docs: DataFrame, path: str, schema: str, row: Callable[[Tokenizer, np.ndarray], tuple],
                     keep: list[str], text: str = "text") -> DataFrame:
    """Encode every text and return ``keep`` columns plus what ``row`` makes of its ids.

    ``path`` names the vocabulary file on the driver, from where it is broadcast;
    its size does not depend on the data. A null text counts as empty and has no
    ids.
    """
    spark = docs.sparkSession
    with open(path, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(json.load(f))
    made = StructType.fromDDL(schema)

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = Tokenizer(spec.value)
        for batch in batches:
            for out, texts in pieces(batch, "_text"):
                rows = [row(tokenizer, ids) for ids in tokenizer.encode_batch(texts)]
                values = pd.DataFrame(rows, columns=made.names, index=out.index)
                yield pd.concat([out, values], axis=1)

    kept = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("_text"))
    return kept.mapInPandas(encoded, StructType([*kept.drop("_text").schema, *made]))


def token_ids(docs: DataFrame, path: str, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns and the token ids of every text as an array column ``ids``."""
    return encode_documents(docs, path, "ids array<long>", lambda t, ids: (ids.tolist(),), keep, text)


def _digests(tokenizer: Tokenizer, ids: np.ndarray) -> tuple[int, str, str]:
    return (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
            hashlib.sha256(tokenizer.decode(ids).encode()).hexdigest())


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    return encode_documents(docs, path, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests, ["doc_id"])


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document; the vocabulary defaults to a file in ``$TOKENIZER_DIR``."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return round_trip(read_table(prepare(spark), tables_dir, "documents"), path)
