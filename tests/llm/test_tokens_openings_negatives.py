"""Token counts, shared openings of conversations and hard negatives, each against a plain recount."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventweave.llm import hard_negatives, prefix_trie, token_counts

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
MODEL = sentencepiece.SentencePieceProcessor(model_file=PIECES)
COUNTS = token_counts.WordCounts(token_counts.read_ranks(PIECES))


# ------------------------------------------------------------ token counts

@settings(max_examples=500, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" ▁\n\tthe ingéab<s>/中"), st.characters(codec="utf-8"))))
def test_count_equals_the_library(text):
    assert COUNTS.text(text) == len(MODEL.encode(text))


def test_words_in_use_are_counted_once_however_many_others_come(monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED", 8)
    merged = []
    monkeypatch.setattr(token_counts, "merges", lambda word, ranks, count=token_counts.merges: merged.append(word) or count(word, ranks))
    counts = token_counts.WordCounts(COUNTS.ranks)
    words = [w for i in range(40) for w in ("the", f"x{i}é", "中")]
    assert [counts.text(w) for w in words] == [len(MODEL.encode(w)) for w in words]
    assert merged.count("▁the") == merged.count("▁中") == 1
    assert len(counts) + len(counts.aside) <= 8


def test_documents_keep_every_row_and_count_whole_texts(spark):
    # Made-up texts: null, empty, blanks only, special strings, one word of 200,000 letters.
    texts = [None, "", "   ", "<s>hi</s><unk>", "ab" * 100_000, "a b", "a b"]
    rows = [(i // 2, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, n_bytes int")
    got = token_counts.count_tokens(docs, PIECES)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    want = [(i, len((t or "").encode()), n := len(MODEL.encode(t or "")), n > 4096) for i, t, *_ in rows]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert token_counts.count_tokens(docs.limit(0), PIECES).count() == 0


# ------------------------------------------------------------ shared openings

def openings(conversations):
    """Every opening by brute force, from a dict of id to turns."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        ends[tuple(turns)].append(conv)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, convs in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(convs) - 1) * len(p[-1][1].encode()) if p else 0
    return sorted((c[0], len(p), members[p[:-1]][0] if p else None, len(c), children[p], leaves[p], saved[p],
                   sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, c in members.items())


def found(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((x is not None, x) for x in r))


def as_keyed(rows):
    return sorted(rows, key=lambda r: tuple((x is not None, x) for x in r))


def test_openings_equal_a_recount_over_many_tasks(spark):
    # Made-up turns: a hot opening, many equal conversations, two conversations of about 100 turns.
    rng = np.random.default_rng(5)
    talks = {i: [("user", "hello"), *(("user", "abcé"[k] * (k + 1)) for k in rng.integers(0, 4, rng.integers(0, 6)))]
             for i in range(400)}
    talks |= {i: [("user", "hello"), ("bot", "again")] for i in range(400, 900)}
    talks |= {900: [("user", "long")] * 100, 901: [("user", "long")] * 99, -3: [], 902: []}
    rows = [(c, n, r, t, 7) for c, turns in talks.items() for n, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert found(prefix_trie.prefix_trie(turns, ids)) == as_keyed(openings(talks))


def test_openings_of_odd_turns(spark):
    # Made-up turns: null turn numbers come first, null role and text are empty, rows may repeat.
    rows = [(1, 2, "user", "b"), (1, None, None, None), (2, None, "", ""), (2, 5, "user", "b"), (2, 5, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    talks = {1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b"), ("user", "b")]}
    assert found(prefix_trie.prefix_trie(turns)) == as_keyed(openings(talks))
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


@pytest.mark.parametrize("held", [1, 7, 1000])
def test_forests_grow_piece_by_piece(monkeypatch, held):
    monkeypatch.setattr(prefix_trie, "HELD", held)
    rng = np.random.default_rng(held)
    talks = {i: [("u", "xyz"[k]) for k in rng.integers(0, 3, rng.integers(0, 5))] for i in range(120)}
    groups = defaultdict(list)
    for conv, turns in talks.items():
        groups[b"".join(t.encode() * prefix_trie.DIGEST for _, t in turns)].append(conv)

    def stretch(keys):
        return [prefix_trie.Path(k, [1] * (len(k) // prefix_trie.DIGEST), {len(k) // prefix_trie.DIGEST:
                prefix_trie.Figures(len(groups[k]), min(groups[k]))}) for k in keys]

    def run(paths, closed):
        growing, rows = prefix_trie.grow(paths, closed), []
        while True:
            try:
                rows += next(growing)
            except StopIteration as end:
                return rows, end.value

    order = sorted(groups)
    first, open_first = run(stretch(order[:20]), False)
    second, open_second = run(stretch(order[20:]), False)
    last, nothing = run(open_first + open_second, True)
    assert not nothing
    got = sorted((r[8], r[3], *r[10:14]) for r in first + second + last)
    assert got == sorted((c, d, *rest) for c, d, _, *rest, _ in openings(talks))


# ------------------------------------------------------------ hard negatives

def negatives(rows, anchors):
    """Hard negatives by brute force, from (id, label, whole-number vector)."""
    out = set()
    for a, label, v in rows:
        scored = sorted((-int(np.dot(v, w)), i, own) for i, own, w in rows if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:5] if a in anchors else ():
            near = [(n, j) for n, j, own in scored if own != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out |= {(a, i, k, j, -p, -n) for k, (n, j) in enumerate(near, 1)}
    return out


def test_negatives_equal_a_recount_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    vectors = [rng.normal(size=6).round(2).tolist() for _ in range(60)]
    rows = [(i, i % 3, vectors[i % 60]) for i in range(150)] + [(i, 1, vectors[0]) for i in range(150, 400)]
    odd = [(1001, None, vectors[1]), (1002, 1, None), (1003, 1, [None] * 6), (1004, 1, [float("nan")] * 6),
           (1005, 1, [float("inf")] * 6), (1006, 1, []), (1007, 1, [1e30] * 6)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd],
                                  "vec_id long, label int, embedding array<double>, vector string")
    got = hard_negatives.hard_negatives(hard_negatives.whole_vectors(table), F.col("vec_id") % 20 == 0)
    whole = [(i, own, np.floor(256 * np.array(v)).astype(int)) for i, own, v in rows]
    assert {tuple(r) for r in got.collect()} == negatives(whole, {i for i, *_ in rows if i % 20 == 0})
    none = hard_negatives.whole_vectors(table.limit(0))
    assert hard_negatives.hard_negatives(none, F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("largest", [3, 300, 1 << 24])
def test_packed_scores_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, b = (rng.integers(-largest, largest, (n, 64)) for n in (7, 31))
    assert (hard_negatives.packed_scores(a, b) == a @ b.T).all()
