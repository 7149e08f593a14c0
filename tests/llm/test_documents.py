"""Document operators against plain replays on small made-up rows, odd ones included."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventweave import session
from eventweave.llm import (bpe, components, exact_dedup, mixing, personal_data, quality_model,
                            quality_rules, simhash)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, repeats, nulls, blanks, marks and one very long text."""
    session.prepare(spark)
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    line = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n)).capitalize() + "."
    texts = ["\n".join(line(rng.randint(6, 40)) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    texts += texts[:9] + [texts[0] + " more", texts[1] + " ", None, None, "", " \n\t", "x", "one two"]
    texts += ["ha " * 50, "a | b | c\n" * 9, "\n".join(line(9) for _ in range(3000)), "é😀 Ünï\x0bcode " * 9, texts[2] * 3]
    texts += ["\n".join([line(12), texts[5].split("\n")[0], line(12)]) for _ in range(90)]
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}", 7, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n long, row string").repartition(5)


def _texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_quality_measures_match_a_replay(docs):
    texts = _texts(docs)
    for r in docs.select("doc_id", quality_rules.report(F.col("text")).alias("r")).select("doc_id", "r.*").collect():
        text = texts[r["doc_id"]]
        words, places, covered = WORD.findall(text), defaultdict(list), set()
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        for at in places.values():
            covered.update(i + k for i in at for k in range(8) if len(at) > 1)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r["base_failed"] and r["kept"])


def test_lines_of_unusual_separators_hold_a_word(spark):
    # Made-up lines: the next-line character and the Unicode separators are no white space here.
    rows = [(1, "\x85\n\x85"), (2, "a\n\u2028\n \u2028"), (3, "\u2029\n\u2029\n\u2029"), (4, " \n \n\t")]
    got = spark.createDataFrame(rows, "id int, text string") \
        .select("id", quality_rules.report(F.col("text")).alias("r")).select("id", "r.n_dup_lines").collect()
    assert {r["id"]: r["n_dup_lines"] for r in got} == {1: 1, 2: 0, 3: 2, 4: 0}


def test_cleaning_drops_menu_lines_and_keeps_prose(spark):
    prose = ("The committee met on Tuesday and agreed on a plan for the new library, which opens next spring. "
             "Readers will find twice as many desks there, and a garden where they may talk as loudly as they like.")
    rows = [(1, prose + "\nHome | News | Contact\nClick here to read more"), (2, "Home | News | Contact\n" * 30), (3, None)]
    got = quality_rules.clean(spark.createDataFrame(rows, "id int, text string")).collect()
    assert [tuple(r) for r in got] == [(1, prose)]


def test_near_duplicate_groups_match_brute_force(docs):
    found = simhash.near_duplicates(docs).collect()
    texts = _texts(docs)
    prints = {d: simhash.simhash(t) for d, t in texts.items()}
    assert {r["doc"]: r["fp"] for r in found} == prints
    low = {d: d for d in prints}
    for _ in prints:
        new = {a: min(low[b] for b in prints if bin((prints[a] ^ prints[b]) % 2 ** 64).count("1") <= 2) for a in prints}
        if new == low:
            break
        low = new
    assert {r["doc"]: r["component"] for r in found} == low
    assert {r["doc_id"] for r in simhash.one_of_each(docs).collect()} == set(low.values())


def test_null_and_repeated_ids_lose_no_text(spark):
    one, two, three = ("the quick brown fox jumps over it", "a wholly different text about ships at sea", "numbers add up in the end")
    rows = [(None, one), (None, two), (1, three), (1, "yet another text under the same id"), (2, three), (None, three), (None, one)]
    got = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(rows[:4], key=str)


def test_crowded_fingerprints_lose_no_link(spark):
    """A chain of neighbours within one crowd of thousands, and odd and even distances."""
    rng = np.random.default_rng(1)
    base = int(rng.integers(1 << 62))
    values = {base ^ (1 << a) ^ (1 << b) ^ (1 << c) for a in range(12) for b in range(12) for c in range(12)}
    values |= {int(x) for x in rng.integers(1 << 62, size=200)}
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    for most in (1, 2, 3):
        groups = {r[0]: r[1] for r in components.connected_groups(simhash.similar_pairs(prints, most), "a", "b").collect()}
        parent = {v: v for v in values}

        def find(x):
            while parent[x] != x:
                x = parent[x]
            return x

        order = sorted(values)
        bits = np.array(order, np.uint64)
        for i, v in enumerate(order):
            for j in np.flatnonzero(np.bitwise_count(bits[i:] ^ bits[i]) <= most):
                a, b = sorted((find(v), find(order[i + int(j)])))
                parent[b] = a
        assert {v: groups.get(v, v) for v in values} == {v: find(v) for v in values}


def test_masks_cover_every_near_pair():
    rng = np.random.default_rng(0)
    both = np.full((64, 64), 250.0) + np.eye(64) * 250
    for n in (1000, 10 ** 10):
        for most in (1, 2, 3):
            masks = simhash.plan_masks(both * n / 1000, n, most)
            for _ in range(200):
                flipped = sum(1 << int(b) for b in rng.choice(64, most, replace=False))
                assert any(m & flipped == 0 for m in masks)


def test_exact_groups_match_a_replay(docs):
    groups = defaultdict(list)
    for d, t in _texts(docs).items():
        groups[t].append(d)
    want = {d: (max(g), len(g)) for g in groups.values() for d in g}
    found = exact_dedup.duplicate_groups(docs, extra=("n", "row"))
    assert found.columns == ["doc", "n", "row", "keep", "n"]
    assert {r[0]: (r[3], r[4]) for r in found.collect()} == want


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _first_of_groups(lines):
    """The smallest number of a similar line, over any number of links, for each line."""
    near = [[j for j, b in enumerate(lines) if abs(len(a) - len(b)) <= max(len(a), len(b)) // 5
             and _edits(a, b) <= max(len(a), len(b)) // 5] for a in lines]
    low = list(range(len(lines)))
    while (new := [min(low[j] for j in x) for x in near]) != low:
        low = new
    return low


def test_personal_data_in_odd_texts(spark):
    # Invented addresses and numbers; the card number is a well-known test number.
    cases = {
        "write to a.b@mail.example.com.": "email:9:29", "a@b.com_x@y.com": "email:0:7,email:7:15",
        "😀 1.2.3.4.5.6.7.8": "ip:2:9,ip:10:17", "256.1.1.1": "", "4111 1111-1111 1111": "card:0:19",
        "4111 1111 1111 1112": "", "+1 (555) 123-4567 )": "phone:0:17", "tel (555) 123-4567": "local_phone:4:18",
        "x (555) 123-4567": "", "DE89 3704 0044 0532 0130 00": "iban:0:27", "DE88 3704 0044 0532 0130 00": "",
        "DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX": "iban:0:27", "DE89370400440532013000 EUR 50": "iban:0:22",
        "DE89370400440532013000 4711": "iban:0:22", "GB82 WEST 1234 5698 7654 32 DE89370400440532013000": "iban:0:27,iban:28:50",
        "a" * 20000 + "@b" + ".c" * 20000: "email:0:60002", "1" * 50000: "", "": "", None: "",
    }
    df = spark.createDataFrame([(k,) for k in cases], "text string").withColumn("f", personal_data.spans(F.col("text")))
    for r in df.withColumn("clean", personal_data.redact(F.coalesce("text", F.lit("")), F.col("f"))).collect():
        assert ",".join(f"{x.kind}:{x.start}:{x.end}" for x in r["f"]) == cases[r["text"]]
        assert r["clean"].count("[") == len(r["f"])


def test_tokens_equal_those_of_the_tokenizers_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference, own = tokenizers.Tokenizer.from_file(path), bpe.Tokenizer.from_file(path)
    odd = ["<|endoftext|>I'LL  it's\x1c1234<|startoftext|", "ΑΣ ΟΔΟΣ. é Å", "日本語 \U0001f468‍\U0001f469", "ab" * 4000, "\x85\xa0q",
           "a\u1c89\ua7cb1 x\U00010940\U00010940!y", "\U00010d50\U000323b0b"]
    texts = [*_texts(docs).values(), *odd]
    for ids, want in zip(own.encode_batch(texts), reference.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == want.ids
        assert own.decode(ids) == reference.decode(want.ids, skip_special_tokens=False)
    rows = {r["doc_id"]: r for r in bpe.round_trip(docs, path).collect()}
    for d, text in _texts(docs).items():
        ids = np.array(reference.encode(text, add_special_tokens=False).ids, "<u4")
        assert (rows[d]["n_tokens"], rows[d]["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())


def test_targets_stop_at_three_times_the_source():
    got = mixing.targets({"b": 100, None: 10, "a": 1000})
    assert got[None] == 30 and sum(got.values()) == pytest.approx(1110)
    assert got["b"] == 300 and got["a"] == pytest.approx(780)
    assert mixing.targets({}) == {}


def test_flow_moves_shared_documents_to_the_source_in_need():
    members = {"a": ["a"], "ab": ["a", "b"], "b": ["b"]}
    used = mixing.cheapest_flow({"a": 100, "ab": 100, "b": 10}, members, {"a": 100, "b": 110}, 3)
    assert used == pytest.approx({"a": 100, "ab": 100, "b": 10})


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "ab"[i % 5 == 0]) for i in range(4000)] + [(5000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    counts = {r[0]: r[1] for r in mixing.mixed(docs).groupBy("source").agg(F.sum(F.size(F.split(F.trim("text"), " ")))).collect()}
    total = sum(1 + i % 7 for i in range(4000))
    assert counts["a"] == pytest.approx(total * 2 / 5, abs=8) or counts["a"] == pytest.approx(total / 3, abs=8)
    assert sum(counts.values()) == pytest.approx(total, abs=16)


def test_quality_model_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.1", "documents.parquet")).withColumnRenamed("doc_id", "doc")
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.1", "labels.parquet")).selectExpr("doc_id AS doc", "quality AS label")
    model = quality_model.train(docs, labels)
    found = quality_model.scored(docs, model).join(labels, "doc").where(quality_model.held_out(F.col("doc")))
    right = found.select(F.avg(((F.col("score") >= 0.3) == (F.col("label") == 1)).cast("double"))).first()[0]
    assert right > 0.97


def test_pair_terms_equal_the_explicit_sum():
    x = quality_model.features(["one two two three", "", "!!! ### 12"], np.array([17, 0, -1]))
    model = quality_model.FactorisationMachine(seed=2)
    for r, logit in enumerate(model.parts(x)[0]):
        part = slice(x.start[r], x.start[r + 1])
        v, rows = x.value[part], model.table[x.index[part]]
        pairs = sum(rows[i, 1:] @ rows[j, 1:] * v[i] * v[j] for i in range(len(v)) for j in range(i))
        assert logit == pytest.approx(rows[:, 0] @ v + pairs, abs=1e-5)


def test_long_texts_reach_python_in_small_batches(spark):
    """Memory of a Python worker follows the batch size, not the length of texts."""
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"n": [batch["text"].str.len().sum()]})

    docs = session.prepare(spark).range(0, 60, 1, 1).select(F.repeat(F.lit("word "), 100_000).alias("text"))
    got = [r["n"] for r in docs.mapInPandas(sizes, "n long").collect()]
    assert sum(got) == 60 * 500_000 and max(got) < 6_000_000
