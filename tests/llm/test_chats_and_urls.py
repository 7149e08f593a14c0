"""Chat formatting round trips, URL rules and the URL model, and the whole pipeline."""

import os

from pyspark.sql import functions as F

from eventweave import session
from eventweave.llm import chat_format, url_filter


def test_every_conversation_reads_back(spark):
    # Made-up turns that imitate the template's marks and its escapes.
    nasty = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<|", "<\\\\|x", "plain", "", None, "a\n<|im_start|>user\n", "<|n|>"]
    rows = [(c, t, r, nasty[(c + t) % len(nasty)]) for c in range(12) for t, r in enumerate(["system", "user", "assistant", "a\nb", None, "<|n|>"])]
    rows += [(None, 1, "assistant", "x"), (None, 1, "assistant", "x"), (99, None, "assistant", "é😀")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = chat_format.format_conversations(df).withColumn("turns", chat_format.parse(F.col("formatted")))
    found = {r["conversation"]: r for r in out.collect()}
    for c in {r[0] for r in rows}:
        turns = sorted((t is not None, t or 0, r or "", x or "") for k, t, r, x in rows if k == c)
        assert [tuple(t) for t in found[c]["turns"]] == [t[2:] for t in turns]
    text, (span,) = found[99]["formatted"], found[99]["loss"]
    assert text == "<|im_start|>assistant\né😀<|im_end|>\n" and text[span.start:span.start + span.length] == "é😀"


def test_longest_rule_wins(spark):
    cases = {
        "https://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/"), "http://x.net/": ("x.net", "/", "net/"),
        "http://x.net": ("x.net", "", None), "http://planet/": ("planet", "/", None), "example.com/de/": ("", "", None),
        "http://example.com/de/x://y": ("example.com", "/de/x://y", "example.com/de/"), None: ("", "", None), "": ("", "", None),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    got = {r["page"]: r for r in url_filter.judge(pages).collect()}
    for i, want in enumerate(cases.values()):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == want and got[i]["verdict"] in ("allow", "block")
    assert url_filter.judge(pages.where("page_id < 0")).isEmpty()


def test_url_model_learns_lexical_signs(spark):
    """Blocked hosts have long digit-rich paths; the model must know them on hosts without a rule."""
    rows = [(i, f"http://{'bad' if i % 2 else 'good'}{i % 40}.{'junk' if i % 2 else 'fine'}/" + (f"{i * 7919 % 10 ** 6}/" * 4 if i % 2 else "about/us"))
            for i in range(400)]
    rows += [(1000 + i, "http://new.host/" + ("928374/" * 4 if i % 2 else "about/us")) for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = url_filter.judge(pages, rules={"junk/": "block", "fine/": "allow"}).where("page >= 1000").collect()
    assert all(r["verdict"] == ("block" if r["page"] % 2 else "allow") for r in got)


def test_rule_for_one_path_does_not_decide_the_other_pages_of_its_host(spark):
    """The two hosts have the same letters, so that only a lookup of hosts could tell their pages apart."""
    rows = [(1000 * k + i, f"http://{host}/{part}/{i * 7919 % 10 ** 4}") for k, (host, part) in enumerate(
        [("stone.com", "de"), ("notes.com", "ed"), ("stone.com", "en"), ("notes.com", "en")]) for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r["page"]: r["block_score"] for r in url_filter.judge(
        pages, rules={"stone.com/de/": "block", "notes.com/ed/": "allow"}).collect()}
    assert all(got[2000 + i] == got[3000 + i] for i in range(200))


def test_pipeline_runs_through_all_stages(spark, small):
    import corpus_pipeline

    docs = session.prepare(spark).read.parquet(os.path.join(small, "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = session.cut_lineage(stage(spark, kept, small))
        assert kept.columns == docs.columns and 0 < kept.count(), name
    ids = corpus_pipeline.run(spark, small)
    assert ids.where("size(ids) = 0").isEmpty() and ids.count() == kept.count()
