"""Line-first cleaning: drop bad lines, then reject documents that lost too much.

Every rule is a built-in expression, so the whole job is one narrow pass over
the documents without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.columns import let, total, words
from eventweave.session import prepare
from eventweave.sources.tables import read_table

SYMBOLS = r"[#*$%&|<>]"
# Clutter: two or more marks in a row, or a menu separator alone between two entries.
CLUTTER = r"[!?#$%&*=~^_+@\\]{2,}|[|>/»›•·–-](?=[\x20\t]|$)(?<![^\x20\t].)"
SENTENCE_MARK = r"""[.!?:;,…"'”’)\]。！？]\s*$"""
# Phrases of page furniture, matched in any case.
BOILERPLATE = (r"(?i)\b(?:all rights reserved|accept (?:all )?cookies|cookie (?:policy|settings)|privacy policy"
               r"|terms of (?:use|service)|enable javascript|sign (?:in|up)|log ?in|subscribe (?:now|to our)"
               r"|click here|read more|share (?:this|on)|skip to (?:main )?content|powered by|back to top"
               r"|lorem ipsum)\b")
BLANK = r"^[\x20\x09-\x0D]*\z"  # to the very end: "$" also matches before a last line separator
WINDOW = 8


def repeated_words(tokens: Column) -> Column:
    """Words lying in a window of eight words that the text holds at least twice."""
    def starts_of_repeats(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"])))

    def covered(starts: Column) -> Column:
        return total(F.transform(starts, lambda i, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - i, F.lit(WINDOW))).cast("long")))

    def joined(hashes: Column, step: int) -> Column:
        return let(hashes, lambda all_: F.transform(all_, lambda h, i: F.xxhash64(h, F.get(all_, i + step))))

    # Hashes of one word, then of two, four and eight words from each position on.
    windows = F.transform(tokens, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        windows = joined(windows, step)
    windows = F.slice(windows, 1, F.size(tokens) - WINDOW + 1)
    count = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long"))
                .otherwise(let(starts_of_repeats(w), covered)))
    return F.when(F.size(tokens) > WINDOW, count).otherwise(F.lit(0).cast("long"))


def bad_line(line: Column) -> Column:
    """Whether a line breaks the punctuation, navigation or boilerplate rule.

    Words are counted by the blanks between them.

    * punctuation and navigation: a run of marks or a lone separator for every
      four words or more, or fewer than five words without any closing mark;
    * boilerplate: a phrase of page furniture in a line of at most 20 words.
    """
    def rules(n: Column) -> Column:
        return ((F.regexp_count(line, F.lit(CLUTTER)) * 4 >= n)
                | ((n < 5) & ~line.rlike(SENTENCE_MARK))
                | ((n <= 20) & line.rlike(BOILERPLATE)))

    entries = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    return let(entries, lambda n: ~line.rlike(BLANK) & rules(n))


def report(text: Column, min_words: int = 20, max_repeated_pct: int = 30, max_lost_pct: int = 30) -> Column:
    """Measures and verdict of one text as a struct.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``clean_text``, the text
    without its bad lines. ``base_failed`` marks texts that are too short or
    too repetitive; ``kept`` also needs that at most ``max_lost_pct`` percent of
    the characters stood in bad lines. A null or empty text has zero counts,
    fails, and has an empty clean text. Lines without a word are never bad.
    """
    text = F.coalesce(text, F.lit(""))

    def measured(tokens: Column, lines: Column) -> Column:
        full = F.filter(lines, lambda x: ~x.rlike(BLANK))
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(tokens).alias("n_repeat_words"),
            F.array_join(F.filter(lines, lambda x: ~bad_line(x)), "\n").alias("clean_text"))

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < min_words) | (m["n_repeat_words"] * 100 > m["n_words"] * max_repeated_pct)
        lost = F.length(text) - F.length(m["clean_text"])
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        return F.struct(*[m[c].alias(c) for c in names], failed.alias("base_failed"),
                        (~failed & (lost * 100 <= F.length(text) * max_lost_pct)).alias("kept"),
                        m["clean_text"].alias("clean_text"))

    return let(let(words(text), lambda t: let(F.split(text, "\n"), lambda x: measured(t, x))), judged)


def clean(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their bad lines removed; all other columns stay as they are."""
    passed = F.transform(F.filter(F.array(report(F.col(text))), lambda r: r["kept"]), lambda r: r["clean_text"])
    # A generator keeps the rules from being evaluated once for the filter and again for the text.
    return docs.select(*[F.explode(passed).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(prepare(spark), tables_dir, "documents")
    return docs.select("doc_id", report(F.col("text")).alias("r")).select("doc_id", "r.*").drop("clean_text")
