"""Conversations as marked-up training text that always parses back to the same turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweave.llm.columns import let

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|n|>"
TURNS = "array<struct<role:string,text:string>>"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _pieces(turns: Column, escaped: bool) -> Column:
    """Each turn's opening and its text as they stand in the output."""
    put = escape if escaped else (lambda x: x)
    role = (lambda r: F.replace(escape(r), F.lit("\n"), F.lit(BREAK))) if escaped else (lambda r: r)
    return F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(START), role(t["role"]), F.lit("\n")).alias("head"), put(t["text"]).alias("text")))


def _joined(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: F.concat(p["head"], p["text"], F.lit(END + "\n"))), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, or null if it breaks the grammar.

    A conversation is a sequence of turns: the start mark, the role, a line break,
    the text up to the first end mark, and a line break.
    """
    def turn(part: Column) -> Column:
        body = F.substring(part, F.locate("\n", part) + 1, F.length(part))
        text = F.substring_index(body, END, 1)
        whole = (F.locate("\n", part) > 0) & (body == F.concat(text, F.lit(END + "\n")))
        return F.when(whole, F.struct(
            unescape(F.replace(F.substring_index(part, "\n", 1), F.lit(BREAK), F.lit("\n"))).alias("role"),
            unescape(text).alias("text")))

    def turns(parts: Column) -> Column:
        rest = F.transform(F.slice(parts, 2, F.size(parts)), turn)
        return let(rest, lambda r: F.when((F.get(parts, F.lit(0)) == "") & ~F.exists(r, lambda t: t.isNull()), r))

    return let(F.split(formatted, r"<\|im_start\|>"), turns)


def _loss_spans(turns: Column, pieces: Column) -> Column:
    """Start and length of every assistant text in the output, in characters from 0."""
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return F.aggregate(
        F.zip_with(turns, pieces, lambda t, p: F.struct(
            (t["role"] == "assistant").alias("learnt"), F.length(p["head"]).alias("head"), F.length(p["text"]).alias("text"))),
        zero,
        lambda acc, x: F.struct(
            (acc["at"] + x["head"] + x["text"] + len(END) + 1).alias("at"),
            F.when(x["learnt"], F.array_append(acc["spans"], F.struct(
                (acc["at"] + x["head"]).alias("start"), x["text"].alias("length")))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])


def render(turns: Column) -> Column:
    """``(formatted, loss)`` for an array of turns.

    The text is first written as it is and parsed again. If the turns read back
    differ, because a role or text holds a mark or something like an escaped one,
    all content is escaped; that form always reads back the same.
    """
    def written(turns: Column, pieces: Column) -> Column:
        return F.struct(_joined(pieces).alias("formatted"), _loss_spans(turns, pieces).alias("loss"))

    def checked(t: Column) -> Column:
        plain = let(_pieces(t, False), lambda p: written(t, p))
        return let(plain, lambda out: F.when(parse(out["formatted"]).eqNullSafe(t), out)
                   .otherwise(let(_pieces(t, True), lambda p: written(t, p))))

    return let(turns.cast(TURNS), checked)


def format_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: ``(conversation, formatted, loss)``.

    ``loss`` lists the spans to learn from, the assistant's texts. Turns are ordered
    by number, equal numbers by role and text; null roles and texts count as empty.
    Rows without a conversation id form one conversation. A conversation becomes
    one string, so each has to fit into memory.
    """
    entry = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                     F.coalesce(text, F.lit("")).alias("text"))
    grouped = rows.groupBy(F.col(conversation).alias("conversation")).agg(F.sort_array(F.collect_list(entry)).alias("turns"))
    turns = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return grouped.select("conversation", render(turns).alias("out")).select("conversation", "out.*")


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of the turns and the learnt text, read from formatted conversations."""
    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    def learnt(text: Column, spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: unescape(F.substring(text, s["start"] + 1, s["length"]))), "")

    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        "conversation", parse(F.col("formatted")).alias("turns"), F.length("formatted").cast("long").alias("formatted_chars"),
        learnt(F.col("formatted"), F.col("loss")).alias("learnt")).select(
        F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        digest(turns).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
        digest(F.col("learnt")).alias("loss_sha256"), "formatted_chars")
