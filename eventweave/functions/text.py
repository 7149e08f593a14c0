"""Column expressions over text: normalisation, tokens and simple features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized(c) -> Column:
    """Text with surrounding white space removed, lower-cased (null stays null)."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def space_tokens(c) -> Column:
    """Maximal runs of characters other than U+0020, in order, as an array."""
    return F.filter(F.split(_col(c), " "), lambda t: t != "")


def text_features(df, col: str = "line"):
    """Word count, code-point length, first word and reversed text of ``col``.

    Words are maximal runs of non-space characters; ``first_word`` is empty
    text when the line has none. All four are built-in expressions, so the
    projection stays inside whole-stage code generation.
    """
    tokens = space_tokens(col)
    return df.select(
        F.col(col).alias(col),
        F.size(tokens).cast("int").alias("words"),
        F.length(col).cast("int").alias("length"),
        F.coalesce(F.get(tokens, 0), F.lit("")).alias("first_word"),
        F.reverse(F.col(col)).alias("reversed"),
    )


def explode_tokens(df, col: str, pattern: str = " ", name: str = "word", keep_empty: bool = False):
    """One row per token of ``col`` split on the regular expression ``pattern``.

    Other columns are carried along. Empty tokens (from repeated or trailing
    separators) are dropped unless ``keep_empty``.
    """
    parts = F.split(F.col(col), pattern)
    if not keep_empty:
        parts = F.filter(parts, lambda t: t != "")
    return df.withColumn(name, F.explode(parts))
