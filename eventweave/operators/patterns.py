"""Event patterns over ordered per-key rows, without a pattern automaton.

Both patterns are expressed with skew-safe scans, so a busy key is split by
time like every other ordered job.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweave.operators import scan


def consecutive(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: Column, predicate: Column,
                times: int, within: int, ts: str = "ts", ident: str = "offset") -> DataFrame:
    """Runs of ``times`` adjacent rows (in ``order``) that all match, spanning less than ``within``.

    Matches overlap: a run of ``times + 1`` matching rows gives two. Rows are
    numbered per key; each row is offered to the matches it could end, and a
    match is kept when all of its rows match and the span is short enough.
    Returns the key, the first and last ``ident`` and ``ts`` of each match.
    """
    keys = list(keys)
    numbered = scan.row_numbers(df.withColumn("_hit", predicate), keys, order, chunk, "_rn")
    fanned = numbered.withColumn("_end", F.explode(F.sequence(F.col("_rn"), F.col("_rn") + times - 1)))
    grouped = fanned.groupBy(*keys, "_end").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.col("_hit").cast("int")).alias("_all"),
        F.min_by(F.struct(F.col(ident).alias("i"), F.col(ts).alias("t")), "_rn").alias("_first"),
        F.max_by(F.struct(F.col(ident).alias("i"), F.col(ts).alias("t")), "_rn").alias("_last"),
        F.min("_rn").alias("_lo"))
    ok = (F.col("_n") == times) & (F.col("_all") == 1) & (F.col("_lo") == F.col("_end") - times + 1) \
        & (F.col("_last.t") - F.col("_first.t") < within)
    return grouped.where(ok).select(*keys, F.col("_first.i").alias("first_" + ident),
                                    F.col("_last.i").alias("last_" + ident), F.col("_first.t").alias("first_" + ts),
                                    F.col("_last.t").alias("last_" + ts))


def followed_by(starts: DataFrame, follows: DataFrame, keys: Sequence[str], ts: str = "ts",
                within: int = 900) -> DataFrame:
    """Each start row with the first following row of the same key in ``[ts, ts + within)``, else a timeout.

    Adds ``matched_ts`` (null on timeout) and ``timeout_ts`` (null when
    matched). Following rows without a start are ignored.
    """
    keys = list(keys)
    cols = starts.columns
    grouped = starts.groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    f = follows.select(*[F.col(k).alias(f"_f_{k}") for k in keys], F.col(ts).alias("_fts")).distinct()
    cond = [grouped[k] == f[f"_f_{k}"] for k in keys]
    cond += [f._fts >= grouped[ts], f._fts < grouped[ts] + within]
    first = grouped.join(f, cond, "left").groupBy(*cols, "_m").agg(F.min("_fts").alias("matched_ts"))
    expanded = first.withColumn("_x", F.explode(F.array_repeat(F.lit(0), F.col("_m").cast("int"))))
    return expanded.drop("_x", "_m").withColumn(
        "timeout_ts", F.when(F.col("matched_ts").isNull(), F.col(ts) + within))
