"""From raw documents to token ids, stage by stage.

Each stage takes the documents its predecessor kept and returns the documents it
keeps, with the same columns; the last returns token ids. ``run`` writes every
stage's result as Parquet to the shared folder in ``spark.checkpoint.dir``, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm import bpe, line_dedup, mixing, quality_rules, simhash
from eventweave.session import prepare, scratch_path
from eventweave.sources.tables import read_table


def _sized(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date with changed texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove bad lines and reject documents that are short, repetitive or mostly bad lines."""
    return _sized(quality_rules.clean(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one occurrence of each line that many documents share."""
    return _sized(line_dedup.unique_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target shares; documents may be left out or repeated."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), ["doc_id", "source"])


STAGES = [
    ("quality rules", clean_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the token ids."""
    docs = read_table(prepare(spark), sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        result = stage(prepare(spark), docs, sf_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
