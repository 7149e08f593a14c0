"""URL filter: rules first, and boosted trees on lexical features for URLs without a rule."""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.columns import let
from eventweave.session import prepare
from eventweave.sources.tables import read_table

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
MAX_TRAINING_ROWS = 50_000
FEATURES = ["length", "host_length", "depth", "labels", "digit_ratio", "mark_ratio", "entropy", "params", "suffix_length"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both are empty for a null URL or one without ``://``."""
    pattern = "://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as ``(rule, verdict)``, or null.

    A rule ``host/path`` fits its host and all subdomains, if the path starts with
    the rule's.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(out)
    return out


def with_features(urls: DataFrame) -> DataFrame:
    """Add lexical features to ``(url, host, path, ...)``; a null URL counts as empty.

    None of them names a host: how often a suffix occurs or is blocked would let the
    trees look up hosts, and a rule for one path would decide all their pages.
    """
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))

    def entropy(letters: Column) -> Column:
        share = F.transform(F.array_distinct(letters), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size)
        return F.aggregate(share, F.lit(0.0), lambda acc, p: acc - F.when(p > 0, p * F.log2(p)).otherwise(0.0))

    return urls.withColumns({
        "length": F.length(url), "host_length": F.length("host"),
        "depth": F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit(""))),
        "labels": F.size(F.split("host", r"\.")),
        "digit_ratio": (F.length(url) - F.length(F.regexp_replace(url, "[0-9]", ""))) / size,
        "mark_ratio": (F.length(url) - F.length(F.regexp_replace(url, "[^A-Za-z0-9/.:]", ""))) / size,
        "entropy": let(F.split(url, ""), entropy),
        "params": F.length(url) - F.length(F.regexp_replace(url, "[?&]", "")),
        "suffix_length": F.length(F.substring_index("host", ".", -2)),
    })


def judge(pages: DataFrame, page: str = "page_id", url: str = "url", rules: dict[str, str] | None = None,
          most: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``(page, host, path, rule, verdict, block_score)`` for every URL.

    URLs that a rule decides are the labelled ones: the trees learn from about
    ``most`` of them, drawn by hash, and judge the rest by lexical features alone.
    Without any labelled URL everything else is allowed.
    """
    rules = RULES if rules is None else rules
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col(page).alias("page"), F.col(url).alias("url")).withColumns({"host": host, "path": path}) \
        .withColumn("hit", matching_rule(F.col("host"), F.col("path"), rules)) \
        .withColumn("label", (F.col("hit.verdict") == "block").cast("double"))
    n, blocked = rows.agg(F.count("label"), F.sum("label")).first()
    answer = ["page", "host", "path", F.col("hit.rule").alias("rule")]
    if not n:
        return rows.select(*answer, F.lit("allow").alias("verdict"), F.lit(0.0).alias("block_score"))
    share = blocked / n
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_features(rows))
    drawn = F.pmod(F.xxhash64("page", "url"), F.lit(1_000_000)) < F.lit(1_000_000 * min(1.0, most / n))
    labelled = rows.where(F.col("label").isNotNull() & drawn).select("features", "label")
    if share in (0.0, 1.0):
        scored = rows.withColumn("block_score", F.lit(share))
    else:
        model = GBTClassifier(maxIter=10, maxDepth=4, maxBins=32, seed=0).fit(labelled)
        scored = model.transform(rows).withColumn("block_score", vector_to_array("probability")[1])
    verdict = F.coalesce("hit.verdict", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    return scored.select(*answer, verdict.alias("verdict"), "block_score")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to fetch or skip every page's URL."""
    found = judge(read_table(prepare(spark), tables_dir, "pages"))
    return found.withColumnRenamed("page", "page_id")
