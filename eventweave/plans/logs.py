"""Log jobs: app-log validation, decoding and landing; web-server log analytics; word count.

``app_log.line`` holds one JSON object per line with ``ts`` in epoch millis.
``access_log.line`` is ``IP USER - dd/MM/yyyy:HH:mm:ss +0000 METHOD URL``.
Both are dirty (truncated lines, arrays, trailing text, missing times).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave import session
from eventweave.functions import jsonx
from eventweave.functions.text import space_tokens, text_features
from eventweave.functions.timecols import local_day_millis
from eventweave.operators import topk
from eventweave.sources.tables import read_table

LOCAL_TZ = "+08:00"

# ------------------------------------------------------------------ app log


def split_valid_json(df: DataFrame, col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): lines that are one strict JSON object, and the rest."""
    flag = jsonx.is_json_object(col)
    return df.where(flag), df.where(~flag)


def app_log_validate_json(spark: SparkSession, root: str) -> DataFrame:
    """App log lines that are well-formed JSON objects, unchanged."""
    session.prepare(spark)
    valid, _ = split_valid_json(read_table(spark, root, "app_log").select("line"))
    return valid


APP_LOG_VALIDATE_JSON_SQL = """
SELECT line FROM app_log
WHERE json_valid(line) AND regexp_matches(line, '^\\s*\\{')
  AND regexp_replace(line, '\\s+$', '') LIKE '%}'
"""


def land_by_day(df: DataFrame, col: str = "line", tz: str = LOCAL_TZ) -> tuple[DataFrame, DataFrame]:
    """(landed, rejected) app log lines; landed rows carry ``dt``, the local day of ``ts``.

    ``dt`` comes from the event's own ``ts`` (epoch millis, a number or
    a string of digits), never from arrival. Lines that are not JSON objects or
    have no usable ``ts`` are rejected.
    """
    millis = jsonx.field_millis(col, "ts")
    ok = jsonx.is_json_object(col) & millis.isNotNull()
    landed = df.where(ok).select(local_day_millis(millis, tz).alias("dt"), col)
    return landed, df.where(~ok)


def app_log_land_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Valid app log lines with the local day they are landed under."""
    session.prepare(spark)
    landed, _ = land_by_day(read_table(spark, root, "app_log").select("line"))
    return landed


APP_LOG_LAND_BY_DAY_SQL = """
WITH v AS (SELECT line, json_extract_string(line, '$.ts') AS t FROM app_log
           WHERE json_valid(line) AND regexp_matches(line, '^\\s*\\{')
             AND regexp_replace(line, '\\s+$', '') LIKE '%}')
SELECT CAST(make_timestamp((t::BIGINT // 1000 + 28800) * 1000000) AS DATE) AS dt, line
FROM v WHERE regexp_full_match(t, '[0-9]+')
"""

APP_LOG_SCHEMA = ("common struct<mid:string,uid:string,ch:string>, "
                  "page struct<page_id:string>, err string")


def decode_app_log(df: DataFrame, col: str = "line") -> DataFrame:
    """Typed device, user, page and event-time columns from valid app log lines.

    One ``from_json`` pass with a declared schema extracts every field; ``ts``
    may be a JSON number or a digit string, anything else gives a null time.
    """
    valid = df.where(jsonx.is_json_object(col))
    rec = valid.select(F.from_json(col, APP_LOG_SCHEMA).alias("r"), jsonx.field_millis(col, "ts").alias("millis"))
    return rec.select(
        F.col("r.common.mid").alias("mid"), F.col("r.common.uid").alias("uid"),
        F.col("r.common.ch").alias("channel"), F.col("r.page.page_id").alias("page_id"),
        F.coalesce(F.col("r.err").startswith("{"), F.lit(False)).alias("has_error"),
        F.timestamp_millis("millis").alias("event_time"))


def app_log_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decoded device, user, page and event time of valid app log lines."""
    session.prepare(spark)
    return decode_app_log(read_table(spark, root, "app_log").select("line"))


APP_LOG_DECODE_SQL = """
WITH v AS (SELECT line FROM app_log
           WHERE json_valid(line) AND regexp_matches(line, '^\\s*\\{')
             AND regexp_replace(line, '\\s+$', '') LIKE '%}')
SELECT json_extract_string(line, '$.common.mid') AS mid, json_extract_string(line, '$.common.uid') AS uid,
       json_extract_string(line, '$.common.ch') AS channel, json_extract_string(line, '$.page.page_id') AS page_id,
       coalesce(json_type(line::JSON, '$.err') = 'OBJECT', false) AS has_error,
       CASE WHEN regexp_full_match(json_extract_string(line, '$.ts'), '[0-9]+')
            THEN make_timestamp(json_extract_string(line, '$.ts')::BIGINT * 1000) END AS event_time
FROM v
"""

# --------------------------------------------------------------- access log

ACCESS_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"


def parse_access(df: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(requests, quarantined): typed request rows, and bad lines with a reason.

    Fields are split on single spaces; a valid line has at least 7 fields, a
    time in field 3 and non-empty method and URL (fields 5 and 6). Columns in
    ``keep`` are carried along.
    """
    f = F.split(F.col(col), " ")
    t = F.try_to_timestamp(F.get(f, 3), F.lit(ACCESS_TIME_FORMAT))
    reason = (F.when(F.size(f) < 7, F.lit("too few fields"))
              .when(t.isNull(), F.lit("bad time"))
              .when(F.get(f, 5) == "", F.lit("empty method"))
              .when(F.get(f, 6) == "", F.lit("empty url")))
    staged = df.select(col, *keep, f.alias("_f"), t.alias("_t"), reason.alias("reason"))
    good = staged.where(F.col("reason").isNull()).select(
        F.get("_f", 0).alias("ip"), F.get("_f", 1).alias("user_id"), F.col("_t").alias("event_time"),
        F.get("_f", 5).alias("method"), F.get("_f", 6).alias("url"), *keep)
    bad = staged.where(F.col("reason").isNotNull()).select(col, *keep, "reason")
    return good, bad


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Web server log lines parsed into typed requests."""
    session.prepare(spark)
    good, _ = parse_access(read_table(spark, root, "access_log").select("line"))
    return good


_ACCESS_PARSE_SQL = """
p AS (SELECT string_split(line, ' ') AS f FROM access_log),
q AS (SELECT f, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS t FROM p WHERE len(f) >= 7),
good AS (SELECT f[1] AS ip, f[2] AS user_id, t AS event_time, f[6] AS method, f[7] AS url
         FROM q WHERE t IS NOT NULL AND f[6] <> '' AND f[7] <> '')"""

PARSE_ACCESS_LOG_SQL = "WITH" + _ACCESS_PARSE_SQL + " SELECT * FROM good"


def hot_urls(requests: DataFrame, size: int = 600, slide: int = 5, n: int = 5,
             method: str = "GET") -> DataFrame:
    """Top ``n`` URLs by requests of ``method`` per sliding window; ties by URL.

    A ten-minute window every five seconds would copy each (url, pane) count
    into 120 windows; the exact pruned sliding top-n fans out only URLs whose
    block-level bound lets them reach a window's top ``n``.
    """
    gets = requests.where(F.col("method") == method) \
        .select("url", F.unix_seconds("event_time").alias("_ts"))
    return topk.sliding_top_n(gets, "url", "_ts", size, slide, n, count="hits")


def hot_urls_top5(spark: SparkSession, root: str) -> DataFrame:
    """Five most requested GET URLs per ten-minute window sliding every five seconds."""
    session.prepare(spark)
    good, _ = parse_access(read_table(spark, root, "access_log").select("line"))
    return hot_urls(good)


HOT_URLS_TOP5_SQL = "WITH" + _ACCESS_PARSE_SQL + """,
g AS (SELECT url, epoch(event_time)::BIGINT AS ts FROM good WHERE method = 'GET'),
w AS (SELECT url, (floor(ts / 5)::BIGINT - k) * 5 AS ws FROM g, range(0, 120) t(k)),
c AS (SELECT ws, url, count(*) AS hits FROM w GROUP BY ws, url),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY hits DESC, url COLLATE "C") AS rk FROM c)
SELECT make_timestamp((ws + 600) * 1000000) AS window_end, rk::INTEGER AS rank, url, hits
FROM r WHERE rk <= 5
"""


def url_counts(requests: DataFrame) -> DataFrame:
    """Requests per URL, any method."""
    return requests.groupBy("url").agg(F.count(F.lit(1)).alias("hits"))


def resumable_url_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per URL (the table a checkpointed stream of the log converges to)."""
    session.prepare(spark)
    good, _ = parse_access(read_table(spark, root, "access_log").select("line"))
    return url_counts(good)


RESUMABLE_URL_COUNTS_SQL = "WITH" + _ACCESS_PARSE_SQL + """
SELECT url, count(*) AS hits FROM good GROUP BY url
"""


def access_line_features(spark: SparkSession, root: str) -> DataFrame:
    """Word count, length, first word and reversed text of each access log line."""
    session.prepare(spark)
    return text_features(read_table(spark, root, "access_log").select("line"), "line")


ACCESS_LINE_FEATURES_SQL = """
SELECT line, len(list_filter(string_split(line, ' '), lambda x: x <> ''))::INTEGER AS words,
       length(line)::INTEGER AS length,
       coalesce(list_filter(string_split(line, ' '), lambda x: x <> '')[1], '') AS first_word,
       reverse(line) AS reversed
FROM access_log
"""

# --------------------------------------------------------------- word count


def word_counts(df: DataFrame, col: str = "text") -> DataFrame:
    """Frequencies of space-separated tokens; partial counts per task absorb frequent words."""
    tokens = df.select(F.explode(space_tokens(col)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Token frequencies over all document text."""
    session.prepare(spark)
    return word_counts(read_table(spark, root, "documents").select("text"))


WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(string_split(text, ' ')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word
"""
