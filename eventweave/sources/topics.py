"""Message-topic sources: stream and offset-range reads, and decoding of message values.

Reads use Spark's Kafka source (the connector must be on the classpath).
Decoding works on any frame with Kafka's columns (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``), so it is the same for
live topics and for landed copies of a feed.
"""

from __future__ import annotations

import json
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_stream(spark: SparkSession, servers: str, topics: Sequence[str], start: str = "latest",
                 max_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to topics from ``earliest`` or ``latest``, optionally capping records per trigger."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", start))
    if max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
    return reader.load()


def kafka_range(spark: SparkSession, servers: str, topic: str, start: dict[int, int] | str = "earliest",
                end: dict[int, int] | str = "latest") -> DataFrame:
    """Batch read of a topic between per-partition offsets (start inclusive, end exclusive)."""
    def spec(bound):
        return bound if isinstance(bound, str) else json.dumps({topic: {str(p): o for p, o in bound.items()}})

    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
            .option("startingOffsets", spec(start)).option("endingOffsets", spec(end)).load())


def decode_values(messages: DataFrame, fmt: str = "text", schema: str | None = None, sep: str = ",",
                  keep: Sequence[str] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Message values as text, or parsed as CSV or JSON with a declared schema.

    Binary values are cast to text first. Parsed fields become top-level
    columns next to the ``keep`` columns that exist in the frame.
    """
    text = F.col("value").cast("string")
    kept = [c for c in keep if c in messages.columns]
    if fmt == "text":
        return messages.select(*kept, text.alias("value"))
    if fmt == "csv":
        parsed = F.from_csv(text, schema, {"sep": sep})
    elif fmt == "json":
        parsed = F.from_json(text, schema)
    else:
        raise ValueError(f"unknown value format {fmt}")
    return messages.select(*kept, parsed.alias("_v")).select(*kept, "_v.*")
