"""Payloads for key-value, search and topic sinks, and partition-wise writers.

Each sink is a DataFrame that shapes the payload (computed by Spark) plus a
thin writer that sends one partition at a time through a client created on
the executor. Clients are injected, so endpoints and credentials stay
parameters and tests can use a file-backed client.
"""

from __future__ import annotations

import json
from typing import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_fields(df: DataFrame, key: str, field: str, value: str, order: Sequence[str] | None = None) -> DataFrame:
    """Hash payload (key, field, value) with the latest value per (key, field).

    ``key`` may be a literal hash name; ``order`` picks the latest row when a
    field repeats (the last row wins, as successive writes would leave it).
    """
    key_col = F.lit(key) if key not in df.columns else F.col(key)
    shaped = df.select(key_col.alias("key"), F.col(field).cast("string").alias("field"),
                       F.col(value).cast("string").alias("value"),
                       *(F.col(o) for o in (order or [])))
    if order:
        shaped = shaped.groupBy("key", "field").agg(F.max_by("value", F.struct(*order)).alias("value"))
    return shaped.select("key", "field", "value")


def set_members(df: DataFrame, key: str, member: str) -> DataFrame:
    """Set payload (key, member), de-duplicated, as repeated adds would leave the set."""
    return df.select(F.col(key).alias("key"), F.col(member).cast("string").alias("member")).distinct()


def bulk_index_lines(df: DataFrame, index: str, id_col: str | None = None) -> DataFrame:
    """Search bulk-API payload: an action line and a source line per row.

    With ``id_col`` the action names the document id, so a later row replaces
    the document; without it documents append. Null fields are left out.
    """
    source = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    meta = {"_index": F.lit(index)}
    if id_col:
        meta["_id"] = F.col(id_col).cast("string")
    action = F.to_json(F.struct(F.struct(*[v.alias(k) for k, v in meta.items()]).alias("index")))
    return df.select(action.alias("action"), source.alias("source"))


def topic_frame(df: DataFrame, value_cols: Sequence[str] | None = None, key_col: str | None = None) -> DataFrame:
    """Rows shaped as topic messages: ``value`` JSON of the columns (null fields omitted), optional ``key``."""
    cols = list(value_cols or df.columns)
    out = [F.to_json(F.struct(*[F.col(c) for c in cols])).alias("value")]
    if key_col:
        out.insert(0, F.col(key_col).cast("string").alias("key"))
    return df.select(*out)


def publish(frame: DataFrame, servers: str, topic: str) -> None:
    """Write a topic frame (``value`` and optional ``key``) with Spark's Kafka sink."""
    frame.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def delimited_values(df: DataFrame, columns: Sequence[str], sep: str = ",") -> DataFrame:
    """Rows as delimited text messages in ``value`` (for example ``word,count``)."""
    return df.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in columns]).alias("value"))


def document_ids(df: DataFrame, keys: Sequence[str], delimiter: str = "-", name: str = "doc_id") -> DataFrame:
    """Add a document id made of the group key columns joined by ``delimiter``.

    Indexing aggregate rows under this id keeps one document per group: an
    updated aggregate replaces its document.
    """
    return df.withColumn(name, F.concat_ws(delimiter, *[F.col(k).cast("string") for k in keys]))


def wide_column_cells(df: DataFrame, row_key: str, family: str = "info", order: Sequence[str] | None = None) -> DataFrame:
    """Wide-column puts as cells (row_key, family, qualifier, value), one per non-null field.

    Fields that are null in a row produce no cell, so a store keeps their old
    value; with ``order`` the latest value per cell wins within the batch.
    """
    fields = [c for c in df.columns if c != row_key and c not in (order or [])]
    cells = F.explode(F.map_filter(F.create_map(*[x for c in fields for x in (F.lit(c), F.col(c).cast("string"))]),
                                   lambda k, v: v.isNotNull()))
    out = df.select(F.col(row_key).alias("row_key"), *(F.col(o) for o in (order or [])),
                    cells.alias("qualifier", "value"))
    if order:
        out = out.groupBy("row_key", "qualifier").agg(F.max_by("value", F.struct(*order)).alias("value"))
    return out.select("row_key", F.lit(family).alias("family"), "qualifier", "value")


def write_partitions(payload: DataFrame, client_factory: Callable[[], object],
                     send: Callable[[object, list], None], batch_size: int = 500) -> None:
    """Send a payload partition by partition, ``batch_size`` rows per call (pipelined writes).

    ``client_factory`` runs on the executor (one client per partition) and
    ``send(client, rows)`` performs one pipelined or bulk request.
    """
    from eventweave.session import ship_package

    ship_package(payload.sparkSession)

    def per_partition(rows: Iterable):
        client = client_factory()
        batch = []
        for row in rows:
            batch.append(row.asDict())
            if len(batch) >= batch_size:
                send(client, batch)
                batch = []
        if batch:
            send(client, batch)
        close = getattr(client, "close", None)
        if close:
            close()

    payload.foreachPartition(per_partition)


class JsonLinesClient:
    """A file-backed client: appends each request's rows as JSON lines to a per-partition file."""

    def __init__(self, folder: str):
        import os
        import uuid

        os.makedirs(folder, exist_ok=True)
        self.path = os.path.join(folder, f"part-{uuid.uuid4().hex}.jsonl")

    def write(self, rows: list) -> None:
        with open(self.path, "a", encoding="utf-8") as fh:
            for r in rows:
                fh.write(json.dumps(r, default=str) + "\n")
