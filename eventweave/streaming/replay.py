"""Running table jobs as Structured Streaming queries.

Streams read files as they appear (``readStream``); ``availableNow`` runs a
query over everything present and stops, which is how a bounded replay of a
table is run with the same code as a live stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventweave.session import subfolders
from eventweave.sources.tables import read_table


def parquet_stream(spark: SparkSession, path: str, schema: str | StructType, max_files_per_trigger: int | None = None,
                   glob: str | None = None) -> DataFrame:
    """A folder of Parquet files as a stream with a declared schema."""
    reader = spark.readStream.schema(schema).format("parquet").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` as a stream of its files, with the columns it has now."""
    return parquet_stream(spark, f"{root.rstrip('/')}/{name}.parquet", read_table(spark, root, name).schema,
                          max_files_per_trigger)


def run_available(df: DataFrame, checkpoint: str, sink, mode: str = "append", name: str | None = None):
    """Run a streaming DataFrame over all available input and wait for it to finish.

    ``sink`` is a ``foreachBatch`` function ``(batch_df, batch_id)`` or a
    format name; the checkpoint makes a rerun continue after the last
    committed batch.
    """
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if callable(sink):
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format(sink)
        if name:
            writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """What all micro-batches, or those up to one, have written below ``path``, one folder each."""
    done = [f"{path}/{name}" for name in subfolders(spark, path)
            if before is None or int(name.split("=")[1]) < before]
    return spark.read.schema(schema).parquet(*done) if done else spark.createDataFrame([], schema)
