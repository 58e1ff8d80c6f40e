"""Streaming inputs.

In production the upload and message streams come from a message broker
(``readStream.format("kafka")`` with ``startingOffsets=earliest``, value cast
to string). Here they are file streams over Parquet: every new file in the
folder is new input, taken in micro-batches of ``max_files`` files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

# Micro-batch interval of a stream that keeps running.
DEFAULT_INTERVAL = "10 seconds"
# Input of one micro-batch: a stream that starts late works through the history in steps.
MAX_BATCH_BYTES = str(64 << 30)


def with_trigger(writer: DataStreamWriter, available_now: bool, interval: str = DEFAULT_INTERVAL) -> DataStreamWriter:
    """Drain what is available and stop, or keep running with one micro-batch per ``interval``."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files: int | None = None) -> DataFrame:
    """Streams table ``name`` of ``folder``, stored as ``name.parquet``.

    The table may be a folder of Parquet files (as Spark writes tables) or a
    single Parquet file. A file stream watches a folder, so a single-file table
    is streamed from ``folder`` with a file-name filter that keeps the other
    tables out.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    if max_files is not None:
        # A source takes one of the two limits.
        reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if _is_single_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    # A folder lists the files inside it; a single file lists itself.
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])


def folder_stream(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files: int | None = None) -> DataFrame:
    """Streams every Parquet file that lands in ``folder``."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    if max_files is not None:
        # A source takes one of the two limits.
        reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def kafka_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """Topic records as ``topic_partition, msg_offset, published_at, value`` from a Kafka broker.

    Needs the Kafka connector on the classpath; reads from the earliest offset.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", "earliest").options(**options).load())
    return raw.selectExpr("CAST(partition AS INT) AS topic_partition", "offset AS msg_offset",
                          "timestamp AS published_at", "CAST(value AS STRING) AS value")
