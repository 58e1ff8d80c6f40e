"""The message topic in batch: publish document frames, read topic records.

The topic holds one record per document frame (``BEGIN`` + file name + one
space + text). With a broker the format is ``kafka`` (options name the
servers and topic; the broker assigns partitions and offsets); otherwise the
topic is a Parquet folder of ``topic_partition, msg_offset, published_at,
value`` records. The stream counterparts are in ``corpuslens.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions import text as tx
from corpuslens.sources.tables import TOPIC_SCHEMA


def frames(docs: DataFrame, key: str = "file_name", text: str = "text") -> DataFrame:
    """Topic records for documents, one frame each, numbered without a shuffle.

    Each Spark partition becomes a topic partition and its rows get
    consecutive offsets from 0 (the row number inside the partition, the low
    33 bits of ``monotonically_increasing_id``).
    """
    row_in_partition = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return docs.select(F.spark_partition_id().alias("topic_partition"), row_in_partition.alias("msg_offset"),
                       F.current_timestamp().alias("published_at"), tx.frame(key, text).alias("value"))


def publish_messages(records: DataFrame, path: str | None = None, format: str = "parquet",
                     options: dict[str, str] | None = None) -> None:
    """Appends topic records to the topic: a new Parquet folder ``path``, or a broker topic."""
    if format == "kafka":
        records.select("value").write.format("kafka").options(**(options or {})).save()
        return
    records.select("topic_partition", "msg_offset", "published_at", "value").write.format(format) \
        .options(**(options or {})).save(path)


def read_messages(spark: SparkSession, path: str | None = None, format: str = "parquet",
                  options: dict[str, str] | None = None) -> DataFrame:
    """All topic records from the earliest offset: ``topic_partition, msg_offset, published_at, value``."""
    if format == "kafka":
        raw = (spark.read.format("kafka").option("startingOffsets", "earliest").options(**(options or {})).load())
        return raw.selectExpr("CAST(partition AS INT) AS topic_partition", "offset AS msg_offset",
                              "timestamp AS published_at", "CAST(value AS STRING) AS value")
    return spark.read.format(format).schema(TOPIC_SCHEMA).options(**(options or {})).load(path)
