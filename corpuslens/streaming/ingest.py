"""Ingest: validate uploads as they arrive, store accepted ones, publish them as messages.

Three streaming queries share the upload stream: accepted uploads go to the corpus, rejected ones are set
aside with their reason, and each accepted upload, re-uploads included, becomes a frame in the message
log. The corpus is read as the latest version of each name by ``(uploaded_at, upload_id)``, not by arrival,
so an upload logged late never replaces a newer one that arrived earlier. The message log holds topic
records (``topic_partition, msg_offset, published_at, value``) that the running term counts read; with a
broker it would be ``format("kafka")`` and at-least-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpuslens.functions import text as tx
from corpuslens.operators import corpus as cp
from corpuslens.session import work_dir
from corpuslens.sources.tables import TOPIC_SCHEMA, UPLOADS_SCHEMA
from corpuslens.streaming.running import RunningTable
from corpuslens.streaming.sources import DEFAULT_INTERVAL, table_stream, with_trigger


class IngestStore:
    """Corpus, rejected uploads and message log of the ingest stream under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        # One row per document: the latest of its uploads.
        self.corpus = RunningTable(spark, f"{path}/corpus",
                                   "file_name string, upload_id bigint, uploaded_at timestamp, text string",
                                   lambda rows: cp.latest_per_name(rows.withColumnRenamed("text", "body")))
        self.quarantine = RunningTable(spark, f"{path}/quarantine", "upload_id bigint, file_name string, reason string")
        self.messages_path = f"{path}/messages"

    def read_messages(self) -> DataFrame:
        """The message log so far (committed files only)."""
        return self.spark.read.schema(TOPIC_SCHEMA).parquet(self.messages_path)


def messages(uploads: DataFrame) -> DataFrame:
    """Topic records for accepted uploads: one frame each, keyed by upload id."""
    accepted = cp.accepted_uploads(uploads)
    return accepted.select(F.lit(0).alias("topic_partition"), F.col("upload_id").alias("msg_offset"),
                           F.col("uploaded_at").alias("published_at"),
                           tx.frame("file_name", "body").alias("value"))


def start_ingest(uploads: DataFrame, store: IngestStore, checkpoint: str,
                 available_now: bool = True, message_format: str = "parquet",
                 message_options: dict[str, str] | None = None,
                 interval: str = DEFAULT_INTERVAL) -> list[StreamingQuery]:
    """Starts the corpus, quarantine and message queries over a stream of uploads."""
    accepted = cp.accepted_uploads(uploads).withColumnRenamed("body", "text")
    stored = [store.corpus.append(accepted, f"{checkpoint}/corpus", available_now, interval),
              store.quarantine.append(cp.quarantined_uploads(uploads), f"{checkpoint}/quarantine", available_now, interval)]
    records = messages(uploads)
    if message_format == "kafka":
        # The broker assigns partition, offset and timestamp; only the value is sent.
        records = records.select("value")
    publish = (records.writeStream.format(message_format).options(**(message_options or {}))
               .option("checkpointLocation", f"{checkpoint}/messages"))
    if message_format != "kafka":
        publish = publish.option("path", store.messages_path)
    return [*stored, with_trigger(publish, available_now, interval).start()]


def ingest_uploads(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Runs the ingest stream over the upload log to the end and returns the corpus table."""
    path = store_path if store_path is not None else work_dir(spark, "ingest")
    store = IngestStore(spark, f"{path}/store")
    for query in start_ingest(table_stream(spark, root, "uploads", UPLOADS_SCHEMA), store, f"{path}/checkpoint"):
        query.awaitTermination()
    return store.corpus.read().select("file_name", "upload_id", "text")
