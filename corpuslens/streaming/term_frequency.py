"""Running term frequency: counts per (document, term) kept current as records stream in.

Every record adds the counts of its own terms to a log, and the running counts are sums over it. Two inputs
are supported: the message topic, where the document id comes from the frame (``word`` tokens), and the
upload stream itself, keyed by the full file name (``punct`` tokens). Re-uploads add to the counts, as
the speed layer's counts do. Topic records that are not frames are set aside; they never stop the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpuslens.functions import text as tx
from corpuslens.operators import corpus as cp
from corpuslens.operators import messages as msg
from corpuslens.session import work_dir
from corpuslens.sources.tables import TOPIC_SCHEMA, UPLOADS_SCHEMA
from corpuslens.streaming.running import RunningTable
from corpuslens.streaming.sources import DEFAULT_INTERVAL, table_stream


def tf_table(spark: SparkSession, path: str, key: str = "doc_id") -> RunningTable:
    """The running counts: ``key, term, tf``."""
    def total(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key, "term").agg(F.sum("tf").alias("tf"))

    return RunningTable(spark, path, f"`{key}` string, term string, tf bigint", total)


def malformed_table(spark: SparkSession, path: str) -> RunningTable:
    """Topic records that are not frames: ``topic_partition, msg_offset, value``."""
    return RunningTable(spark, path, "topic_partition int, msg_offset bigint, value string")


def _counts(rows: DataFrame, key: Column, terms: Column) -> DataFrame:
    """A row for each term of each record, with its count there."""
    # The key comes first: taken along with the terms, it would need the whole text on every row.
    keyed = rows.select(key.alias("key"), terms.alias("terms"))
    return keyed.select("key", F.inline(tx.term_counts(F.col("terms"))))


def start_topic_tf(records: DataFrame, table: RunningTable, malformed: RunningTable, checkpoint: str,
                   available_now: bool = True, interval: str = DEFAULT_INTERVAL) -> list[StreamingQuery]:
    """Starts the running counts over topic records, and the setting aside of malformed ones."""
    frames = records.where(tx.is_frame(F.col("value")))
    counts = _counts(frames, tx.frame_doc_id("value"), tx.frame_terms("value")).withColumnRenamed("key", "doc_id")
    return [table.append(counts, f"{checkpoint}/counts", available_now, interval),
            malformed.append(msg.malformed(records), f"{checkpoint}/malformed", available_now, interval)]


def start_native_tf(uploads: DataFrame, table: RunningTable, checkpoint: str,
                    available_now: bool = True, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """Starts running punct-token counts per file name over an upload stream."""
    counts = _counts(cp.accepted_uploads(uploads), F.col("file_name"), tx.tokens("body")).withColumnRenamed("key", "file_name")
    return table.append(counts, checkpoint, available_now, interval)


def running_term_frequency(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Runs the topic stream from the earliest record to the end; returns the running counts."""
    base = path if path is not None else work_dir(spark, "running-tf")
    table = tf_table(spark, f"{base}/tf")
    records = table_stream(spark, root, "topic_records", TOPIC_SCHEMA)
    for query in start_topic_tf(records, table, malformed_table(spark, f"{base}/malformed"), f"{base}/checkpoint"):
        query.awaitTermination()
    return table.read()


def running_term_frequency_native(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Runs the upload stream to the end; returns running counts per full file name."""
    base = path if path is not None else work_dir(spark, "running-tf-native")
    table = tf_table(spark, f"{base}/tf", key="file_name")
    start_native_tf(table_stream(spark, root, "uploads", UPLOADS_SCHEMA), table, f"{base}/checkpoint").awaitTermination()
    return table.read()
