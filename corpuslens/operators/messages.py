"""Speed-layer messages: document frames on the message topic.

A frame is ``BEGIN`` + file name + one space + text. The speed layer splits a
frame at runs of non-word characters; the document id is the first piece
without the marker, so it ends at the first non-word character of the file
name (``a.txt`` becomes ``a``), and every later piece starting with ``BEGIN``
is dropped. Records that are not frames are set aside, never fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions import text as tx


def malformed(records: DataFrame) -> DataFrame:
    """Records whose value is null or does not start with the marker."""
    return records.where(~tx.is_frame(F.col("value")))


def frame_tokens(records: DataFrame, keys: tuple[str, ...] = ("topic_partition", "msg_offset")) -> DataFrame:
    """``keys..., doc_id, pos, term`` for every term emitted by a valid frame."""
    parsed = records.where(tx.is_frame(F.col("value"))).select(
        *keys, tx.frame_doc_id("value").alias("doc_id"), tx.frame_terms("value").alias("terms"))
    return parsed.select(*keys, "doc_id", F.posexplode("terms").alias("p", "term")).select(
        *keys, "doc_id", (F.col("p") + 1).cast("bigint").alias("pos"), "term")


def running_term_frequency(records: DataFrame) -> DataFrame:
    """``doc_id, term, tf``: every emission counts, repeated records included."""
    return (frame_tokens(records).groupBy("doc_id", "term")
            .agg(F.count(F.lit(1)).alias("tf")))
