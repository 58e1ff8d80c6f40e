"""A stored corpus fed in batches: the same file name replaces its older text.

Each batch of ``file_name, text`` documents is a Parquet partition of its own; reading takes, per name, the
text of the newest batch that holds it. A batch that is written again after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.sources.snapshots import existing


def store_documents(spark: SparkSession, documents: DataFrame, path: str, batch_id: int) -> None:
    """Adds ``documents`` (``file_name, text``) to the corpus at ``path`` as batch ``batch_id``."""
    (documents.select("file_name", "text", F.lit(batch_id).cast("bigint").alias("batch_id"))
     .write.mode("append").partitionBy("batch_id").parquet(path))


def read_stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """The corpus at ``path``: one row per file name with the text of its newest batch."""
    rows = existing(spark, path, "file_name string, text string, batch_id bigint")
    return rows.groupBy("file_name").agg(F.max_by("text", "batch_id").alias("text"))
