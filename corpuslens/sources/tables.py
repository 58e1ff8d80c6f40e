"""Loading the service's tables.

Each table is one Parquet dataset named ``<root>/<name>.parquet``. Readers
select only the columns a job needs, so Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` from folder ``root``."""
    return spark.read.parquet(table_path(root, name))


# Schemas of the streaming inputs (file streams need them up front).
UPLOADS_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("byte_size", T.LongType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SKETCH_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("visitor", T.StringType()),
    T.StructField("bits", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
])
