"""Snapshots: tables that are written whole from time to time, while readers go on with the last one.

Each snapshot is a Parquet folder of its own. Once it is complete, a row with its name goes to a small
table of published snapshots, and readers follow the newest row. A run that fails leaves the
snapshot before it in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_PUBLISHED = "version bigint, published_at bigint, folder string"


def existing(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows under ``path``; none if nothing was written there yet. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def publish_snapshot(rows: DataFrame, path: str, version: int | None = None, sort_by: list[str] | None = None) -> int:
    """Writes ``rows`` as a new snapshot under ``path`` and returns its version, by default the time in milliseconds.

    Of equal versions the later one counts. Rows sorted by the columns that readers look up (within each
    file, without a shuffle) let Parquet skip most of a file.
    """
    now = time.time_ns()
    number = now // 1_000_000 if version is None else version
    folder = f"{number}-{uuid.uuid4().hex[:12]}"
    (rows.sortWithinPartitions(*sort_by) if sort_by else rows).write.parquet(f"{path}/{folder}")
    entry = rows.sparkSession.createDataFrame([(number, now, folder)], _PUBLISHED)
    entry.coalesce(1).write.mode("append").parquet(f"{path}/published")
    return number


def newest_snapshot(spark: SparkSession, path: str) -> Row | None:
    """``version`` and ``folder`` of the snapshot to read, if there is one."""
    published = existing(spark, f"{path}/published", _PUBLISHED)
    return published.orderBy(F.desc("version"), F.desc("published_at")).first()


def read_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of the newest snapshot; none before the first."""
    newest = newest_snapshot(spark, path)
    return spark.createDataFrame([], schema) if newest is None else spark.read.schema(schema).parquet(f"{path}/{newest.folder}")
