"""Tables that streams keep current, written by Spark's own file sink.

A stream appends its rows to a Parquet log, one folder for each day of arrival. The sink notes every
micro-batch it has finished, so a replayed batch counts once and readers never see half of one. What
the table holds now follows from the log by a plain aggregation that doesn't depend on the rows'
order (a sum, a maximum, the latest version), so no state is kept in the stream.

The log grows. A batch job, run daily for instance, folds the days that are over into a snapshot; readers
take that and the days since. A log belongs to one checkpoint: keep both together.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpuslens.sources.snapshots import existing, newest_snapshot, publish_snapshot
from corpuslens.streaming.sources import DEFAULT_INTERVAL, with_trigger

_FIRST_DAY = datetime.date(1970, 1, 1)


class RunningTable:
    """A log under ``path`` and the table it folds into.

    ``fold`` makes the table out of rows of ``schema`` and keeps their columns; folding rows that were
    folded in parts before must give the same table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, fold: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.fold = fold or (lambda rows: rows)
        self.fields = spark.createDataFrame([], schema).schema.fields
        self.columns = [f.name for f in self.fields]

    def append(self, rows: DataFrame, checkpoint: str, available_now: bool = True,
               interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
        """Starts writing a stream's rows to the log."""
        typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.fields]
        writer = (rows.select(*typed, F.current_date().alias("arrived")).writeStream.format("parquet")
                  .partitionBy("arrived").option("path", f"{self.path}/log").option("checkpointLocation", checkpoint))
        return with_trigger(writer, available_now, interval).start()

    def _log(self) -> DataFrame:
        return existing(self.spark, f"{self.path}/log", f"{self.schema}, arrived date")

    def read(self) -> DataFrame:
        """The table as it stands, also while the stream runs."""
        snapshot = newest_snapshot(self.spark, f"{self.path}/snapshots")
        if snapshot is None:
            return self.fold(self._log().select(*self.columns))
        since = _FIRST_DAY + datetime.timedelta(days=snapshot.version)
        older = self.spark.read.schema(self.schema).parquet(f"{self.path}/snapshots/{snapshot.folder}")
        return self.fold(older.union(self._log().where(F.col("arrived") >= since).select(*self.columns)))

    def write_snapshot(self, before: datetime.date | None = None) -> None:
        """Folds all rows that arrived before a day, by default yesterday, into a new snapshot.

        No row may arrive for those days any more: the day is that of the micro-batch's start, and
        yesterday's last one may still be running.
        """
        if before is None:
            before = self.spark.range(1).select(F.date_sub(F.current_date(), 1)).first()[0]
        snapshot = newest_snapshot(self.spark, f"{self.path}/snapshots")
        version = (before - _FIRST_DAY).days
        if snapshot is not None and snapshot.version >= version:
            return
        rows = self._log().where(F.col("arrived") < before)
        if snapshot is not None:
            rows = rows.where(F.col("arrived") >= _FIRST_DAY + datetime.timedelta(days=snapshot.version))
        rows = rows.select(*self.columns)
        if snapshot is not None:
            rows = rows.union(self.spark.read.schema(self.schema).parquet(f"{self.path}/snapshots/{snapshot.folder}"))
        publish_snapshot(self.fold(rows), f"{self.path}/snapshots", version)
