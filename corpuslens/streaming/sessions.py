"""Visits: each visitor's events grouped by time, current while events stream in.

The stream only stores events. A visit follows from all events known so far, so a late event corrects
visits that were read before, and may join two of them. Reading first brings a visitor's events of one
half hour to one row, as they belong together whatever lies around them; a very busy visitor
then has at most 48 rows a day and site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslens.session import work_dir
from corpuslens.sources.tables import SKETCH_EVENTS_SCHEMA
from corpuslens.streaming.running import RunningTable
from corpuslens.streaming.sources import table_stream

GAP_SECONDS = 1800


def event_table(spark: SparkSession, path: str) -> RunningTable:
    """The events of known visitors, each once however often it was delivered."""
    return RunningTable(spark, path, "event_id bigint, visitor string, site string, sent_at timestamp",
                        lambda rows: rows.where("visitor IS NOT NULL").dropDuplicates(["event_id"]))


def sessions(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``visitor, started_at, ended_at, events, sites``: runs of events at most ``gap_seconds`` apart.

    ``events`` holds each event once; ``sites`` counts the different sites of a visit, unknown ones apart.
    """
    slot = F.floor(F.unix_micros("sent_at") / F.lit(gap_seconds * 1_000_000)).alias("slot")
    parts = events.groupBy("visitor", "site", slot).agg(
        F.min("sent_at").alias("first"), F.max("sent_at").alias("last"), F.count("*").alias("n"))
    by_time = Window.partitionBy("visitor").orderBy("first", "last", "site")
    before = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    new = before.isNull() | (F.unix_micros("first") - F.unix_micros(before) > gap_seconds * 1_000_000)
    numbered = parts.withColumn("new", new.cast("int")).withColumn(
        "session", F.sum("new").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("visitor", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("events"),
        F.count_distinct("site").alias("sites")).drop("session")


def visitor_sessions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Streams the events to the end and returns the visits."""
    base = path if path is not None else work_dir(spark, "sessions")
    table = event_table(spark, f"{base}/events")
    table.append(table_stream(spark, root, "sketch_events", SKETCH_EVENTS_SCHEMA), f"{base}/checkpoint").awaitTermination()
    return sessions(table.read())
