"""Running distinct counts: per-site legacy sketches kept current as events stream in.

Registers merge by maximum, so every event adds its bucket and rank to a log, and the registers are the
maxima over it. Repeats and arrival order never change the result. Events whose bit string is
unusable only mark their site as seen; they are set aside and the stream goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpuslens.functions import sketch as sk
from corpuslens.operators import sketch as ops
from corpuslens.session import work_dir
from corpuslens.sources.tables import SKETCH_EVENTS_SCHEMA
from corpuslens.streaming.running import RunningTable
from corpuslens.streaming.sources import DEFAULT_INTERVAL, table_stream


class SketchStore:
    """Registers and unusable events of the running-distinct stream under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.registers = RunningTable(spark, f"{path}/registers", "site string, bucket int, rank int",
                                      lambda rows: ops.merge_registers(rows, ["site"]))
        self.quarantine = RunningTable(spark, f"{path}/quarantine",
                                       "event_id bigint, site string, bits string, sent_at timestamp")

    def read_estimates(self) -> DataFrame:
        """``site, estimate`` for every site seen so far."""
        return ops.legacy_estimates(self.registers.read(), by=["site"])


def start_running_distinct(events: DataFrame, store: SketchStore, checkpoint: str,
                           available_now: bool = True, interval: str = DEFAULT_INTERVAL) -> list[StreamingQuery]:
    """Starts the sketch stream, and the setting aside of unusable events."""
    bits = F.col("bits")
    usable = sk.legacy_usable(bits)
    ranks = events.select("site", F.when(usable, sk.legacy_bucket(bits)).alias("bucket"),
                          F.when(usable, sk.legacy_rank(bits)).alias("rank"))
    return [store.registers.append(ranks, f"{checkpoint}/registers", available_now, interval),
            store.quarantine.append(events.where(~usable), f"{checkpoint}/quarantine", available_now, interval)]


def running_distinct(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Streams the sketch events to the end and returns the per-site estimates."""
    base = path if path is not None else work_dir(spark, "running-distinct")
    store = SketchStore(spark, f"{base}/store")
    events = table_stream(spark, root, "sketch_events", SKETCH_EVENTS_SCHEMA)
    for query in start_running_distinct(events, store, f"{base}/checkpoint"):
        query.awaitTermination()
    return store.read_estimates()
