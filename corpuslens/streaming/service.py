"""The whole service: uploads in, live TF-IDF keywords out.

Wires the jobs the way the service runs them:

1. the ingest stream validates uploads, keeps the corpus (newest upload per
   name) and publishes every accepted upload to the message log;
2. the running term-frequency stream reads the message log from its start
   and appends per-batch term counts per stream document id;
3. a DF refresh, run whenever wanted (daily, say), computes document
   frequency over the corpus as it stands and publishes it as a new snapshot;
4. readers score the running counts against the newest snapshot and the
   current number of documents. Terms that arrived after the last refresh
   have no DF yet and stay unscored until the next one.

Everything lives under one store folder, which must be shared by all
executors; each stream has its own checkpoint there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from corpuslens.operators import relevance as rv
from corpuslens.plans.serving import live_scores
from corpuslens.sources.snapshots import publish_snapshot, read_snapshot
from corpuslens.sources.tables import TOPIC_SCHEMA
from corpuslens.streaming.ingest import IngestStore, start_ingest
from corpuslens.streaming.sources import DEFAULT_INTERVAL, folder_stream
from corpuslens.streaming.term_frequency import malformed_table, start_topic_tf, tf_table

DF_SCHEMA = "term string, df bigint"


class Service:
    """Stores, streams and readers of the document service under ``store``."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store.rstrip("/")
        self.ingest = IngestStore(spark, f"{self.store}/ingest")
        self.tf = tf_table(spark, f"{self.store}/tf")
        self.malformed = malformed_table(spark, f"{self.store}/malformed")

    def start(self, uploads: DataFrame, available_now: bool = False,
              interval: str = DEFAULT_INTERVAL) -> list[StreamingQuery]:
        """Starts ingest over a stream of uploads, then the running TF stream over its message log.

        The TF stream starts once the ingest stream has published what is
        available now, so the message log exists. With ``available_now`` both
        streams stop when their input is drained.
        """
        queries = start_ingest(uploads, self.ingest, f"{self.store}/checkpoints/ingest", available_now,
                               interval=interval)
        for query in queries:
            if available_now:
                query.awaitTermination()
            else:
                query.processAllAvailable()
        records = folder_stream(self.spark, self.ingest.messages_path, TOPIC_SCHEMA)
        counting = start_topic_tf(records, self.tf, self.malformed, f"{self.store}/checkpoints/tf", available_now,
                                  interval)
        for query in counting if available_now else []:
            query.awaitTermination()
        return [*queries, *counting]

    def refresh_df(self, version: int | None = None) -> int:
        """Publishes DF over the corpus as it stands now as a new snapshot; returns its version."""
        tf = rv.term_frequency(self.ingest.corpus.read())
        return publish_snapshot(rv.document_frequency(tf), f"{self.store}/df", version, sort_by=["term"])

    def served_df(self) -> DataFrame:
        """The newest DF snapshot: ``term, df``."""
        return read_snapshot(self.spark, f"{self.store}/df", DF_SCHEMA)

    def scores(self) -> DataFrame:
        """Live TF-IDF: ``doc_id, term, tf, df, tfidf`` for running counts whose term has DF."""
        return live_scores(self.tf.read(), self.served_df(), self.ingest.corpus.read())

    def keywords(self, doc_id: str) -> DataFrame:
        """All scored terms of one stream document, best first: ``rank, term, tfidf``."""
        return rv.document_keywords(self.scores(), doc_id, key="doc_id")

    def write_snapshots(self) -> None:
        """Folds the days that are over, so that readers needn't (to be run daily)."""
        for table in (self.ingest.corpus, self.tf):
            table.write_snapshot()
