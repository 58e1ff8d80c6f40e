"""Streams equal their batch counterparts, across restarts and replays."""

from __future__ import annotations

import datetime
import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from corpuslens.functions import sketch as sk
from corpuslens.operators import corpus as cp
from corpuslens.operators import messages as msg
from corpuslens.operators import sketch as ops
from corpuslens.operators import tokens as tk
from corpuslens.session import work_dir
from corpuslens.sources.tables import SKETCH_EVENTS_SCHEMA, TOPIC_SCHEMA, UPLOADS_SCHEMA
from corpuslens.streaming import distinct, ingest, term_frequency
from corpuslens.streaming.service import Service
from corpuslens.streaming.sources import folder_stream
from tables import ts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _drain(queries):
    for query in queries:
        query.awaitTermination()


def _forget_last_commit(checkpoint):
    """Leaves a checkpoint as a crash does after the sink has written a batch but before the stream noted it."""
    commits = os.path.join(checkpoint.removeprefix("file:"), "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_running_tf_survives_restart_and_replay(spark, data_dir, scratch):
    topic = spark.read.parquet(os.path.join(data_dir, "sf0.01", "topic_records.parquet"))
    landing = f"{scratch}/landing"
    table = term_frequency.tf_table(spark, f"{scratch}/tf")
    malformed = term_frequency.malformed_table(spark, f"{scratch}/malformed")

    def run():
        _drain(term_frequency.start_topic_tf(folder_stream(spark, landing, TOPIC_SCHEMA, max_files=1),
                                             table, malformed, f"{scratch}/cp"))
    # First run sees two of four files, one per micro-batch; the restart sees the rest.
    ranked = topic.withColumn("_part", F.ntile(4).over(Window.orderBy("msg_offset", "topic_partition")))
    for i in (1, 2):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(landing)
    run()
    partial = _rows(table.read())
    _forget_last_commit(f"{scratch}/cp/counts")
    for i in (3, 4):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(landing)
    run()
    assert _rows(table.read()) == _rows(msg.running_term_frequency(topic))
    assert len(partial) < len(_rows(table.read()))
    assert _rows(malformed.read()) == _rows(msg.malformed(topic).select("topic_partition", "msg_offset", "value"))


def test_running_distinct_survives_restart_and_replay(spark, data_dir, scratch):
    events = spark.read.parquet(os.path.join(data_dir, "sf0.01", "sketch_events.parquet"))
    landing = f"{scratch}/landing"
    store = distinct.SketchStore(spark, f"{scratch}/store")
    window = Window.orderBy("event_id", "sent_at")
    ranked = events.withColumn("_part", F.ntile(3).over(window))

    def run():
        _drain(distinct.start_running_distinct(folder_stream(spark, landing, SKETCH_EVENTS_SCHEMA, 1), store,
                                               f"{scratch}/cp"))
    ranked.where("_part = 1").drop("_part").coalesce(1).write.mode("append").parquet(landing)
    run()
    assert store.read_estimates().count() > 0
    _forget_last_commit(f"{scratch}/cp/registers")
    for part in (2, 3):
        ranked.where(f"_part = {part}").drop("_part").coalesce(1).write.mode("append").parquet(landing)
    run()
    expected = ops.legacy_estimates(ops.legacy_registers(events, by=["site"], keep_empty_groups=True), by=["site"])
    got = {r.site: round(r.estimate, 9) for r in store.read_estimates().collect()}
    assert got == {r.site: round(r.estimate, 9) for r in expected.collect()}
    assert store.quarantine.read().count() == events.where(~sk.legacy_usable(F.col("bits"))).count()


def test_snapshots_take_over_the_days_that_are_over(spark, scratch):
    table = term_frequency.tf_table(spark, scratch)
    days = [datetime.date(2026, 3, d) for d in (1, 2, 3)]
    rows = [("a", "x", 1, days[0]), ("a", "x", 2, days[1]), ("b", "y", 4, days[1]), ("a", "x", 8, days[2])]
    (spark.createDataFrame(rows, "doc_id string, term string, tf bigint, arrived date")
     .write.partitionBy("arrived").parquet(f"{scratch}/log"))
    expected = [("a", "x", 11), ("b", "y", 4)]
    assert _rows(table.read()) == expected
    for before in (days[1], days[0], days[2]):  # one that is no news changes nothing
        table.write_snapshot(before)
        assert _rows(table.read()) == expected
    assert [r.version for r in spark.read.parquet(f"{scratch}/snapshots/published").orderBy("version").collect()] == \
        [(d - datetime.date(1970, 1, 1)).days for d in days[1:]]
    table.write_snapshot()
    assert _rows(table.read()) == expected


def _uploads(spark, rows):
    return spark.createDataFrame(rows, UPLOADS_SCHEMA)


def test_ingest_keeps_newest_version_and_messages(spark, scratch):
    landing = f"{scratch}/landing"
    store = ingest.IngestStore(spark, f"{scratch}/store")
    first = [(1, "a", "text/plain", 3, ts("2026-03-02 10:00:00"), "new a"),
             (2, "", "text/plain", 3, ts("2026-03-02 10:00:01"), "x")]
    late = [(3, "a", "text/plain", 3, ts("2026-03-01 10:00:00"), "old a"),
            (4, "b", "text/plain", 0, ts("2026-03-02 10:00:02"), "")]
    _uploads(spark, first).coalesce(1).write.mode("append").parquet(landing)
    for q in ingest.start_ingest(folder_stream(spark, landing, UPLOADS_SCHEMA, 1), store, f"{scratch}/cp"):
        q.awaitTermination()
    _uploads(spark, late).coalesce(1).write.mode("append").parquet(landing)
    for q in ingest.start_ingest(folder_stream(spark, landing, UPLOADS_SCHEMA, 1), store, f"{scratch}/cp"):
        q.awaitTermination()
    assert _rows(store.corpus.read().select("file_name", "upload_id", "text")) == [("a", 1, "new a"), ("b", 4, "")]
    assert sorted(r.value for r in store.read_messages().collect()) == ["BEGINa new a", "BEGINa old a", "BEGINb "]
    assert [(r.upload_id, r.reason) for r in store.quarantine.read().collect()] == [(2, "no_name")]


def test_live_scores_with_a_stale_snapshot(spark, scratch):
    """Ingest, refresh DF, ingest more: new terms stay unscored until the next refresh."""
    landing = f"{scratch}/landing"
    service = Service(spark, f"{scratch}/service")

    def run(rows):
        _uploads(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        service.start(folder_stream(spark, landing, UPLOADS_SCHEMA), available_now=True)

    def scores():
        return {(r.doc_id, r.term): round(r.tfidf, 6) for r in service.scores().collect()}

    run([(1, "a", None, None, ts("2026-03-02 10:00:00"), "red fish, blue fish"),
         (2, "b", None, None, ts("2026-03-02 10:00:01"), "Red fish.\nOne boat!"),
         (3, "c", None, None, ts("2026-03-02 10:00:02"), "ANNA: blue fish, blue-green boat")])
    service.refresh_df(1)
    s = scores()
    assert s[("a", "red")] == 1.098612 and s[("a", "blue")] == 0.405465 and s[("a", "fish")] == 0.0
    run([(4, "d", None, None, ts("2026-03-03 10:00:00"), "blue whale")])
    s = scores()
    assert s[("d", "blue")] == round(math.log(2), 6) and ("d", "whale") not in s
    service.refresh_df(2)
    s = scores()
    assert s[("d", "whale")] == 1.386294 and s[("d", "blue")] == 0.287682
    service.write_snapshots()
    run([(5, "d", None, None, ts("2026-03-04 10:00:00"), "blue whale")])
    s = scores()
    assert s[("d", "whale")] == 2.772589 and s[("d", "blue")] == 0.575364
    assert [(r.rank, r.term) for r in service.keywords("d").collect()] == [(1, "whale"), (2, "blue")]


def test_native_running_tf_equals_batch(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    got = term_frequency.running_term_frequency_native(spark, root, scratch)
    uploads = spark.read.parquet(os.path.join(root, "uploads.parquet"))
    accepted = cp.accepted_uploads(uploads).select("file_name", F.col("body").alias("text"))
    expected = tk.terms(accepted).groupBy("file_name", "term").agg(F.count(F.lit(1)).alias("tf"))
    assert _rows(got) == _rows(expected)


def test_streams_read_tables_stored_as_folders(spark, data_dir, scratch):
    # The same topic written as a folder of several Parquet files, as Spark writes tables.
    root = os.path.join(data_dir, "sf0.01")
    topic = spark.read.parquet(os.path.join(root, "topic_records.parquet"))
    folder = f"{scratch}/tables"
    topic.repartition(3).write.parquet(f"{folder}/topic_records.parquet")
    got = term_frequency.running_term_frequency(spark, folder, f"{scratch}/run")
    assert _rows(got) == _rows(msg.running_term_frequency(topic))
    assert len(_rows(got)) > 0


def test_service_keeps_running_and_serves_while_streaming(spark, scratch):
    landing = f"{scratch}/landing"
    service = Service(spark, f"{scratch}/service")
    _uploads(spark, [(1, "a", None, None, ts("2026-03-02 10:00:00"), "red fish")]).coalesce(1) \
        .write.mode("append").parquet(landing)
    queries = service.start(folder_stream(spark, landing, UPLOADS_SCHEMA), available_now=False, interval="1 second")
    try:
        service.refresh_df(1)
        _uploads(spark, [(2, "b", None, None, ts("2026-03-02 11:00:00"), "blue fish")]).coalesce(1) \
            .write.mode("append").parquet(landing)
        for query in queries:
            query.processAllAvailable()
        tf = {(r.doc_id, r.term): r.tf for r in service.tf.read().collect()}
        assert tf == {("a", "red"): 1, ("a", "fish"): 1, ("b", "blue"): 1, ("b", "fish"): 1}
        scored = {(r.doc_id, r.term) for r in service.scores().collect()}
        assert ("b", "blue") not in scored and ("b", "fish") in scored
    finally:
        for query in queries:
            query.stop()


def test_ingest_over_odd_uploads_in_several_batches(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables in the test data folder")
    uploads = spark.read.parquet(os.path.join(root, "uploads.parquet"))
    landing = f"{scratch}/landing"
    ranked = uploads.withColumn("_part", F.ntile(3).over(Window.orderBy("upload_id")))
    for part in (1, 2, 3):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(landing)
    store = ingest.IngestStore(spark, f"{scratch}/store")
    for query in ingest.start_ingest(folder_stream(spark, landing, UPLOADS_SCHEMA, max_files=1), store,
                                     f"{scratch}/cp"):
        query.awaitTermination()
    expected = cp.current_corpus(uploads).select("file_name", "upload_id", "text")
    assert _rows(store.corpus.read().select("file_name", "upload_id", "text")) == _rows(expected)
    assert store.read_messages().count() == cp.accepted_uploads(uploads).count()
    assert store.quarantine.read().count() == cp.quarantined_uploads(uploads).count()


@settings(max_examples=3, deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 3), min_size=120, max_size=120))
def test_running_tf_equals_batch_for_any_split(spark, data_dir, assignment):
    root = os.path.join(data_dir, "sf0.01")
    topic = spark.read.parquet(os.path.join(root, "topic_records.parquet"))
    numbered = topic.withColumn("_i", F.row_number().over(Window.orderBy("topic_partition", "msg_offset")) - 1)
    parts = spark.createDataFrame(list(enumerate(assignment)), "_i int, _part int")
    split = numbered.join(F.broadcast(parts), "_i", "left").fillna({"_part": 0})
    run = work_dir(spark, "split")
    for part in sorted(set(assignment)):
        split.where(F.col("_part") == part).drop("_i", "_part").coalesce(1).write.mode("append").parquet(f"{run}/in")
    table = term_frequency.tf_table(spark, f"{run}/tf")
    _drain(term_frequency.start_topic_tf(folder_stream(spark, f"{run}/in", TOPIC_SCHEMA, max_files=1), table,
                                         term_frequency.malformed_table(spark, f"{run}/bad"), f"{run}/cp"))
    assert _rows(table.read()) == _rows(msg.running_term_frequency(topic))
