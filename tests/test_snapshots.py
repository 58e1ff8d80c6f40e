"""Snapshots: readers follow the newest complete one."""

from __future__ import annotations

import pytest

from corpuslens.sources.snapshots import existing, publish_snapshot, read_snapshot

SCHEMA = "k string, v bigint"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_the_newest_complete_snapshot_is_read(spark, scratch):
    assert _rows(read_snapshot(spark, scratch, SCHEMA)) == []
    publish_snapshot(spark.createDataFrame([("a", 1)], SCHEMA), scratch, 3)
    publish_snapshot(spark.createDataFrame([("b", 2)], SCHEMA), scratch, 2)
    assert _rows(read_snapshot(spark, scratch, SCHEMA)) == [("a", 1)]
    # A run that fails on its way leaves files but publishes nothing.
    failing = spark.createDataFrame([("c", 3)], SCHEMA).selectExpr("k", "if(v = 3, raise_error('lost'), v) AS v")
    with pytest.raises(Exception, match="lost"):
        publish_snapshot(failing, scratch, 9)
    assert _rows(read_snapshot(spark, scratch, SCHEMA)) == [("a", 1)]
    publish_snapshot(spark.createDataFrame([], SCHEMA), scratch, 3)  # of equal versions the later one
    assert _rows(read_snapshot(spark, scratch, SCHEMA)) == []
    assert publish_snapshot(spark.createDataFrame([("d", 4)], SCHEMA), scratch, sort_by=["k"]) > 9
    assert _rows(read_snapshot(spark, scratch, SCHEMA)) == [("d", 4)]


def test_only_a_missing_path_reads_as_empty(spark, scratch):
    assert existing(spark, scratch, SCHEMA).count() == 0
    with pytest.raises(Exception, match="nosuchstore"):
        existing(spark, "nosuchstore:/x", SCHEMA).count()
