"""Visits and shared visitors; the events are made up for the tests."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest

from compare import duckdb_rows
from corpuslens.plans import sketches, sketches_sql
from corpuslens.sources.tables import SKETCH_EVENTS_SCHEMA
from corpuslens.streaming import sessions
from corpuslens.streaming.sources import folder_stream
from tables import ts, write_tables

START = ts("2026-03-02 10:20:00")


def event(event_id: int, visitor: str | None, minutes: float, site: str | None = "x") -> tuple:
    return event_id, site, visitor, "0" * 16, START + timedelta(minutes=minutes)


def test_late_events_correct_visits(spark, scratch):
    table = sessions.event_table(spark, f"{scratch}/events")

    def arrive(*events) -> list[tuple]:
        spark.createDataFrame(events, SKETCH_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = folder_stream(spark, f"{scratch}/in", SKETCH_EVENTS_SCHEMA, max_files=1)
        table.append(stream, f"{scratch}/checkpoint").awaitTermination()
        return sorted((r.visitor, (r.started_at.minute - 20) % 60, r.events, r.sites) for r in sessions.sessions(table.read()).collect())

    exactly, more = 30, 30 + 1 / 60_000_000
    assert arrive(event(1, "a", 0), event(1, "a", 0), event(2, "a", exactly, None), event(3, "b", 0), event(4, "b", more),
                  event(5, None, 1), event(6, "", 2)) == [("", 2, 1, 1), ("a", 0, 2, 1), ("b", 0, 1, 1), ("b", 30, 1, 1)]
    # Two visits become one; a repeated delivery in a later file changes nothing.
    assert arrive(event(7, "b", 15, "y"), event(2, "a", exactly, None)) == [("", 2, 1, 1), ("a", 0, 2, 1), ("b", 0, 3, 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shared_visitors_are_close_to_exact(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables in the test data folder")
    _, expected = duckdb_rows(root, sketches_sql.SHARED_VISITORS_EXACT_SQL)
    found = {(r.site_a, r.site_b): (r.shared, r.combined) for r in sketches.shared_visitors(spark, root).collect()}
    assert found.keys() == {r[:2] for r in expected} and found
    for a, b, shared, combined in expected:
        assert abs(found[a, b][0] - shared) <= 0.05 * combined and abs(found[a, b][1] - combined) <= 0.05 * combined


def test_sites_without_known_visitors(spark, scratch):
    events = [event(1, None, 0, "a"), event(2, None, 0, "b"), event(3, "", 0, "c"), event(4, "v", 0, "c"), event(5, "", 0, "d"),
              event(6, "v", 0, None)]
    root = write_tables(spark, scratch, sketch_events=events)
    assert sorted(tuple(r) for r in sketches.shared_visitors(spark, root).collect()) == [
        ("a", "b", 0, 0), ("a", "c", 0, 2), ("a", "d", 0, 1), ("b", "c", 0, 2), ("b", "d", 0, 1), ("c", "d", 1, 2)]
