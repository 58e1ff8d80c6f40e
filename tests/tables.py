"""Writing small hand-built tables in the service's layout for job-level tests."""

from __future__ import annotations

import datetime

from corpuslens.sources.tables import SKETCH_EVENTS_SCHEMA, TOPIC_SCHEMA, UPLOADS_SCHEMA

UTC = datetime.timezone.utc


def ts(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=UTC)


SCHEMAS = {
    "uploads": UPLOADS_SCHEMA,
    "topic_records": TOPIC_SCHEMA,
    "sketch_events": SKETCH_EVENTS_SCHEMA,
    "number_lines": "file_name string, line_no int, line string",
    "pair_samples": "sample_id bigint, series string, x bigint, y bigint",
    "count_lines": "file_name string, line_no int, line string",
    "df_runs": "run_id bigint, started_at timestamp, finished_at timestamp, status string",
    "folder_files": "file_id bigint, file_path string, content binary",
}


def write_tables(spark, folder: str, **tables) -> str:
    """Writes each given table (a list of tuples) as ``folder/<name>.parquet``; others stay empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
