"""The command-line runner runs a job and writes its result to a new folder."""

from __future__ import annotations

import os

from corpuslens import cli


def test_runner_writes_a_new_folder(spark, data_dir, scratch):
    out = f"{scratch}/word-totals"
    cli.main(["word_totals", os.path.join(data_dir, "sf0.001"), "--out", out])
    row = spark.read.parquet(out).first()
    assert row.total_words > 0 and row.unique_words > 0


def test_every_job_is_callable():
    assert all(callable(job) for job in cli.JOBS.values())
    assert len(cli.JOBS) >= 65


def test_every_job_runs_on_empty_tables(spark, tmp_path):
    from tables import write_tables

    folder = write_tables(spark, str(tmp_path))
    for name, job in cli.JOBS.items():
        rows = job(spark, folder).collect()
        if name in ("word_totals", "corpus_size"):
            assert list(rows[0]) == [0, 0] or list(rows[0]) == [0]


def test_runner_shows_rows(spark, data_dir, capsys):
    cli.main(["corpus_size", os.path.join(data_dir, "sf0.001"), "--show", "5"])
    out = capsys.readouterr().out
    assert "n_docs" in out


def test_runner_keeps_the_submitted_settings(data_dir, tmp_path):
    import subprocess
    import sys

    code = ("import sys; from pyspark.sql import SparkSession; from corpuslens import cli; cli.main(sys.argv[1:]);"
            "s = SparkSession.getActiveSession(); print('KEPT', s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))")
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.sql.shuffle.partitions=17 "
                                               "--conf spark.ui.enabled=false pyspark-shell"}
    out = subprocess.run([sys.executable, "-c", code, "corpus_size", os.path.join(data_dir, "sf0.001")], env=env,
                         capture_output=True, text=True, timeout=120, check=True).stdout
    assert "KEPT local[2] 17" in out
