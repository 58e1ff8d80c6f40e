"""Corpus rules, counts and TF-IDF on a small hand-built upload log."""

from __future__ import annotations

import math
import os

import pytest

from corpuslens.plans import corpus
from tables import ts, write_tables

# A small corpus: three documents plus rejected, re-uploaded, late and zero-byte uploads.
UPLOADS = [
    (1, "a", "text/plain", 20, ts("2026-03-02 10:00:00"), "red fish, blue fish"),
    (2, "b", "text/plain", 20, ts("2026-03-02 11:00:00"), "Red fish.\nOne boat!"),
    (3, "c", None, None, ts("2026-03-02 12:00:00"), "ANNA: blue fish, blue-green boat"),
    (4, "a", "text/plain", 5, ts("2026-03-01 09:00:00"), "late old text"),      # logged late, older
    (5, "", "text/plain", 5, ts("2026-03-02 13:00:00"), "no name"),
    (6, None, "text/plain", 5, ts("2026-03-02 13:00:01"), "no name either"),
    (7, "big", "text/plain", 10_485_761, ts("2026-03-02 13:00:02"), None),
    (8, "nobody", "text/plain", 3, ts("2026-03-02 13:00:03"), None),
    (9, "b", "text/plain", 20, ts("2026-03-02 09:00:00"), "older b text"),       # older version of b
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("small")), uploads=UPLOADS)


def test_corpus_takes_latest_accepted_version(spark, folder):
    docs = {r.file_name: (r.upload_id, r.text) for r in corpus.corpus(spark, folder).collect()}
    assert docs == {"a": (1, "red fish, blue fish"), "b": (2, "Red fish.\nOne boat!"),
                    "c": (3, "ANNA: blue fish, blue-green boat")}


def test_quarantine_reasons(spark, folder, scratch):
    rows = {r.upload_id: r.reason for r in corpus.quarantine_uploads(spark, folder, scratch).collect()}
    assert rows == {5: "no_name", 6: "no_name", 7: "too_large", 8: "no_body"}


def test_word_counts_in_rank_order(spark, folder, scratch):
    ranked = [(r.term, r.n) for r in corpus.frequent_words(spark, folder, scratch).orderBy("rank").collect()]
    assert ranked == [("fish", 4), ("blue", 3), ("boat", 2), ("ANNA", 1), ("One", 1), ("Red", 1),
                      ("green", 1), ("red", 1)]


def test_folded_counts_and_totals(spark, folder, scratch):
    folded = {r.term: r.n for r in corpus.word_count_folded(spark, folder, scratch).collect()}
    assert folded == {"fish": 4, "blue": 3, "boat": 2, "red": 2, "anna": 1, "green": 1, "one": 1}
    totals = corpus.word_totals(spark, folder).first()
    assert (totals.total_words, totals.unique_words) == (14, 7)
    assert corpus.corpus_size(spark, folder).first().n_docs == 3


def test_document_frequency(spark, folder):
    df = {r.term: r.df for r in corpus.document_frequency(spark, folder).collect()}
    assert df["fish"] == 3 and df["blue"] == 2 and df["boat"] == 2
    assert all(v == 1 for k, v in df.items() if k not in ("fish", "blue", "boat"))


def test_keywords_of_one_document(spark, folder):
    rows = [(r.term, round(r.tfidf, 6)) for r in
            corpus.corpus_document_keywords(spark, folder, "c").orderBy("rank").collect()]
    assert rows == [("ANNA", 1.098612), ("green", 1.098612), ("blue", 0.81093), ("boat", 0.405465), ("fish", 0.0)]
    rows = [(r.term, round(r.tfidf, 6)) for r in
            corpus.corpus_document_keywords(spark, folder, "a").orderBy("rank").collect()]
    assert rows == [("red", 1.098612), ("blue", 0.405465), ("fish", 0.0)]
    assert corpus.corpus_document_keywords(spark, folder, "A").count() == 0


def test_speakers(spark, folder):
    assert [(r.term, r.n, r.rank) for r in corpus.frequent_speakers(spark, folder).collect()] == [("ANNA", 1, 1)]


def test_as_of_and_reupload_inflation(spark, folder):
    early = {r.file_name: r.upload_id for r in corpus.corpus_as_of(spark, folder, "2026-03-02T10:30:00Z").collect()}
    assert early == {"a": 1, "b": 9}
    inflated = {r.file_name: (r.accepted_uploads, r.stream_tokens, r.corpus_tokens)
                for r in corpus.reupload_tf_inflation(spark, folder).collect()}
    assert inflated == {"a": (2, 7, 4), "b": (2, 7, 4)}


def test_tfidf_laws(spark, folder):
    scores = corpus.corpus_tfidf(spark, folder).collect()
    tf = corpus.term_frequency(spark, folder).collect()
    assert len(scores) == len(tf)
    assert all(s.tfidf >= 0 for s in scores)
    n = 3
    assert all(math.isclose(s.tfidf, s.tf * math.log(n / s.df)) for s in scores)
    assert sum(r.tf for r in tf) == corpus.word_totals(spark, folder).first().total_words


def test_empty_corpus(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path))
    assert corpus.word_totals(spark, folder).first().asDict() == {"total_words": 0, "unique_words": 0}
    assert corpus.corpus_size(spark, folder).first().n_docs == 0
    assert corpus.approx_distinct_terms(spark, folder).first().estimate == 0.0
    assert corpus.distinct_terms_estimate_standard(spark, folder).first().estimate == 0.0
    assert corpus.keywords_per_document(spark, folder).count() == 0


def test_frequent_words_files_follow_rank_in_file_name_order(spark, data_dir, scratch):
    import glob

    root = os.path.join(data_dir, "sf0.01")
    # Keep the sort's partitions apart so the output spans several files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = corpus.frequent_words(spark, root, scratch)
        expected = [(r.n, r.term) for r in ranked.orderBy("rank").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    local = scratch.replace("file:", "")
    parts = sorted(glob.glob(os.path.join(local, "part-*")))
    assert len(parts) > 1
    text = spark.read.options(sep="\t", quote='"', escape='"', ignoreLeadingWhiteSpace=False,
                              ignoreTrailingWhiteSpace=False)
    lines = []
    for part in parts:
        lines += [(r.n, r.term) for r in text.schema("n bigint, term string").csv(part).collect()]
    assert lines == expected


def test_refreshes_publish_increasing_snapshots(spark, folder, scratch):
    first = {r.term: r.df for r in corpus.refresh_document_frequency(spark, folder, scratch).collect()}
    assert first["fish"] == 3
    # A later run into the same store is served from then on; the earlier snapshot stays on disk.
    again = corpus.refresh_document_frequency(spark, folder, scratch)
    assert {r.term: r.df for r in again.collect()} == first
    versions = [r.version for r in spark.read.parquet(f"{scratch}/published").collect()]
    assert len(set(versions)) == 2


def test_top_k_forms_agree_with_full_rankings(spark, folder):
    from corpuslens.operators import frequency as fq
    from corpuslens.operators import relevance as rv

    counts = fq.word_count(corpus.corpus(spark, folder))
    full = [tuple(r) for r in fq.frequent_words(counts).orderBy("rank").collect()]
    assert [tuple(r) for r in fq.frequent_words(counts, 3).orderBy("rank").collect()] == full[:3]
    scores = corpus.corpus_tfidf(spark, folder)
    all_c = [tuple(r) for r in rv.document_keywords(scores, "c").orderBy("rank").collect()]
    assert [tuple(r) for r in rv.document_keywords(scores, "c", k=2).orderBy("rank").collect()] == all_c[:2]


def test_corpus_size_by_day_ends_at_corpus_size(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    days = corpus.corpus_size_by_day(spark, root).orderBy("day").collect()
    assert days[-1].n_docs == corpus.corpus_size(spark, root).first().n_docs
    assert sum(r.new_documents for r in days) == days[-1].n_docs
    assert all(a.n_docs <= b.n_docs for a, b in zip(days, days[1:]))


def test_df_history_adds_up_to_the_last_snapshot(spark, data_dir):
    from pyspark.sql import functions as F

    from corpuslens.operators import corpus as cp
    from corpuslens.operators import relevance as rv
    from corpuslens.plans import serving

    root = os.path.join(data_dir, "sf0.01")
    history = serving.df_history(spark, root)
    totals = {r.term: r.total for r in history.groupBy("term").agg(F.sum("df_change").alias("total")).collect()}
    runs = spark.read.parquet(os.path.join(root, "df_runs.parquet")).where(
        "status = 'succeeded' and finished_at is not null")
    last = runs.agg(F.max("started_at")).first()[0]
    uploads = spark.read.parquet(os.path.join(root, "uploads.parquet"))
    docs = cp.current_corpus(uploads, as_of=F.lit(last))
    expected = {r.term: r.df for r in rv.document_frequency(rv.term_frequency(docs)).collect()}
    assert {t: n for t, n in totals.items() if n != 0} == expected


def test_lookups_and_report_lines(spark, folder):
    from pyspark.sql import functions as F

    from corpuslens.sources import files

    df = corpus.document_frequency(spark, folder)
    found = [tuple(r) for r in df.where(F.col("term").isin(["fish", "Fish", "x'y"])).collect()]
    assert found == [("fish", 3)]
    tf = corpus.term_frequency(spark, folder)
    assert sorted((r.term, r.tf) for r in tf.where(F.col("file_name") == "a").collect()) == \
        [("blue", 1), ("fish", 2), ("red", 1)]
    df_lines = {r.line for r in files.report_lines(df, ["term", "df"]).collect()}
    tf_lines = {r.line for r in files.report_lines(tf, ["file_name", "term", "tf"]).collect()}
    assert "fish,3" in df_lines and "a,fish,2" in tf_lines


def test_drift_and_staleness_follow_succeeded_runs(spark, tmp_path):
    from corpuslens.plans import serving

    uploads = [(1, "a", None, None, ts("2026-03-02 10:00:00"), "red fish"),
               (2, "b", None, None, ts("2026-03-03 10:00:00"), "blue fish"),
               (3, "a", None, None, ts("2026-03-04 10:00:00"), "red whale")]
    one_run = [(10, ts("2026-03-02 12:00:00"), ts("2026-03-02 13:00:00"), "succeeded"),
               (11, ts("2026-03-03 12:00:00"), ts("2026-03-03 13:00:00"), "failed"),
               (12, ts("2026-03-05 12:00:00"), None, "running")]
    folder = write_tables(spark, str(tmp_path / "one"), uploads=uploads, df_runs=one_run)
    assert serving.df_drift(spark, folder).count() == 0
    stale = sorted((r.file_name, r.upload_id, r.snapshot_run) for r in serving.stale_documents(spark, folder).collect())
    assert stale == [("a", 3, 10), ("b", 2, 10)]

    two_runs = one_run + [(13, ts("2026-03-04 12:00:00"), ts("2026-03-04 13:00:00"), "succeeded")]
    folder = write_tables(spark, str(tmp_path / "two"), uploads=uploads, df_runs=two_runs)
    drift = sorted(tuple(r) for r in serving.df_drift(spark, folder).collect())
    # Run 10 saw a = "red fish"; run 13 sees a = "red whale" and b = "blue fish": fish stays at 1.
    assert drift == [("blue", 0, 1), ("whale", 0, 1)]
    assert serving.stale_documents(spark, folder).count() == 0


def test_served_scores_at_an_instant(spark, tmp_path):
    from corpuslens.plans import serving

    uploads = [(1, "a.txt", None, None, ts("2026-03-02 10:00:00"), "red fish"),
               (2, "b.txt", None, None, ts("2026-03-02 11:00:00"), "blue fish")]
    topic = [(0, 0, ts("2026-03-02 10:00:01"), "BEGINa.txt red fish"),
             (0, 1, ts("2026-03-03 09:00:00"), "BEGINb.txt blue fish")]
    runs = [(10, ts("2026-03-02 10:30:00"), ts("2026-03-02 10:45:00"), "succeeded")]
    folder = write_tables(spark, str(tmp_path), uploads=uploads, topic_records=topic, df_runs=runs)
    assert serving.tfidf_as_served_at(spark, folder, "2026-03-02T10:40:00Z").count() == 0  # no run finished yet
    rows = {(r.doc_id, r.term): (r.tf, r.df, round(r.tfidf, 6))
            for r in serving.tfidf_as_served_at(spark, folder, "2026-03-02T12:00:00Z").collect()}
    # Snapshot of run 10 covers only a.txt; N counts both documents uploaded by noon; b's record is
    # later. "txt" comes from the frame's file name and has no DF, so it stays unscored.
    assert rows == {("a", "red"): (1, 1, 0.693147), ("a", "fish"): (1, 1, 0.693147)}


def test_of_two_runs_with_one_start_only_the_first_reports_a_change(spark, tmp_path):
    from corpuslens.plans import serving
    from tables import ts, write_tables

    at = ts("2026-03-02T10:00:00")
    folder = write_tables(spark, str(tmp_path), uploads=[(1, "a.txt", "text/plain", 3, ts("2026-03-02T09:00:00"), "one")],
                          df_runs=[(7, at, at, "succeeded"), (5, at, at, "succeeded")])
    assert [(r.run_id, r.term, r.df, r.df_change) for r in serving.df_history(spark, folder).collect()] == [(5, "one", 1, 1)]
