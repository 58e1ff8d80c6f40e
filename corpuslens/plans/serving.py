"""The serving layer: DF snapshots as served, live TF-IDF, lookups and reports.

The service scores the running term counts of the speed layer against the
document-frequency snapshot of the last refresh run that succeeded, and the
current number of documents. The refresh-run log says which snapshot a
reader was served at any instant: the succeeded run with the greatest finish
time, whose DF covers the corpus as it stood when that run started. Runs that
failed or still run never count.

Here the snapshot is rebuilt from the upload log and the run log, so the
served tables can be reproduced for any instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslens.functions import text as tx
from corpuslens.operators import corpus as cp
from corpuslens.operators import messages as msg
from corpuslens.operators import ranking
from corpuslens.operators import relevance as rv
from corpuslens.session import work_dir
from corpuslens.sources import files
from corpuslens.sources.tables import read_table

# Terms looked up by ``lookup_term``; quotes, case and accents matter.
DEFAULT_TERMS = ["ta", "Ta", "TA", "notes", "BEGINNER", "Straße", "it's", "zzz-none"]
# Stream document ids looked up by ``lookup_document``.
DEFAULT_DOC_IDS = ["notes", "a", "", "notes.txt", "NER"]
# Stream document id ranked by ``document_keywords`` (the stream id of notes.txt).
DEFAULT_DOC_ID = "notes"
# Instant reproduced by ``tfidf_as_served_at``.
DEFAULT_AT = "2026-04-15T12:00:00Z"


def _ts(value: str):
    return F.lit(value).cast("timestamp")


def served_runs(runs: DataFrame, at: str | None = None, how_many: int = 1) -> DataFrame:
    """The newest ``how_many`` succeeded runs by finish time (ties: greater run id).

    Returns ``version, as_of, recency`` where ``version`` is the run id,
    ``as_of`` its start (the corpus instant it read) and ``recency`` 1 for the
    newest. Only runs finished at or before ``at`` count when it is given.
    """
    done = runs.where(F.col("status") == F.lit("succeeded")).where(F.col("finished_at").isNotNull())
    if at is not None:
        done = done.where(F.col("finished_at") <= _ts(at))
    newest = ranking.top_k(done, [F.col("finished_at").desc(), F.col("run_id").desc()], how_many, "recency")
    return newest.select(F.col("run_id").alias("version"), F.col("started_at").alias("as_of"), "recency")


def run_cutoffs(runs: DataFrame, how_many: int) -> list[tuple[Column, Column]]:
    """``(run id, start)`` of the newest ``how_many`` runs as scalar subqueries, newest first."""
    def scalar(recency: int, column: str) -> Column:
        return runs.where(F.col("recency") == recency).select(column).scalar()

    return [(scalar(i, "version"), scalar(i, "as_of")) for i in range(1, how_many + 1)]


def snapshot_document_frequency(uploads: DataFrame, cutoffs: list[tuple[Column, Column]]) -> DataFrame:
    """``version, term, df`` for every snapshot in ``cutoffs`` (``version, as_of`` scalars), in one pass."""
    docs = cp.corpus_versions(uploads, cutoffs)
    # A row is a document, so its distinct tokens count once each without a shuffle by document.
    terms = docs.select("version", F.explode(F.array_distinct(tx.tokens("text"))).alias("term"))
    return terms.groupBy("version", "term").agg(F.count(F.lit(1)).alias("df"))


def _uploads(spark: SparkSession, root: str) -> DataFrame:
    # Snapshots tokenize after the latest-version shuffle, which spreads the work.
    return read_table(spark, root, "uploads")


def _topic(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def served_df(spark: SparkSession, root: str, at: str | None = None) -> DataFrame:
    """The DF table a reader was served (now, or at ``at``): ``term, df``."""
    runs = served_runs(read_table(spark, root, "df_runs"), at)
    return snapshot_document_frequency(_uploads(spark, root), run_cutoffs(runs, 1)).select("term", "df")


def df_snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """The DF table as served now: the snapshot of the last succeeded refresh run."""
    return served_df(spark, root)


def df_drift(spark: SparkSession, root: str) -> DataFrame:
    """Terms whose DF changed between the two newest succeeded refreshes (missing counts as 0)."""
    runs = served_runs(read_table(spark, root, "df_runs"), how_many=2)
    (after, after_at), (before, before_at) = run_cutoffs(runs, 2)
    per_run = snapshot_document_frequency(_uploads(spark, root), [(after, after_at), (before, before_at)])
    wide = per_run.groupBy("term").agg(
        F.coalesce(F.sum(F.when(F.col("version") == before, F.col("df"))), F.lit(0)).cast("bigint").alias("df_before"),
        F.coalesce(F.sum(F.when(F.col("version") == after, F.col("df"))), F.lit(0)).cast("bigint").alias("df_after"))
    # With fewer than two succeeded runs there is nothing to compare.
    two_runs = runs.agg(F.count(F.lit(1))).scalar() == 2
    return wide.where((F.col("df_before") != F.col("df_after")) & two_runs)


def lookup_term(spark: SparkSession, root: str, terms: list[str] | None = None) -> DataFrame:
    """Served DF of the given terms by exact match; a term without DF gives no row."""
    wanted = DEFAULT_TERMS if terms is None else terms
    return served_df(spark, root).where(F.col("term").isin(wanted))


def report_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The served DF table as ``term,df`` text lines, also written as text files."""
    lines = files.report_lines(served_df(spark, root), ["term", "df"])
    path = out if out is not None else work_dir(spark, "df-report")
    lines = lines.checkpoint()  # computed once, for the files and for the caller
    files.write_lines(lines, path)
    return lines


# -- speed layer, in batch -------------------------------------------------------

def messages_to_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Topic records parsed as frames: ``topic_partition, msg_offset, doc_id, pos, term``."""
    return msg.frame_tokens(_topic(spark, root))


def malformed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic records that are not document frames (null, or not starting with the marker)."""
    return msg.malformed(read_table(spark, root, "topic_records")).select("topic_partition", "msg_offset", "value")


def running_tf(spark: SparkSession, root: str, at: str | None = None) -> DataFrame:
    """Final running term counts of the whole topic (or of records published by ``at``)."""
    records = _topic(spark, root)
    if at is not None:
        records = records.where(F.col("published_at") <= _ts(at))
    return msg.running_term_frequency(records)


def lookup_document(spark: SparkSession, root: str, doc_ids: list[str] | None = None) -> DataFrame:
    """Final running term counts of the given stream document ids (exact match)."""
    wanted = DEFAULT_DOC_IDS if doc_ids is None else doc_ids
    return running_tf(spark, root).where(F.col("doc_id").isin(wanted))


def join_tf_df(spark: SparkSession, root: str) -> DataFrame:
    """Running term counts with the served DF of their term; counts without DF are dropped."""
    tf = running_tf(spark, root)
    return rv.join_tf_df(tf, served_df(spark, root), key="doc_id").select("doc_id", "term", "tf", "df")


def unscored_terms(spark: SparkSession, root: str) -> DataFrame:
    """Running TF rows hidden from scoring because the served DF lacks their term."""
    return rv.tf_without_df(running_tf(spark, root), served_df(spark, root), key="doc_id").select(
        "doc_id", "term", "tf")


def _corpus_size(spark: SparkSession, root: str, at: str | None = None) -> DataFrame:
    return cp.document_count(read_table(spark, root, "uploads"), at)


def live_scores(tf: DataFrame, served: DataFrame, docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Scores current running counts against a served DF table and the current corpus.

    ``tf`` is the running TF table, ``served`` the DF snapshot being served and
    ``docs`` the stored corpus (one row per document). Terms that appeared
    after the snapshot have no DF and stay unscored until the next refresh.
    """
    return rv.tfidf(tf, served, rv.corpus_size(docs), key=key)


def live_tfidf(spark: SparkSession, root: str) -> DataFrame:
    """Running TF scored against the served DF and the current corpus size."""
    return rv.tfidf(running_tf(spark, root), served_df(spark, root), _corpus_size(spark, root), key="doc_id")


def document_keywords(spark: SparkSession, root: str, doc_id: str = DEFAULT_DOC_ID) -> DataFrame:
    """All terms of one stream document by live TF-IDF, best first: ``rank, term, tfidf``."""
    return rv.document_keywords(live_tfidf(spark, root), doc_id, key="doc_id")


def live_keywords_top5(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` best live TF-IDF terms of every stream document: ``doc_id, rank, term, tfidf``."""
    return rv.keywords_per_document(live_tfidf(spark, root), k, key="doc_id")


def tfidf_as_served_at(spark: SparkSession, root: str, at: str = DEFAULT_AT) -> DataFrame:
    """The live scores a reader was served at ``at``: TF, DF snapshot and N as of then."""
    return rv.tfidf(running_tf(spark, root, at), served_df(spark, root, at), _corpus_size(spark, root, at),
                    key="doc_id")


def stale_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose current text is newer than the served DF snapshot.

    One row per document of the current corpus whose chosen upload arrived
    after the served refresh run started (or every document when no run has
    succeeded): ``file_name, upload_id, uploaded_at, snapshot_run``. Their
    terms are scored against document frequencies that do not count them yet.
    """
    docs = cp.latest_per_name(cp.accepted_uploads(_uploads(spark, root)), texts=False)
    # The served run as scalar subqueries; both are null when no run has succeeded.
    [(run_id, as_of)] = run_cutoffs(served_runs(read_table(spark, root, "df_runs")), 1)
    stale = docs.where(as_of.isNull() | (F.col("uploaded_at") > as_of))
    return stale.select("file_name", "upload_id", "uploaded_at", run_id.alias("snapshot_run"))


def df_history(spark: SparkSession, root: str) -> DataFrame:
    """How document frequency evolved over the succeeded refresh runs.

    For every succeeded run, in order of its start, one row per term whose DF
    over the corpus as of that start differs from the previous succeeded
    run's (before the first run every DF is 0): ``run_id, started_at, term,
    df, df_change``; ``df`` is 0 when a term has left the corpus.

    Each text is tokenized once, never once per run:

    1. every accepted upload gets the first run instant that sees it (a
       binary search over the sorted run starts; the run log is small);
    2. the latest upload per (file name, first instant) is kept, a partial
       aggregation, so a name uploaded millions of times keeps at most one
       version per run;
    3. per name, the next kept version ends the validity of the previous one
       (a window over at most one row per run);
    4. every kept version adds 1 to each of its distinct terms from its first
       instant and removes it when it is superseded;
    5. a running sum per term over the instants (at most one row per run)
       gives each DF, and only changes are kept.
    """
    from pyspark.ml.feature import Bucketizer

    runs = (read_table(spark, root, "df_runs")
            .where((F.col("status") == F.lit("succeeded")) & F.col("finished_at").isNotNull())
            .select("run_id", "started_at", F.unix_micros("started_at").alias("start_us")))
    # The distinct run starts, in order: a handful of values read from the run log.
    starts = sorted({r.start_us for r in runs.select("start_us").distinct().collect()})
    schema = "run_id bigint, started_at timestamp, term string, df bigint, df_change bigint"
    if not starts:
        return spark.createDataFrame([], schema)
    instants = spark.createDataFrame([(k + 1, us) for k, us in enumerate(starts)], "k int, start_us bigint")

    accepted = cp.accepted_uploads(_uploads(spark, root))
    # An upload at t is seen by every run starting at or after t: bucket j of the
    # splits below is the number of starts before t, so the first run seeing it is j + 1.
    splits = [float("-inf")] + [float(us + 1) for us in starts] + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_t", outputCol="_j").transform(
        accepted.withColumn("_t", F.unix_micros("uploaded_at").cast("double")))
    visible = bucketed.withColumn("k", (F.col("_j") + 1).cast("int")).where(F.col("k") <= len(starts))

    versions = visible.groupBy("file_name", "k").agg(
        F.max_by("body", F.struct("uploaded_at", "upload_id")).alias("text"))
    per_name = Window.partitionBy("file_name").orderBy("k")
    spans = versions.withColumn("until", F.lead("k").over(per_name))

    terms = spans.select("k", "until", F.explode(F.array_distinct(tx.tokens("text"))).alias("term"))
    events = terms.select("term", "k", F.lit(1).alias("delta")).unionByName(
        terms.where(F.col("until").isNotNull()).select("term", F.col("until").alias("k"), F.lit(-1).alias("delta")))
    changes = events.groupBy("term", "k").agg(F.sum("delta").alias("df_change")).where(F.col("df_change") != 0)
    running = Window.partitionBy("term").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    history = changes.withColumn("df", F.sum("df_change").over(running))

    # Of several runs with one start, the first made the change.
    first = runs.groupBy("start_us", "started_at").agg(F.min("run_id").alias("run_id"))
    per_run = first.join(F.broadcast(instants), "start_us").select("k", "run_id", "started_at")
    return (history.join(F.broadcast(per_run), "k")
            .select("run_id", "started_at", "term", F.col("df").cast("bigint"), F.col("df_change").cast("bigint")))


def stream_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Stream document ids shared by several current documents.

    The speed layer names a document by the word characters its file name
    starts with, so ``notes.txt`` and ``notes.md`` both count as ``notes`` and
    their running term counts merge. One row per stream id that two or more
    current documents map to: ``doc_id, n_documents, first_name, last_name``
    (the smallest and greatest file name, as examples).
    """
    docs = read_table(spark, root, "uploads").transform(cp.accepted_uploads).select(
        "file_name", tx.frame_doc_id(tx.frame("file_name", F.lit(""))).alias("doc_id")).distinct()
    groups = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_documents"),
                                        F.min("file_name").alias("first_name"),
                                        F.max("file_name").alias("last_name"))
    return groups.where(F.col("n_documents") > 1).withColumn("n_documents", F.col("n_documents").cast("bigint"))


def producer_retries(spark: SparkSession, root: str) -> DataFrame:
    """Topic records that repeat the value of the record just before them in their partition.

    A producer that retries a send puts the same value at the next offset, and
    the speed layer counts it again. One row per such record:
    ``topic_partition, msg_offset, value``. Found with an equi-join of each
    record to its predecessor on ``(topic_partition, msg_offset - 1)``, so no
    partition is ever gathered into one task.
    """
    records = read_table(spark, root, "topic_records").where(F.col("value").isNotNull())
    digests = records.select("topic_partition", "msg_offset", F.sha2("value", 256).alias("digest"))
    previous = digests.withColumn("msg_offset", F.col("msg_offset") + 1)
    repeats = digests.join(previous, ["topic_partition", "msg_offset", "digest"], "left_semi").drop("digest")
    return (records.join(repeats.distinct(), ["topic_partition", "msg_offset"], "left_semi")
            .select("topic_partition", "msg_offset", "value"))

