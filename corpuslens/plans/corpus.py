"""Batch jobs over the upload log: the corpus, its tokens, counts and TF-IDF.

Every job takes the session and the folder that holds the service's tables
(``uploads.parquet`` and friends) and returns a DataFrame. Jobs that publish
files (count files, snapshots, quarantine tables) write them to a new folder
``out``, or to a fresh folder in the shared checkpoint folder when ``out`` is
None, and return what a reader of those files gets. A new run publishes to a
new folder; nothing already written is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslens.functions import sketch as sk
from corpuslens.functions import text as tx
from corpuslens.functions.time import utc_day
from corpuslens.operators import corpus as cp
from corpuslens.operators import frequency as fq
from corpuslens.operators import ranking
from corpuslens.operators import relevance as rv
from corpuslens.operators import tokens as tk
from corpuslens.session import work_dir
from corpuslens.sources import files
from corpuslens.sources.snapshots import publish_snapshot, read_snapshot
from corpuslens.sources.tables import read_table

# Instant at which the stored corpus is rebuilt by ``corpus_as_of``.
DEFAULT_AS_OF = "2026-05-01T00:00:00Z"
# File name looked up by ``corpus_document_keywords``.
DEFAULT_FILE_NAME = "notes.txt"


def uploads(spark: SparkSession, root: str) -> DataFrame:
    """The upload log."""
    return read_table(spark, root, "uploads")


def corpus(spark: SparkSession, root: str) -> DataFrame:
    """The current corpus: ``file_name, upload_id, uploaded_at, text``."""
    return cp.current_corpus(uploads(spark, root))


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out if out is not None else work_dir(spark, name)


# -- the corpus itself -------------------------------------------------------

def corpus_as_of(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The stored corpus as it stood at ``as_of``: one row per document."""
    docs = cp.current_corpus(uploads(spark, root), as_of=as_of)
    return docs.select("file_name", "upload_id", "uploaded_at", "text")


def quarantine_uploads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rejected uploads with their reason, kept as a quarantine table beside the corpus."""
    path = _out(spark, out, "quarantine")
    cp.quarantined_uploads(read_table(spark, root, "uploads")).write.parquet(path)
    return spark.read.parquet(path)


def corpus_size(spark: SparkSession, root: str) -> DataFrame:
    """N of the TF-IDF score: every document counts, with or without tokens."""
    return cp.document_count(read_table(spark, root, "uploads"))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every corpus document as lines: ``file_name, line_no, line``."""
    return tk.line_rows(corpus(spark, root))


def documents_to_messages(spark: SparkSession, root: str) -> DataFrame:
    """The speed-layer frame of every document: ``file_name, value``."""
    docs = corpus(spark, root)
    return docs.select("file_name", tx.frame("file_name", "text").alias("value"))


def document_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Tokens, distinct terms, characters and lines of every document."""
    docs = corpus(spark, root)
    # The same token expression twice, so Spark evaluates it once per row.
    return docs.select(
        "file_name",
        F.size(tx.tokens("text")).cast("bigint").alias("n_tokens"),
        F.size(F.array_distinct(tx.tokens("text"))).cast("bigint").alias("n_terms"),
        F.char_length("text").cast("bigint").alias("n_chars"),
        F.size(tx.split_lines("text")).cast("bigint").alias("n_lines"))


# -- tokens --------------------------------------------------------------

def tokens_punct(spark: SparkSession, root: str) -> DataFrame:
    """Every punct token of every document: ``file_name, pos, term`` (pos 1-based)."""
    return tk.token_rows(corpus(spark, root), "punct")


def tokens_folded(spark: SparkSession, root: str) -> DataFrame:
    """Punct tokens lower-cased one by one; positions and row count equal those of ``tokens_punct``."""
    return tk.folded_token_rows(corpus(spark, root))


def tokens_word(spark: SparkSession, root: str) -> DataFrame:
    """Every ASCII word token of every document: ``file_name, pos, term``; non-ASCII characters separate."""
    return tk.token_rows(corpus(spark, root), "word")


def tokens_letters_only(spark: SparkSession, root: str) -> DataFrame:
    """Word tokens reduced to ASCII letters; tokens left empty are dropped and keep their gap in pos."""
    return tk.letter_token_rows(corpus(spark, root))


# -- word counts -----------------------------------------------------------

def word_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Case-sensitive punct counts, exported as ``term<TAB>n`` files and read back."""
    folder = files.write_counts(fq.word_count(corpus(spark, root)), _out(spark, out, "word-count"))
    return files.read_counts(spark, folder)


def word_count_folded(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Counts of lower-cased punct tokens, exported as ``term<TAB>n`` files and read back."""
    folder = files.write_counts(fq.word_count(corpus(spark, root), fold=True), _out(spark, out, "word-count-folded"))
    return files.read_counts(spark, folder)


def word_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row: total punct tokens and distinct lower-cased tokens of the corpus (0 and 0 when empty)."""
    return fq.word_totals(corpus(spark, root))


def frequent_words(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every term ranked by count; also written as ``n<TAB>term`` files in rank order."""
    ranked = fq.frequent_words(fq.word_count(corpus(spark, root)))
    files.write_counts(ranked, _out(spark, out, "frequent-words"), key="n", value="term")
    return ranked


def frequent_speakers(spark: SparkSession, root: str) -> DataFrame:
    """Speaker-like terms (two leading upper-case letters) ranked by count."""
    return fq.frequent_words(fq.speaker_like(fq.word_count(corpus(spark, root))))


def top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent case-sensitive terms: ``rank, n, term``, ties broken by term."""
    return fq.top_words(fq.word_count(corpus(spark, root)), k)


def approx_distinct_terms(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct punct terms estimated with Spark's HyperLogLog++ (relative error ``rsd``)."""
    occurrences = tk.terms(corpus(spark, root))
    return occurrences.agg(F.approx_count_distinct("term", rsd).cast("double").alias("estimate"))


def distinct_terms_estimate_standard(spark: SparkSession, root: str) -> DataFrame:
    """The 64-register standard sketch over the corpus vocabulary; 0 for an empty corpus."""
    occurrences = tk.terms(corpus(spark, root))
    registers = (occurrences.select(sk.standard_bucket(F.col("term")).alias("bucket"),
                                    sk.standard_rank(F.col("term")).alias("rank"))
                 .groupBy("bucket").agg(F.max("rank").alias("rank")))
    return registers.agg(F.when(F.count(F.lit(1)) == 0, F.lit(0.0))
                         .otherwise(sk.standard_estimate(F.col("rank"))).alias("estimate"))


# -- TF, DF, TF-IDF ----------------------------------------------------------

def term_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each punct term in each document's current text: ``file_name, term, tf``."""
    return rv.term_frequency(corpus(spark, root))


def document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Number of documents containing each punct term: ``term, df``."""
    return rv.document_frequency(rv.term_frequency(corpus(spark, root)))


def refresh_document_frequency(spark: SparkSession, root: str, store: str | None = None,
                               version: int | None = None) -> DataFrame:
    """Computes DF over the current corpus and publishes it as a new snapshot.

    ``version`` defaults to the current time in milliseconds, so successive
    runs into one ``store`` publish increasing versions. Readers of the
    snapshot table keep seeing the previous snapshot until this run has
    committed; a failed run leaves it in place. Returns the snapshot as served
    after the run.
    """
    path = _out(spark, store, "df-snapshots")
    publish_snapshot(document_frequency(spark, root), path, version, sort_by=["term"])
    return read_snapshot(spark, path, "term string, df bigint")


def corpus_tfidf(spark: SparkSession, root: str, rows_per_bucket: int = rv.ROWS_PER_BUCKET) -> DataFrame:
    """TF-IDF of every term of every document, punct grammar on both sides.

    Terms found in more than ``rows_per_bucket`` documents are spread over
    several join tasks.
    """
    docs = corpus(spark, root)
    tf = rv.term_frequency(docs)
    return rv.tfidf(tf, rv.document_frequency(tf), rv.corpus_size(docs), rows_per_bucket=rows_per_bucket,
                    own_df=True)


def keywords_per_document(spark: SparkSession, root: str, k: int = 5,
                          rows_per_bucket: int = rv.ROWS_PER_BUCKET) -> DataFrame:
    """The ``k`` most characteristic terms of each document."""
    return rv.keywords_per_document(corpus_tfidf(spark, root, rows_per_bucket), k)


def tfidf_mixed_grammar(spark: SparkSession, root: str) -> DataFrame:
    """Word-grammar TF scored against punct-grammar DF; unmatched word terms are lost."""
    docs = corpus(spark, root)
    tf_word = rv.term_frequency(docs, "word")
    df_punct = rv.document_frequency(rv.term_frequency(docs, "punct"))
    return rv.tfidf(tf_word, df_punct, rv.corpus_size(docs))


def corpus_document_keywords(spark: SparkSession, root: str,
                             file_name: str = DEFAULT_FILE_NAME) -> DataFrame:
    """All terms of one document (by exact file name), best TF-IDF first."""
    return rv.document_keywords(corpus_tfidf(spark, root), file_name)


# -- upload-log reports --------------------------------------------------------

def daily_upload_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: uploads, accepted, rejected, distinct accepted names and accepted bytes.

    Accepted bytes are the UTF-8 lengths of the accepted bodies (not the
    declared sizes); a day without accepted uploads has 0.
    """
    log = read_table(spark, root, "uploads")
    ok = cp.is_accepted()
    return (log.groupBy(utc_day(F.col("uploaded_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("uploads"),
                 F.count(F.when(ok, F.lit(1))).alias("accepted"),
                 F.count(F.when(~ok, F.lit(1))).alias("rejected"),
                 F.count_distinct(F.when(ok, F.col("file_name"))).alias("distinct_names"),
                 F.coalesce(F.sum(F.when(ok, F.octet_length("body"))), F.lit(0)).cast("bigint")
                 .alias("accepted_bytes")))


def corpus_size_by_day(spark: SparkSession, root: str) -> DataFrame:
    """How N grows: per UTC day with accepted uploads, new documents and the corpus size at its end.

    ``day, new_documents, n_docs``. A document is new on the day of its first
    accepted upload. The first-day search is a partial aggregation per name;
    the running total runs over one row per day.
    """
    accepted = cp.accepted_uploads(read_table(spark, root, "uploads"))
    days = accepted.select("file_name", utc_day(F.col("uploaded_at")).alias("day"))
    first = days.groupBy("file_name").agg(F.min("day").alias("day"))
    new = first.groupBy("day").agg(F.count(F.lit(1)).alias("new_documents"))
    active = days.select("day").distinct()
    per_day = active.join(new, "day", "left").select(
        "day", F.coalesce("new_documents", F.lit(0)).cast("bigint").alias("new_documents"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("n_docs", F.sum("new_documents").over(running).cast("bigint"))


def top_terms_per_day(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent punct terms of each day's accepted uploads (re-uploads count)."""
    accepted = cp.accepted_uploads(uploads(spark, root))
    occurrences = accepted.select(utc_day(F.col("uploaded_at")).alias("day"),
                                  F.explode(tx.tokens("body")).alias("term"))
    counts = occurrences.groupBy("day", "term").agg(F.count(F.lit(1)).alias("n"))
    top = ranking.top_per_group(counts, ["day"], fq.count_order(), k)
    return top.select("day", "rank", "term", "n")


def reupload_tf_inflation(spark: SparkSession, root: str) -> DataFrame:
    """File names whose summed upload tokens differ from the tokens of their current text."""
    accepted = cp.accepted_uploads(uploads(spark, root))
    sized = accepted.select("file_name", "uploaded_at", "upload_id",
                            tx.token_count("body").cast("bigint").alias("n_tokens"))
    per_name = sized.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("accepted_uploads"),
        F.sum("n_tokens").alias("stream_tokens"),
        F.max_by("n_tokens", F.struct("uploaded_at", "upload_id")).alias("corpus_tokens"))
    return per_name.where(F.col("stream_tokens") != F.col("corpus_tokens"))


def upload_size_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Uploads whose declared size differs from the UTF-8 length of the kept body.

    One row per upload with a body and a declared size: ``upload_id,
    file_name, byte_size, body_bytes``. A mismatch means the body was
    re-encoded on the way (the service decodes bytes to text) or the client
    declared a wrong size; zero-byte uploads with an empty body agree.
    """
    log = read_table(spark, root, "uploads")
    sized = log.where(F.col("body").isNotNull() & F.col("byte_size").isNotNull()).select(
        "upload_id", "file_name", "byte_size", F.octet_length("body").cast("bigint").alias("body_bytes"))
    return sized.where(F.col("byte_size") != F.col("body_bytes"))


# -- exchange formats ----------------------------------------------------------

def count_files_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Word counts written as tab-separated part files and loaded back with a fixed schema."""
    folder = files.write_counts(fq.word_count(corpus(spark, root)), _out(spark, out, "count-files"))
    return files.read_counts(spark, folder)


def sequence_file_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ranked counts exchanged as a SequenceFile of (IntWritable count, Text word)."""
    path = _out(spark, out, "sequence-file")
    ranked = fq.frequent_words(fq.word_count(corpus(spark, root)))
    files.write_sequence(ranked.select("n", "term"), path)
    return files.read_sequence(spark, path)
