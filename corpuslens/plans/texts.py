"""Batch jobs that look into the texts of the upload log: revisions, searches, speakers, word pairs.

Like the jobs in ``corpuslens.plans.corpus``, each takes the session and the folder of the tables.
Words are punct tokens, case-sensitive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpuslens.functions import text as tx
from corpuslens.operators import corpus as cp
from corpuslens.operators import ranking
from corpuslens.operators import relevance as rv
from corpuslens.operators import tokens as tk
from corpuslens.plans.corpus import corpus
from corpuslens.session import work_dir
from corpuslens.sources import files
from corpuslens.sources.tables import read_table

DEFAULT_SEARCHES = ("ta ta Straße", "ORVAL, MAREL", "it's 3.14", "?!", "zzznone")


def document_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Words that each accepted upload added to and removed from the version before it.

    ``upload_id, file_name, version, words_added, words_removed``; the first version of a name is
    compared with an empty text. Versions come from one global order of all uploads, and words are
    compared per (upload, word), so a name with very many versions is spread like any other.
    """
    accepted = cp.accepted_uploads(read_table(spark, root, "uploads"))
    order = [F.col("file_name"), F.col("uploaded_at"), F.col("upload_id")]
    placed = ranking.rank_all(accepted.select("file_name", "uploaded_at", "upload_id"), order)
    spans = placed.groupBy("file_name").agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
    versions = placed.join(spans, "file_name").select("upload_id", "file_name", "rank", "first", "last")
    # A word counts for its own version and against the next one.
    counted = F.array(*(F.named_struct(F.lit("at"), F.col("rank") + step, F.lit("n"), F.lit(n))
                        for step, n in ((0, 1), (1, -1))))
    words = (accepted.select("upload_id", "body").join(versions.select("upload_id", "rank", "last"), "upload_id")
             .select(F.filter(counted, lambda c: c["at"] <= F.col("last")).alias("counted"),
                     F.explode(tx.tokens("body")).alias("term"))
             .select("term", F.inline("counted")))
    changes = (words.groupBy("at", "term").agg(F.sum("n").alias("n")).groupBy(F.col("at").alias("rank"))
               .agg(F.sum(F.greatest("n", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed")))
    return versions.join(changes, "rank", "left").select(
        "upload_id", "file_name", (F.col("rank") - F.col("first") + 1).cast("bigint").alias("version"),
        F.coalesce("added", F.lit(0)).cast("bigint").alias("words_added"),
        F.coalesce("removed", F.lit(0)).cast("bigint").alias("words_removed"))


def search_documents(spark: SparkSession, root: str, searches: Sequence[str] = DEFAULT_SEARCHES,
                     k: int = 10) -> DataFrame:
    """The ``k`` documents that the words of each search characterize best: ``search, rank, file_name, score``.

    A document matches if it holds any word of the search; its score is the sum of their TF-IDF. Only
    occurrences of searched words are shuffled.
    """
    texts = F.array(*map(F.lit, dict.fromkeys(searches))).cast("array<string>")
    wanted = (spark.range(1).select(F.explode(texts).alias("search"))
              .select("search", F.explode(F.array_distinct(tx.tokens("search"))).alias("term")))
    docs = corpus(spark, root)
    found = tk.terms(docs).join(wanted.select("term").distinct(), "term", "left_semi")
    tf = found.groupBy("file_name", "term").agg(F.count(F.lit(1)).alias("tf"))
    scored = rv.tfidf(tf, rv.document_frequency(tf), rv.corpus_size(docs), own_df=True).join(wanted, "term")
    matches = scored.groupBy("search", "file_name").agg(F.sum("tfidf").alias("score"))
    best = ranking.top_per_group(matches, ["search"], [F.round("score", 6).desc(), F.col("file_name").asc()], k)
    return best.select("search", F.col("rank").cast("int").alias("rank"), "file_name", "score")


def speaking_parts(spark: SparkSession, root: str) -> DataFrame:
    """Speeches and words of each speaker of each script: ``file_name, speaker, speeches, words``.

    A line opens a speech if what stands before its first colon begins with two upper-case letters and
    has no lower-case one. The speech lasts until the next such line.
    """
    lines = tk.line_rows(corpus(spark, root))
    label = F.btrim(F.substring_index("line", ":", 1), F.lit(" \t"))
    opens = F.col("line").contains(":") & label.rlike(r"^\p{Lu}\p{Lu}") & ~label.rlike(r"\p{Ll}")
    parts = lines.select("file_name", "line_no", F.when(opens, label).alias("label"), "line")
    spoken = F.when(F.col("label").isNull(), F.col("line")).otherwise(F.expr("substr(line, locate(':', line) + 1)"))
    so_far = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    return (parts.select("file_name", "line_no", "label", tx.token_count(spoken).alias("words"))
            .withColumn("speaker", F.last("label", ignorenulls=True).over(so_far)).where(F.col("speaker").isNotNull())
            .groupBy("file_name", "speaker")
            .agg(F.count("label").alias("speeches"), F.sum("words").cast("bigint").alias("words")))


def word_pairs(spark: SparkSession, root: str) -> DataFrame:
    """How often each word follows another in a line, and how far that exceeds chance.

    ``term, next_term, n, pmi``: pointwise mutual information, natural logarithm, over all pairs.
    """
    words = tk.line_rows(corpus(spark, root)).select(tx.tokens("line").alias("term"))
    following = words.withColumn("next_term", F.slice("term", F.lit(2), F.size("term")))
    pairs = (following.select(F.inline(F.arrays_zip("term", "next_term"))).where(F.col("next_term").isNotNull())
             .groupBy("term", "next_term").agg(F.count(F.lit(1)).alias("n")))
    left = pairs.groupBy("term").agg(F.sum("n").alias("as_first"))
    right = pairs.groupBy("next_term").agg(F.sum("n").alias("as_second"))
    total = left.agg(F.sum("as_first").cast("double")).scalar()
    chance = F.col("as_first").cast("double") * F.col("as_second")
    return (pairs.join(left, "term").join(right, "next_term")
            .select("term", "next_term", "n", F.log(F.col("n") * total / chance).alias("pmi")))


def corpus_from_text_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The corpus built from the files of an upload folder: ``file_id, file_name, text``.

    Writes two tables under ``out``: ``documents``, which is returned, and ``quarantine``, which lists
    the files over the upload limit.
    """
    path = out if out is not None else work_dir(spark, "text-files")
    listed = read_table(spark, root, "folder_files").withColumn("length", F.octet_length("content"))
    small = F.col("length") <= cp.MAX_UPLOAD_BYTES
    name = files.decoded_name(F.element_at(F.split("file_path", "/"), -1))
    listed.where(small).select("file_id", name.alias("file_name"), files.decoded_text("content").alias("text")).write.parquet(
        f"{path}/documents")
    listed.where(~small).select("file_id", name.alias("file_name"), F.lit("too_large").alias("reason")).write.parquet(
        f"{path}/quarantine")
    return spark.read.parquet(f"{path}/documents")
