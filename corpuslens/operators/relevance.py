"""Term frequency, document frequency and TF-IDF.

Scores are ``tf * ln(N / df)``: raw counts, natural log, no smoothing and no
normalization (MLlib's ``IDF`` uses ``ln((N + 1) / (df + 1))`` and is not a
substitute). A term found in every document scores 0; a DF snapshot older
than the current corpus can make scores negative, and such scores are kept.

Plan shape at scale:

* ``term_frequency`` counts inside each document, one text at a time: a task never
  holds the counts of more than one document, however many it gets.
* ``document_frequency`` is computed from term-frequency rows, which hold each
  ``(document, term)`` once, so it needs no distinct step; the partial count
  per term before the shuffle absorbs very common terms.
* Joining TF with DF on ``term`` must survive stop words: a term found in
  nearly every document has one TF row per document, all with the same join
  key. Terms with more than
  ``rows_per_bucket`` rows are split into ``ceil(df / rows_per_bucket)`` join
  buckets: each TF row goes to the bucket given by a hash of its document,
  and the term's single DF row is copied into every bucket. The join then
  runs on ``(term, bucket)`` and no task receives more than about
  ``rows_per_bucket`` rows of one term. Only the list of hot terms is
  broadcast, and it has at most ``(number of TF rows) / rows_per_bucket``
  entries. DF itself grows with the vocabulary and is never broadcast by
  force; adaptive execution may still broadcast it when its runtime size is
  small.
* ``N`` is a one-row aggregate, used as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpuslens.functions import text as tx
from corpuslens.operators import ranking


def term_frequency(docs: DataFrame, grammar: str = "punct", key: str = "file_name") -> DataFrame:
    """``key, term, tf``: occurrences of each term in each document; ``docs`` has one row per document."""
    terms = docs.select(key, tx.tokens("text", grammar).alias("terms"))
    return terms.select(key, F.inline(tx.term_counts(F.col("terms"))))


def document_frequency(tf: DataFrame) -> DataFrame:
    """``term, df``: number of documents containing each term, from term-frequency rows."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def corpus_size(docs: DataFrame) -> DataFrame:
    """One row ``n_docs``: every document counts, with or without tokens.

    Counts texts, which are never null in a corpus: a plan that also tokenizes them then reads and
    shuffles the corpus once for both.
    """
    return docs.agg(F.count("text").cast("bigint").alias("n_docs"))


# TF rows of one term that one join task should receive at most.
ROWS_PER_BUCKET = 1_000_000


def rows_per_term(tf: DataFrame) -> DataFrame:
    """``term, df`` like ``document_frequency``, from exactly the columns that a join of ``tf`` needs.

    So Spark computes ``tf`` once for both.
    """
    return tf.groupBy("term").agg(F.count_if(F.col("tf") > 0).alias("df"))


def hot_terms(rows: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``term, _buckets`` for terms with more than ``rows_per_bucket`` TF rows, out of the rows per term.

    The list has at most one entry for every ``rows_per_bucket`` rows.
    """
    return (rows.where(F.col("df") > rows_per_bucket)
            .select("term", F.ceil(F.col("df") / F.lit(rows_per_bucket)).cast("int").alias("_buckets")))


def join_on_term(tf: DataFrame, df: DataFrame, how: str = "inner", key: str = "file_name",
                 rows_per_bucket: int = ROWS_PER_BUCKET, own_df: bool = False) -> DataFrame:
    """Joins TF rows with DF rows on ``term``, splitting hot terms over several buckets.

    ``how`` is ``inner`` (TF rows with their DF) or ``left_anti`` (TF rows whose term has no DF). With
    ``own_df``, ``df`` was counted on ``tf`` itself and tells which terms are hot; otherwise the rows are
    counted, as a served DF may lack a term that many documents hold. The result depends on neither.
    """
    tf = tf.where(F.col("term").isNotNull())  # as the join implies: said here, it holds for both uses of ``tf``
    hot = F.broadcast(hot_terms(df if own_df else rows_per_term(tf), rows_per_bucket))
    buckets = F.coalesce(F.col("_buckets"), F.lit(1))
    tf_side = (tf.join(hot, "term", "left")
               .withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), buckets).cast("int")).drop("_buckets"))
    df_side = (df.select("term", "df").join(hot, "term", "left")
               .withColumn("_bucket", F.explode(F.sequence(F.lit(0), buckets - 1))).drop("_buckets"))
    if how == "left_anti":
        df_side = df_side.drop("df")
    return tf_side.join(df_side, ["term", "_bucket"], how).drop("_bucket")


def join_tf_df(tf: DataFrame, df: DataFrame, key: str = "file_name",
               rows_per_bucket: int = ROWS_PER_BUCKET, own_df: bool = False) -> DataFrame:
    """TF rows with the DF of their term; terms without DF are dropped (inner join)."""
    return join_on_term(tf, df, "inner", key, rows_per_bucket, own_df)


def tf_without_df(tf: DataFrame, df: DataFrame, key: str = "file_name",
                  rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """TF rows whose term has no DF row (the rows an inner join drops)."""
    return join_on_term(tf, df, "left_anti", key, rows_per_bucket)


def tfidf(tf: DataFrame, df: DataFrame, n_docs: DataFrame, key: str = "file_name",
          rows_per_bucket: int = ROWS_PER_BUCKET, own_df: bool = False) -> DataFrame:
    """``key, term, tf, df, tfidf`` for every TF row whose term has a DF row.

    ``n_docs`` is a one-row DataFrame, used as a scalar subquery (computed
    once, then a constant for every row); N = 0 gives no rows.
    """
    n = n_docs.select(F.col("n_docs").cast("double")).scalar()
    scored = join_tf_df(tf, df, key, rows_per_bucket, own_df).where(n > 0)
    return scored.select(key, "term", "tf", "df", (F.col("tf") * F.log(n / F.col("df"))).alias("tfidf"))


def score_order() -> list[Column]:
    """Best score first (rounded to 6 decimals so float noise never decides), then term."""
    return [F.round("tfidf", 6).desc(), F.col("term").asc()]


def keywords_per_document(scores: DataFrame, k: int | None = 5, key: str = "file_name") -> DataFrame:
    """``key, rank, term, tfidf``: the ``k`` best terms of every document."""
    top = ranking.top_per_group(scores, [key], score_order(), k)
    return top.select(key, "rank", "term", "tfidf")


def document_keywords(scores: DataFrame, doc_id: str, key: str = "file_name", k: int | None = None) -> DataFrame:
    """``rank, term, tfidf``: all terms of one document (or its best ``k``), best first."""
    one = scores.where(F.col(key) == F.lit(doc_id)).select("term", "tfidf")
    if k is not None:
        return ranking.top_k(one, score_order(), k).select("rank", "term", "tfidf")
    return ranking.rank_all(one, score_order()).select("rank", "term", "tfidf")
