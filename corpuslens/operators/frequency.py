"""Word counts and corpus-wide word statistics.

Counting is a ``groupBy(term)`` whose partial aggregation runs before the
shuffle, so a very common word (a stop word occurs in nearly every document)
is combined inside each input partition and only one row per partition and
term crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions import text as tx
from corpuslens.operators import ranking
from corpuslens.operators import tokens as tk


def count_order():
    """Descending count, then ascending term; binary UTF-8 order is code point order."""
    return [F.col("n").desc(), F.col("term").asc()]


def word_count(docs: DataFrame, grammar: str = "punct", fold: bool = False) -> DataFrame:
    """``term, n``: occurrences of every token over all documents."""
    occurrences = tk.terms(docs, grammar)
    if fold:
        occurrences = occurrences.withColumn("term", tx.fold_case("term"))
    return occurrences.groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def word_totals(docs: DataFrame) -> DataFrame:
    """One row: ``total_words`` (punct tokens) and ``unique_words`` (distinct lower-cased tokens).

    Both come from one aggregation over the folded counts; an empty corpus gives 0 and 0.
    """
    folded = word_count(docs, fold=True)
    return folded.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_words"),
                      F.count(F.lit(1)).cast("bigint").alias("unique_words"))


def frequent_words(counts: DataFrame, k: int | None = None) -> DataFrame:
    """``rank, n, term`` for every term (or the first ``k``), rank 1.. by descending count then term."""
    if k is not None:
        return top_words(counts, k)
    return ranking.rank_all(counts.select("n", "term"), count_order()).select("rank", "n", "term")


def speaker_like(counts: DataFrame) -> DataFrame:
    """Counts of terms whose first two characters are upper-case letters (category Lu)."""
    return counts.where(F.col("term").rlike(r"^\p{Lu}\p{Lu}"))


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent terms: ``rank, n, term``."""
    return ranking.top_k(counts.select("n", "term"), count_order(), k).select("rank", "n", "term")
