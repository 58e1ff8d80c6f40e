"""Jobs that look for words and their neighbours: phrases in their context, probable misspellings."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions import text as tx
from corpuslens.operators import frequency as fq
from corpuslens.plans.corpus import corpus

# Phrases looked up by ``phrase_concordance`` unless others are given.
DEFAULT_PHRASES = ("ta en", "ta ta", "Vertraulich, nur intern", "it's", "?!")


def phrase_concordance(spark: SparkSession, root: str, phrases: tuple[str, ...] = DEFAULT_PHRASES,
                       context: int = 5) -> DataFrame:
    """Every occurrence of each phrase: ``phrase, file_name, pos, before, after``.

    A phrase occurs where its punct tokens follow each other, whatever stands between them; ``pos`` is the
    number of the first (from 1), ``before`` and ``after`` the up to ``context`` tokens around. Documents are
    searched where they lie, without a shuffle besides that of the corpus.
    """
    def found(phrase: str, words: list[str]) -> Column:
        def here(i: Column) -> Column:
            match = F.get("terms", i) == words[0]
            for k, word in enumerate(words[1:], 1):
                match &= F.get("terms", i + k) == word
            return match

        places = F.when(F.size("terms") > 0, F.sequence(F.lit(0), F.size("terms") - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(F.filter(places, here), lambda i: F.struct(
            F.lit(phrase).alias("phrase"), (i + 1).cast("bigint").alias("pos"),
            F.array_join(F.slice("terms", F.greatest(i - context, F.lit(0)) + 1, F.least(i, F.lit(context))), " ").alias("before"),
            F.array_join(F.slice("terms", i + len(words) + 1, F.lit(context)), " ").alias("after")))

    split = {p: re.findall(tx.PUNCT_TOKEN, p) for p in dict.fromkeys(phrases)}
    places = [found(p, words) for p, words in split.items() if words]
    docs = corpus(spark, root).select("file_name", tx.tokens("text").alias("terms"))
    if not places:
        return spark.createDataFrame([], "phrase string, file_name string, pos bigint, before string, after string")
    hits = docs.select("file_name", F.inline(F.flatten(F.array(*places))))
    return hits.select("phrase", "file_name", "pos", "before", "after")


def _meeting_points(term: Column) -> Column:
    """Strings at which two terms meet if one edit turns one into the other: array of ``at, role, wanted``.

    Terms that differ in one character meet without it, at the same place. Terms with two neighbours swapped
    meet at the pair of both. A term meets those with one more character at itself; there the
    shorter one looks for longer ones and the other way round.
    """
    def point(role: int, wanted: int, *parts: Column) -> Column:
        return F.struct(F.concat_ws("\n", *parts).alias("at"), F.lit(role).alias("role"), F.lit(wanted).alias("wanted"))

    def at_place(i: Column) -> Column:
        head, rest = F.substring(term, F.lit(1), i - 1), F.substring(term, i + 1, F.length(term))
        without = F.concat(head, rest)
        swapped = F.concat(head, F.substring(rest, F.lit(1), F.lit(1)), F.substring(term, i, F.lit(1)),
                           F.substring(rest, F.lit(2), F.length(term)))
        return F.array(point(0, 0, without, i.cast("string")), point(0, 0, F.least(term, swapped), F.greatest(term, swapped)),
                       point(2, 1, without))

    return F.concat(F.array(point(1, 2, term)), F.flatten(F.transform(F.sequence(F.lit(1), F.length(term)), at_place)))


def suggest_corrections(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """For each term with a neighbour at least ``ratio`` times as frequent, the most frequent one.

    ``counts`` has distinct ``term, n``; the result ``term, n, suggestion, suggestion_n``. Neighbours are one
    insertion, deletion, replacement or swap of adjacent characters apart. No pairs are formed: of all
    terms that meet at a point only the most frequent matters, so each point keeps one.
    """
    points = counts.select("term", "n", F.inline(_meeting_points(F.col("term"))))
    better = F.struct((-F.col("n")).alias("less"), "term")  # the least is the most frequent, then the first
    best = points.groupBy("at", "role").agg(F.min(better).alias("best")).withColumnRenamed("role", "wanted")
    offers = points.join(best, ["at", "wanted"]).where(-F.col("best.less") >= ratio * F.col("n"))
    chosen = offers.groupBy("term", "n").agg(F.min("best").alias("best"))
    return chosen.select("term", "n", F.col("best.term").alias("suggestion"), (-F.col("best.less")).alias("suggestion_n"))


def spelling_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Probable misspellings among the corpus's words of four letters or more, with the word that was meant."""
    counts = fq.word_count(corpus(spark, root), fold=True)
    return suggest_corrections(counts.where(F.col("term").rlike(r"^\p{L}{4,}\z")))
