"""Token tables: one row per token occurrence of each document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions import text as tx


def token_rows(docs: DataFrame, grammar: str = "punct", key: str = "file_name",
               text: str = "text") -> DataFrame:
    """``key, pos, term``: every token with its 1-based ordinal in the document.

    Null or empty text, or text made only of separators, gives no rows.
    """
    return (docs.select(key, F.posexplode(tx.tokens(text, grammar)).alias("p", "term"))
            .select(key, (F.col("p") + 1).cast("bigint").alias("pos"), "term"))


def terms(docs: DataFrame, grammar: str = "punct", key: str = "file_name",
          text: str = "text") -> DataFrame:
    """``key, term``: every token occurrence, without positions."""
    return docs.select(key, F.explode(tx.tokens(text, grammar)).alias("term"))


def folded_token_rows(docs: DataFrame, key: str = "file_name") -> DataFrame:
    """Punct tokens lower-cased one by one; positions stay those of the original tokens."""
    return token_rows(docs, "punct", key).withColumn("term", tx.fold_case("term"))


def letter_token_rows(docs: DataFrame, key: str = "file_name") -> DataFrame:
    """Word tokens reduced to ASCII letters; tokens left empty are dropped, keeping others' pos."""
    return (token_rows(docs, "word", key).withColumn("term", tx.letters_only("term"))
            .where(F.col("term") != F.lit("")))


def line_rows(docs: DataFrame, key: str = "file_name", text: str = "text") -> DataFrame:
    """``key, line_no, line``: the lines of each document (LF, CR LF or lone CR)."""
    return (docs.select(key, F.posexplode(tx.split_lines(text)).alias("i", "line"))
            .select(key, (F.col("i") + 1).cast("bigint").alias("line_no"), "line"))
