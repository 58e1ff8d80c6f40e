"""Batch jobs over number files, value pairs and exported count files.

Number files hold signed integers separated by blanks. A token is valid when
it is an optional sign and ASCII digits whose value fits 64 bits; every other
token is reported, never dropped silently. Sums are 64-bit and fail loudly on
overflow instead of wrapping.

Pair statistics count every row, re-sent copies included, as the pair log is
the observation record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpuslens.functions import numbers as nm
from corpuslens.functions import text as tx
from corpuslens.session import work_dir
from corpuslens.sources.tables import read_table


# -- number files --------------------------------------------------------------

def number_tokens(lines: DataFrame, keep_blank_lines: bool = False, strict: bool = False) -> DataFrame:
    """``file_name, line_no, token_index, token, value``; value is null for an invalid token.

    With ``keep_blank_lines`` a line without tokens keeps one row whose token
    is null. With ``strict`` an invalid token fails the query instead.
    """
    explode = F.posexplode_outer if keep_blank_lines else F.posexplode
    exploded = lines.select("file_name", "line_no", explode(tx.tokens("line", "space")).alias("i", "token"))
    value = nm.parse_integer(F.col("token"))
    if strict:
        bad = F.col("token").isNotNull() & value.isNull()
        message = F.concat(F.lit("not a 64-bit integer: "), F.col("token"))
        value = F.when(bad, F.raise_error(message)).otherwise(value)
    return exploded.select("file_name", "line_no", (F.col("i") + 1).cast("bigint").alias("token_index"),
                           "token", value.alias("value"))


def _tokens(spark: SparkSession, root: str) -> DataFrame:
    return number_tokens(read_table(spark, root, "number_lines"))


def extract_integers(spark: SparkSession, root: str) -> DataFrame:
    """Every valid integer token as a typed row: ``file_name, line_no, token_index, value``."""
    return (_tokens(spark, root).where(F.col("value").isNotNull())
            .select("file_name", "line_no", "token_index", "value"))


def number_token_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every token that is not a valid 64-bit integer: ``file_name, line_no, token_index, token``."""
    return (_tokens(spark, root).where(F.col("value").isNull())
            .select("file_name", "line_no", "token_index", "token"))


def number_sum(spark: SparkSession, root: str, errors_out: str | None = None) -> DataFrame:
    """The 64-bit sum of all valid integers; no row when there is none.

    Invalid tokens are written to ``errors_out`` (a fresh folder by default)
    so the sum never hides them.
    """
    tokens = _tokens(spark, root)
    errors = tokens.where(F.col("value").isNull()).select("file_name", "line_no", "token_index", "token")
    errors.write.parquet(errors_out or work_dir(spark, "number-token-errors"))
    total = tokens.agg(nm.checked_sum(F.col("value"), "number sum").alias("total"))
    return total.where(F.col("total").isNotNull())


def number_sum_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per file: sum of valid integers (null when none), valid and invalid token counts."""
    # Blank lines keep a row with a null token, so files without any token still appear.
    tokens = number_tokens(read_table(spark, root, "number_lines"), keep_blank_lines=True)
    invalid = F.col("token").isNotNull() & F.col("value").isNull()
    return tokens.groupBy("file_name").agg(
        nm.checked_sum(F.col("value"), "file sum").alias("total"),
        F.count("value").cast("bigint").alias("n_values"),
        F.count(F.when(invalid, F.lit(1))).cast("bigint").alias("n_invalid"))


# -- pairs ---------------------------------------------------------------------

def _product(x: str = "x", y: str = "y"):
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    prod = F.try_multiply(F.col(x), F.col(y))
    return F.when(both & prod.isNull(), F.raise_error(F.lit("x * y overflows a 64-bit integer"))).when(both, prod)


def pair_statistics() -> list:
    """Aggregates over pairs: ``n_pairs``, truncated ``mean_x``, ``sum_xy`` and Pearson's ``r``."""
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    return [F.count(F.when(both, F.lit(1))).cast("bigint").alias("n_pairs"),
            nm.truncated_mean(F.col("x")).alias("mean_x"),
            nm.checked_sum(_product(), "sum of products").alias("sum_xy"),
            nm.pearson(F.col("x"), F.col("y")).alias("r")]


def integer_mean(spark: SparkSession, root: str) -> DataFrame:
    """One row: the mean of the non-null x, truncated toward zero, as a double (null if none)."""
    return read_table(spark, root, "pair_samples").agg(nm.truncated_mean(F.col("x")).alias("mean"))


def sum_of_products(spark: SparkSession, root: str) -> DataFrame:
    """One row: the 64-bit sum of x * y over rows where both are present (null if none)."""
    return read_table(spark, root, "pair_samples").agg(nm.checked_sum(_product(), "sum of products").alias("sum_xy"))


def pearson_correlation(spark: SparkSession, root: str) -> DataFrame:
    """One row: Pearson's r of x and y (null under two pairs or with a constant side)."""
    return read_table(spark, root, "pair_samples").agg(nm.pearson(F.col("x"), F.col("y")).alias("r"))


def series_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Pair statistics per series: ``series, n_pairs, mean_x, sum_xy, r``."""
    return read_table(spark, root, "pair_samples").groupBy("series").agg(*pair_statistics())


# -- exported count files --------------------------------------------------------

def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Adds ``term`` and ``n`` to count-file lines; both null when a line is invalid.

    A valid line, once characters up to U+0020 are trimmed from both ends,
    holds a tab; the term is the non-empty text before the last tab and the
    count the digits after it, fitting 64 bits.
    """
    trimmed = F.regexp_replace("line", r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    split = r"(?s)^(.*)\t([^\t]*)$"
    term = F.regexp_extract(trimmed, split, 1)
    count = nm.parse_count(F.regexp_extract(trimmed, split, 2))
    valid = (F.instr(trimmed, "\t") > 0) & (term != F.lit("")) & count.isNotNull()
    return lines.select("*", F.when(valid, term).alias("term"), F.when(valid, count).alias("n"))


def read_count_files(spark: SparkSession, root: str, quarantine_out: str | None = None) -> DataFrame:
    """Valid count lines as ``file_name, line_no, term, n``; invalid lines go to a quarantine table."""
    parsed = parse_count_lines(read_table(spark, root, "count_lines"))
    bad = parsed.where(F.col("n").isNull()).select("file_name", "line_no", "line")
    bad.write.parquet(quarantine_out or work_dir(spark, "count-line-quarantine"))
    return parsed.where(F.col("n").isNotNull()).select("file_name", "line_no", "term", "n")


def count_file_errors(spark: SparkSession, root: str) -> DataFrame:
    """Count-file lines that do not parse, unchanged: ``file_name, line_no, line``."""
    parsed = parse_count_lines(read_table(spark, root, "count_lines"))
    return parsed.where(F.col("n").isNull()).select("file_name", "line_no", "line")
