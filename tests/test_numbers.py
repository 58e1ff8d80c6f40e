"""Integer tokens, 64-bit sums, pair statistics and count-file lines on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from corpuslens.functions import numbers as nm
from corpuslens.plans import numbers
from tables import write_tables

# Number-file lines made up for these tests, with deliberately bad tokens.
LINES = [
    ("f1", 1, "1 2\t3"),
    ("f1", 2, "-4 +5\r"),
    ("f2", 1, "2147483647 1"),
    ("f2", 2, "1 1.5 x 1e3 0x1F --3 +-4 ٣ 1 2 99999999999999999999 -0 007"),
    ("f3", 1, "   "),
    ("f3", 2, ""),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pairs = [(1, "s", 1, 2), (2, "s", 2, 1), (3, "s", 3, 4), (4, "s", 4, 3),
             (5, "t", -1, 1), (6, "t", -2, 2),
             (7, "flat", 1, 1), (8, "flat", 1, 2),
             (9, "nulls", None, 5), (10, "nulls", 3, None)]
    # Count-file lines made up for this test; several are deliberately malformed.
    counts = [("e", 1, "\ta\t1"), ("e", 2, "a\tb\t2"), ("e", 3, "c\\\t3"), ("e", 4, "x\t12.0"),
              ("e", 5, "x -3"), ("e", 6, ""), ("e", 7, "x\t-3"), ("e", 8, " y\t3000000000 \r"),
              ("e", 9, "\t5"), ("e", 10, "z\t99999999999999999999"), ("e", 11, "w\t\t7")]
    return write_tables(spark, str(tmp_path_factory.mktemp("numbers")), number_lines=LINES,
                        pair_samples=pairs, count_lines=counts)


def test_valid_and_invalid_tokens(spark, folder):
    values = {(r.file_name, r.line_no, r.token_index): r.value for r in numbers.extract_integers(spark, folder).collect()}
    assert values[("f1", 2, 2)] == 5
    assert values[("f2", 2, 11)] == 0 and values[("f2", 2, 12)] == 7
    bad = sorted(r.token for r in numbers.number_token_errors(spark, folder).collect())
    assert bad == sorted(["1.5", "x", "1e3", "0x1F", "--3", "+-4", "٣", "1 2", "99999999999999999999"])


def test_sums_are_64_bit(spark, folder, scratch):
    assert numbers.number_sum(spark, folder, scratch).first().total == 7 + 2147483648 + 1 + 0 + 7
    per_file = {r.file_name: (r.total, r.n_values, r.n_invalid) for r in numbers.number_sum_by_file(spark, folder).collect()}
    assert per_file == {"f1": (7, 5, 0), "f2": (2147483656, 5, 9), "f3": (None, 0, 0)}


def test_sum_overflow_fails(spark):
    df = spark.createDataFrame([(2 ** 62,), (2 ** 62,)], "v bigint")
    with pytest.raises(PySparkException):
        df.agg(nm.checked_sum(F.col("v"))).collect()


def test_no_valid_token_gives_no_row(spark, tmp_path, scratch):
    folder = write_tables(spark, str(tmp_path), number_lines=[("f", 1, "x y")])
    assert numbers.number_sum(spark, folder, scratch).count() == 0


def test_pair_statistics(spark, folder):
    stats = {r.series: (r.n_pairs, r.mean_x, r.sum_xy, None if r.r is None else round(r.r, 6))
             for r in numbers.series_statistics(spark, folder).collect()}
    assert stats["s"] == (4, 2.0, 28, 0.6)
    assert stats["t"] == (2, -1.0, -5, -1.0)
    assert stats["flat"] == (2, 1.0, 3, None)
    assert stats["nulls"] == (0, 3.0, None, None)


def test_truncated_mean_rounds_toward_zero(spark):
    df = spark.createDataFrame([(-2,), (-3,)], "x bigint")
    assert df.agg(nm.truncated_mean(F.col("x")).alias("m")).first().m == -2.0
    assert spark.createDataFrame([(None,)], "x bigint").agg(nm.truncated_mean(F.col("x")).alias("m")).first().m is None


def test_count_lines(spark, folder):
    good = {r.line_no: (r.term, r.n) for r in numbers.read_count_files(spark, folder).collect()}
    assert good == {1: ("a", 1), 2: ("a\tb", 2), 3: ("c\\", 3), 8: ("y", 3000000000), 11: ("w\t", 7)}
    bad = sorted(r.line_no for r in numbers.count_file_errors(spark, folder).collect())
    assert bad == [4, 5, 6, 7, 9, 10]


def test_strict_parsing_fails_on_a_bad_token(spark):
    lines = spark.createDataFrame([("f", 1, "1 2 3"), ("f", 2, "4 x")], "file_name string, line_no int, line string")
    assert [r.value for r in numbers.number_tokens(lines.where("line_no = 1"), strict=True).collect()] == [1, 2, 3]
    with pytest.raises(Exception, match="not a 64-bit integer"):
        numbers.number_tokens(lines, strict=True).collect()


def test_plain_mean(spark):
    df = spark.createDataFrame([(-2,), (-3,)], "x bigint")
    assert df.agg(nm.truncated_mean(F.col("x"), truncate=False).alias("m")).first().m == -2.5


def test_only_a_final_total_outside_64_bits_fails(spark):
    from corpuslens.functions.numbers import checked_sum

    top = 2 ** 63 - 1
    for rows in ([top, 1, -5], [1, top, -5], [-5, 1, top]):
        values = spark.createDataFrame([(v,) for v in rows], "v bigint").coalesce(1)
        assert values.agg(checked_sum(F.col("v"))).first()[0] == top - 4
    with pytest.raises(Exception, match="overflows"):
        spark.createDataFrame([(top,), (1,)], "v bigint").agg(checked_sum(F.col("v"))).collect()


def test_correlation_is_null_where_a_double_cannot_tell_values_apart(spark):
    from corpuslens.functions.numbers import pearson

    pairs = spark.createDataFrame([(2 ** 60, 1), (2 ** 60 + 1, 2)], "x bigint, y bigint")
    assert pairs.agg(pearson(F.col("x"), F.col("y"))).first()[0] is None
