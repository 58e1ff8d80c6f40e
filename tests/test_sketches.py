"""Sketch registers and estimates: fixed cases, a brute-force check and error bounds."""

from __future__ import annotations

import hashlib
import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from corpuslens.functions import sketch as sk
from corpuslens.operators import sketch as ops
from corpuslens.plans import corpus, sketches
from tables import ts, write_tables

FOUR = ["0011010100110101", "0001010100110101", "1011010100110101", "0011010000110101"]


def _legacy_estimate(spark, bits_list):
    df = spark.createDataFrame([(b,) for b in bits_list], "bits string")
    return ops.legacy_estimates(ops.legacy_registers(df)).first().estimate


def test_legacy_bucket_and_rank(spark):
    df = spark.createDataFrame([(b,) for b in FOUR], "bits string")
    got = [(r.b, r.r) for r in df.select(sk.legacy_bucket(F.col("bits")).alias("b"),
                                         sk.legacy_rank(F.col("bits")).alias("r")).collect()]
    assert got == [(13, 1), (5, 1), (45, 1), (13, 4)]


def test_legacy_estimates(spark):
    assert round(_legacy_estimate(spark, FOUR + FOUR), 6) == 51.676423
    assert round(_legacy_estimate(spark, []), 6) == 50.112
    every = ["".join(bits) for bits in itertools.product("01", repeat=16)]
    assert round(_legacy_estimate(spark, every), 6) == 51314.688


def test_unusable_bits(spark):
    # Bit strings made up for this test, all but the last deliberately unusable.
    df = spark.createDataFrame([(b,) for b in ["0101", "01010101010101012", " 0101010101010101", None,
                                               "0101010101010101\n", "0101010101010101"]], "bits string")
    usable = [r.u for r in df.select(sk.legacy_usable(F.col("bits")).alias("u")).collect()]
    assert usable == [False, False, False, False, False, True]


def _python_standard(values):
    # Brute force of the standard sketch with hashlib, as an independent check.
    registers = [0] * 64
    for v in set(values):
        h = int(hashlib.md5(v.encode("utf-8")).hexdigest()[:15], 16)
        bucket, rest = h >> 54, h & ((1 << 54) - 1)
        rank = 55 if rest == 0 else 54 - rest.bit_length() + 1
        registers[bucket] = max(registers[bucket], rank)
    raw = 0.709 * 64 * 64 / sum(2.0 ** -r for r in registers)
    empty = registers.count(0)
    return 64 * math.log(64 / empty) if raw <= 160 and empty > 0 else raw


@pytest.mark.parametrize("n", [1, 10, 100, 5000])
def test_standard_matches_brute_force(spark, n):
    values = [f"visitor-{i}" for i in range(n)] + ["visitor-0"]
    df = spark.createDataFrame([(v,) for v in values], "visitor string")
    got = ops.standard_estimates(ops.standard_registers(df)).first().estimate
    assert math.isclose(got, _python_standard(values), rel_tol=1e-12)


def test_sites_without_usable_rows_still_get_an_estimate(spark, tmp_path):
    events = [(1, "s1", "u1", "0011010100110101", ts("2026-03-02 00:00:00")),
              (2, "s2", "u2", "bad", ts("2026-03-02 00:00:00")),
              (3, None, None, "0001010100110101", ts("2026-03-02 00:00:00"))]
    folder = write_tables(spark, str(tmp_path), sketch_events=events)
    got = {r.site: round(r.estimate, 3) for r in sketches.distinct_estimate_legacy_by_site(spark, folder).collect()}
    assert got["s2"] == 50.112 and set(got) == {"s1", "s2", None}
    merged = ops.merge_registers(sketches.hll_registers_legacy(spark, folder), by=[])
    assert sorted((r.bucket, r.rank) for r in merged.collect()) == [(5, 1), (13, 1)]


def test_approximate_counts_stay_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = {(r.site, r.day): r.n for r in spark.read.parquet(f"{root}/sketch_events.parquet")
             .where("site is not null").groupBy("site", F.to_date("sent_at").alias("day"))
             .agg(F.count_distinct("visitor").alias("n")).collect()}
    approx = {(r.site, r.day): r.estimate for r in sketches.approx_distinct_visitors_by_site_day(spark, root).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.1 * n
    distinct_terms = corpus.word_count(spark, root).count()
    estimate = corpus.approx_distinct_terms(spark, root).first().estimate
    assert abs(estimate - distinct_terms) <= 0.05 * distinct_terms


def test_profiles_over_any_column(spark):
    values = [(f"v{i % 700}",) for i in range(2000)] + [(None,)]
    df = spark.createDataFrame(values, "visitor string")
    standard = ops.estimates(ops.registers(df, "visitor", profile="standard"), profile="standard").first().estimate
    assert math.isclose(standard, _python_standard([f"v{i}" for i in range(700)]), rel_tol=1e-12)
    legacy_regs = ops.registers(df, "visitor", profile="legacy", hashed=True)
    bits = [format(int(hashlib.md5(f"v{i}".encode()).hexdigest()[:4], 16), "016b") for i in range(700)]
    expected = _legacy_estimate(spark, bits)
    got = ops.estimates(legacy_regs, profile="legacy").first().estimate
    assert math.isclose(got, expected, rel_tol=1e-12)
    with pytest.raises(ValueError):
        ops.registers(df, "visitor", profile="other")
