"""Distinct-count sketches as tables of registers.

A sketch is stored as rows ``(group keys..., bucket, rank)`` with at most 64
rows per group. Building registers is a ``groupBy(keys, bucket).max(rank)``
whose partial aggregation runs before the shuffle, so even a group holding a
large share of all events sends at most 64 rows per input partition.
Registers of parts merge by maximum into the registers of the whole (days into
weeks, sites into all sites), and estimates are one more aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.functions import sketch as sk


def legacy_registers(events: DataFrame, by: Sequence[str] = (), bits: str = "bits",
                     keep_empty_groups: bool = False) -> DataFrame:
    """Legacy registers of the usable bit strings, per group ``by``.

    With ``keep_empty_groups`` every group seen keeps one row with null
    bucket and rank even when none of its rows is usable, so it still gets an
    estimate (that of an empty sketch).
    """
    usable = sk.legacy_usable(F.col(bits))
    rows = events.select(*by, F.when(usable, sk.legacy_bucket(F.col(bits))).alias("bucket"),
                         F.when(usable, sk.legacy_rank(F.col(bits))).alias("rank"))
    if not keep_empty_groups:
        rows = rows.where(F.col("bucket").isNotNull())
    return rows.groupBy(*by, "bucket").agg(F.max("rank").alias("rank"))


def standard_registers(events: DataFrame, by: Sequence[str] = (), value: str = "visitor") -> DataFrame:
    """Standard (hashed) registers of the non-null values, per group ``by``."""
    v = F.col(value)
    rows = events.where(v.isNotNull()).select(*by, sk.standard_bucket(v).alias("bucket"),
                                              sk.standard_rank(v).alias("rank"))
    return rows.groupBy(*by, "bucket").agg(F.max("rank").alias("rank"))


def merge_registers(registers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Registers of the union of the merged groups: maximum per bucket."""
    return registers.groupBy(*by, "bucket").agg(F.max("rank").alias("rank"))


def legacy_estimates(registers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., estimate`` with the legacy formula; a group without registers gives 50.112."""
    return registers.groupBy(*by).agg(sk.legacy_estimate(F.col("rank")).alias("estimate"))


def standard_estimates(registers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., estimate`` with the standard HyperLogLog formula."""
    return registers.groupBy(*by).agg(sk.standard_estimate(F.col("rank")).alias("estimate"))


PROFILES = ("legacy", "standard")


def registers(events: DataFrame, column: str, by: Sequence[str] = (), profile: str = "standard",
              hashed: bool = False) -> DataFrame:
    """Registers of ``column`` per group ``by`` with either profile.

    ``legacy`` reads ``column`` as ready-made 16-digit bit strings, or, with
    ``hashed``, hashes any value to its first 16 MD5 bits; ``standard`` always
    hashes (null values are skipped).
    """
    if profile == "legacy":
        source = events
        if hashed:
            source = events.where(F.col(column).isNotNull()).withColumn(
                "_bits", sk.legacy_bits_of(F.col(column)))
            column = "_bits"
        return legacy_registers(source, by=by, bits=column)
    if profile == "standard":
        return standard_registers(events, by=by, value=column)
    raise ValueError(f"unknown sketch profile {profile!r}; use one of {PROFILES}")


def estimates(registers_df: DataFrame, by: Sequence[str] = (), profile: str = "standard") -> DataFrame:
    """``by..., estimate`` from registers built with the same profile."""
    if profile == "legacy":
        return legacy_estimates(registers_df, by)
    if profile == "standard":
        return standard_estimates(registers_df, by)
    raise ValueError(f"unknown sketch profile {profile!r}; use one of {PROFILES}")

