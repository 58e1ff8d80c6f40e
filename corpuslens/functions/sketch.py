"""Column expressions for 64-register distinct-count sketches.

A sketch is a set of registers ``(bucket, rank)``: the bucket is chosen by the
first 6 bits of a value, and the register keeps the greatest rank seen. Two
profiles exist:

``legacy``
    The service's original formula. Input is a ready-made string of 16 binary
    digits: bucket = first 6 digits, rank = leading zeros of the last 10 digits
    (10 if all are zero). Estimate ``0.783 * 64^2 / sum(2^-register)`` with
    empty registers counting as 0 and no range correction.
``standard``
    HyperLogLog as published by Flajolet, Fusy, Gandouet and Meunier (2007)
    over the first 60 bits of the MD5 digest of the value: bucket = top 6
    bits, rank = leading zeros of the other 54 bits plus one (55 if all zero),
    constant 0.709, and the small-range correction ``64 * ln(64 / V)`` when
    the raw estimate is at most 160 and V > 0 registers are empty.

Registers merge by maximum, so sketches of parts combine into the sketch of
the whole, and repeats or order of the input never matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REGISTERS = 64
INDEX_BITS = 6

# Constants of the two estimate formulas.
LEGACY_ALPHA = 0.783
STANDARD_ALPHA = 0.709
LEGACY_BITS = 16
STANDARD_HASH_BITS = 60
SMALL_RANGE_LIMIT = 2.5 * REGISTERS  # 160


def legacy_bits_of(value: Column) -> Column:
    """16 binary digits for any value: the first 16 bits of its MD5 digest.

    Lets the legacy sketch count values that do not come with bit strings.
    """
    return F.lpad(F.conv(F.substring(F.md5(value.cast("string")), 1, LEGACY_BITS // 4), 16, 2), LEGACY_BITS, "0")


def legacy_usable(bits: Column) -> Column:
    """True when ``bits`` is exactly 16 characters, each 0 or 1 (null is unusable)."""
    ok = (F.length(bits) == LEGACY_BITS) & ~bits.rlike("[^01]")
    return F.coalesce(ok, F.lit(False))


def legacy_bucket(bits: Column) -> Column:
    """The first 6 binary digits as a number, 0 to 63."""
    return F.conv(F.substring(bits, 1, INDEX_BITS), 2, 10).cast("int")


def legacy_rank(bits: Column) -> Column:
    """Leading zeros of the last 10 digits; 10 when they are all zero."""
    tail_len = LEGACY_BITS - INDEX_BITS
    first_one = F.locate("1", F.substring(bits, INDEX_BITS + 1, tail_len))
    return F.when(first_one == 0, F.lit(tail_len)).otherwise(first_one - 1).cast("int")


def _hash60(value: Column) -> Column:
    # The first 15 hex digits of MD5 over the UTF-8 bytes: 60 bits, a non-negative long.
    return F.conv(F.substring(F.md5(value.cast("string")), 1, STANDARD_HASH_BITS // 4), 16, 10).cast("bigint")


def standard_bucket(value: Column) -> Column:
    """The top 6 of the 60 hashed bits, 0 to 63."""
    return F.shiftright(_hash60(value), STANDARD_HASH_BITS - INDEX_BITS).cast("int")


def standard_rank(value: Column) -> Column:
    """Leading zeros of the 54 low bits plus one; 55 when they are all zero."""
    low_bits = STANDARD_HASH_BITS - INDEX_BITS
    rest = _hash60(value).bitwiseAND(F.lit((1 << low_bits) - 1))
    return F.when(rest == 0, F.lit(low_bits + 1)).otherwise(low_bits + 1 - F.length(F.bin(rest))).cast("int")


def harmonic_denominator(rank: Column) -> Column:
    """Aggregate over one sketch's register rows: sum of 2^-register over all 64 registers.

    Registers without a row are empty and contribute 2^0 each.
    """
    present = F.count(rank)
    return F.coalesce(F.sum(F.pow(F.lit(2.0), -rank)), F.lit(0.0)) + (F.lit(REGISTERS) - present)


def legacy_estimate(rank: Column) -> Column:
    """Aggregate: the legacy estimate from one sketch's register rows."""
    return F.lit(LEGACY_ALPHA * REGISTERS * REGISTERS) / harmonic_denominator(rank)


def standard_estimate(rank: Column) -> Column:
    """Aggregate: the standard HyperLogLog estimate from one sketch's register rows."""
    raw = F.lit(STANDARD_ALPHA * REGISTERS * REGISTERS) / harmonic_denominator(rank)
    empty = F.lit(REGISTERS) - F.count(rank)
    corrected = F.lit(float(REGISTERS)) * F.log(F.lit(float(REGISTERS)) / empty)
    return F.when((raw <= SMALL_RANGE_LIMIT) & (empty > 0), corrected).otherwise(raw)


# Legacy estimate of an empty sketch (every register 0): 0.783 * 64 = 50.112.
EMPTY_LEGACY_ESTIMATE = LEGACY_ALPHA * REGISTERS
