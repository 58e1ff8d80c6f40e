"""Column expressions for integers written as text and for overflow-checked sums.

Results never depend on the session's ANSI setting: parsing uses ``try_cast``
behind a strict pattern, and sums use ``try_sum`` with an explicit error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer token: optional sign, then one or more ASCII digits, nothing else.
INTEGER_TOKEN = r"^[+-]?[0-9]+\z"
# A count in an exported count file: ASCII digits only.
COUNT_DIGITS = r"^[0-9]+\z"


def parse_integer(token: Column) -> Column:
    """The 64-bit value of a valid integer token, else null (bad syntax or out of range)."""
    return F.when(token.rlike(INTEGER_TOKEN), token.try_cast("bigint"))


def parse_count(text: Column) -> Column:
    """The value of an unsigned decimal count that fits 64 bits, else null."""
    return F.when(text.rlike(COUNT_DIGITS), text.try_cast("bigint"))


def checked_sum(values: Column, what: str = "sum") -> Column:
    """Aggregate: the 64-bit sum of ``values``; null when there are none.

    A total outside the 64-bit range fails the query instead of wrapping. It is summed in 38 digits,
    so whether it fits never depends on the order of the rows.
    """
    total = F.sum(values.cast("decimal(28,0)"))
    fits = total.between(F.lit(-2 ** 63).cast("decimal(38,0)"), F.lit(2 ** 63 - 1).cast("decimal(38,0)"))
    return F.when(~fits, F.raise_error(F.lit(f"{what} overflows a 64-bit integer"))).otherwise(total.cast("bigint"))


def truncated_mean(values: Column, truncate: bool = True) -> Column:
    """Aggregate: sum divided by count, truncated toward zero, as a double; null if none.

    ``div`` is Spark's integral division, which truncates toward zero (-5 div 2
    is -2). With ``truncate=False`` this is the ordinary mean.
    """
    if not truncate:
        return F.avg(values.cast("double"))
    quotient = F.call_function("div", checked_sum(values, "mean numerator"), F.count(values))
    return F.when(F.count(values) > 0, quotient.cast("double"))


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: Pearson's r over rows where both are non-null.

    Null for fewer than two pairs or a zero variance; clamped to [-1, 1] so
    rounding never leaves the range. A variance is zero exactly when all
    values are equal; that is tested on the values themselves, since the
    floating-point variance of a constant column need not come out as 0.
    """
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    varies = (F.min(F.when(both, x)) < F.max(F.when(both, x))) & (F.min(F.when(both, y)) < F.max(F.when(both, y)))
    r = F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
    # greatest and least skip nulls: keep r null where a variance is too small for a double.
    return F.when((F.count(xs) >= 2) & varies & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
