"""Sales measures. Money is summed as decimals, so results are independent of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import TOTAL_TYPE

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def coalesce_money(amount: Column | str) -> Column:
    """Cast an amount to `TOTAL_TYPE`, replacing null with zero."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean(amount: Column | str) -> Column:
    """Return the mean without the rounding to six places that `avg` applies to decimals."""
    return safe_divide(F.sum(amount), F.count(amount))


def sum_counts(counts: Column | str) -> Column:
    """Sum partial counts, returning zero for empty input."""
    return F.coalesce(F.sum(counts), F.lit(0))
