"""Exact, order-independent money sums.

Summing doubles in whatever order the shuffle delivers them gives totals that differ
in the last bits from run to run, which makes strict threshold tests and rounding to
cents depend on partitioning. Every amount is therefore accumulated as
DECIMAL(38, 18): each double converts exactly (at its shortest decimal form), the
sum is exact and associative, so partial and final aggregation can run in any order,
and the total is converted back to DOUBLE (or rounded half up) once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Accumulator type: 20 integer digits and 18 fractional digits.
ACCUMULATOR = DecimalType(38, 18)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(amount) -> Column:
    """An amount as an exact decimal, ready to be summed."""
    return _col(amount).cast(ACCUMULATOR)


def exact_sum(amount) -> Column:
    """Exact DECIMAL sum of an amount column; NULL when every input is NULL."""
    return F.sum(exact(amount))


def to_money(total, digits: int | None = None) -> Column:
    """An exact decimal total as DOUBLE, optionally rounded half up to `digits` decimals."""
    t = _col(total)
    return (t if digits is None else F.round(t, digits)).cast("double")


def money_sum(amount) -> Column:
    """Exact sum of an amount column, as DOUBLE."""
    return to_money(exact_sum(amount))


def money_sum_rounded(amount, digits: int = 2) -> Column:
    """Exact sum rounded half up to `digits` decimals, as DOUBLE."""
    return to_money(exact_sum(amount), digits)
