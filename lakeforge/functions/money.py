"""Money arithmetic that gives the same answer whatever the row order.

Summing doubles depends on the order of addition, so two runs of one job over the same
data can differ in the last bits. Amounts carry two decimals, so they are summed as
decimals (exact, order-free) and the total converted to double once.

An amount that has no such decimal form (NaN, infinite, or beyond ``MONEY_LIMIT``) would
stop the whole job at the cast. A group that holds one gets the plain sum of its doubles
instead, and every other group keeps its exact total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Amounts must be smaller than this in magnitude (one quadrillion) to be summed as
# money; the margin below the decimal type's limit keeps rounding from overflowing.
MONEY_LIMIT = 1e15


def _column(amount: Column | str) -> Column:
    return F.col(amount) if isinstance(amount, str) else amount


def money_value(amount: Column | str) -> Column:
    """The amount as an exact decimal; null when it is null or not a finite money value."""
    col = _column(amount)
    return F.when(F.abs(col) < MONEY_LIMIT, col).cast(MONEY)


def not_money(amount: Column | str) -> Column:
    """True for a present amount that is NaN, infinite or out of range (NaN compares
    above every number, so it fails the range test)."""
    col = _column(amount)
    return col.isNotNull() & ~F.coalesce(F.abs(col) < MONEY_LIMIT, F.lit(False))


def exact_sum(amount: Column | str) -> Column:
    """Sum of two-decimal amounts, exact; null when every amount is null.

    A group with an amount that has no decimal form gets the sum of its doubles.
    """
    exact = F.sum(money_value(amount)).cast("double")
    return F.when(F.max(not_money(amount).cast("int")) > 0, F.sum(_column(amount))).otherwise(exact)
