"""Exact decimal arithmetic on monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.schemas import TOTAL


def sum_amounts(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 when there are none."""
    return amount_or_zero(F.sum(amount))


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to the ``TOTAL`` type, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def average(revenue: Column, volume: Column) -> Column:
    """Return ``revenue / volume`` rounded to cents, ties away from zero; null unless volume > 0.

    Double rounding can be off by a cent, as happens with the 6 decimal places of ``avg``. This
    division keeps 15, which is safe below a trillion orders. For larger volumes, a slower path
    subtracts the remainder first, truncating the quotient to exactly three decimal places.
    """
    revenue = revenue.cast(TOTAL)
    volume = volume.cast("long")
    divisible_revenue = revenue - revenue % (volume * F.lit(Decimal("0.001")))
    return F.when(volume >= 10**12, (divisible_revenue / volume).cast(TOTAL)).when(
        volume > 0, (revenue / volume).cast(TOTAL)
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
