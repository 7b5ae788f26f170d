"""Money expressions: prices and amounts are decimal(18,4) so sums are exact and order-free."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(value: Column) -> Column:
    """A price or amount rounded half-even to 4 places as decimal(18,4).

    The double is first widened to an 18-place decimal (exact for its shortest decimal form), so
    the half-even rounding sees the value as written, not its binary approximation.
    """
    return F.bround(value.cast("decimal(38,18)"), 4).cast("decimal(18,4)")


def line_amount(quantity: Column, price: Column) -> Column:
    """Quantity times a decimal(18,4) price; exact at 4 places."""
    return (quantity.cast("decimal(10,0)") * price).cast("decimal(18,4)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when either is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def pct(numerator: Column, denominator: Column, places: int) -> Column:
    """100 × numerator / denominator, rounded half-even to ``places``.

    Multiplying first keeps a tie such as 23 of 80 (28.75) exact, so it rounds to the even digit.
    """
    return F.bround(ratio(F.lit(100) * numerator, denominator), places)
