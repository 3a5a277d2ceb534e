"""Money comparisons at whole cents, so that ties do not depend on summation order."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def cents(amount: Column) -> Column:
    """The amount rounded to cents, as a decimal fit for ranking and ties."""
    return F.round(amount.cast("decimal(38,6)"), 2)


def two_decimals(amount: Column) -> Column:
    """Text with exactly two decimals and no grouping, rounded half-up at the cent."""
    return F.round(amount.cast("decimal(38,6)"), 2).cast("decimal(38,2)").cast("string")
