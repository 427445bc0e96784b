"""Exact decimal arithmetic for amounts and quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def to_money(amount: Column) -> Column:
    """Round an amount half up to cents, returning null on overflow."""
    return amount.try_cast(MONEY)


def or_zero(amount: Column) -> Column:
    """Replace null with zero."""
    return F.coalesce(amount, F.lit(0))


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or zero if there are no non-null values."""
    return or_zero(F.sum(amount)).cast(MONEY_TOTAL)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def gross_revenue(quantity: Column, unit_price: Column) -> Column:
    """Return an order line's revenue before discount."""
    return to_money(quantity * unit_price)


def net_revenue(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """Return an order line's revenue after its line-level discount. Rounded once; may be negative."""
    return to_money(quantity * unit_price - or_zero(discount))
