"""Order item amounts computed from `quantity`, `unit_price` and `discount`. Each is null if any of its inputs is null.

There are two representations. Use decimals for amounts that are ranked or compared. Use *points*, whole hundredths
of a cent stored as a double, for totals that are only reported: they sum several times faster than wide decimals,
are exact up to 900 billion per total, and beyond that lose precision instead of overflowing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

_PRICE_CENTS = "rint(double(unit_price) * 100)"
_DISCOUNT_PERCENT = "rint(double(discount) * 100)"


def gross_amount() -> Column:
    return expr("quantity * unit_price")


def discount_amount() -> Column:
    return expr("quantity * unit_price * discount")


def net_amount() -> Column:
    return expr("quantity * unit_price * (1 - discount)")


def gross_points() -> Column:
    return expr(f"quantity * {_PRICE_CENTS} * 100")


def discount_points() -> Column:
    return expr(f"quantity * {_PRICE_CENTS} * {_DISCOUNT_PERCENT}")


def rate_points() -> Column:
    """Return the discount rate scaled to points."""
    return expr(f"{_DISCOUNT_PERCENT} * 100")


def from_points(points: Column) -> Column:
    return points / 10_000
