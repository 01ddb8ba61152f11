"""Money expressions: line-amount repair and exact ratios.

Money is whole currency units in ``int`` columns. Ratios that are reported
with cents are computed in decimal arithmetic, rounding halves away from
zero, never through doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expected_sales(quantity: Column | str, price: Column | str) -> Column:
    return _col(quantity) * F.abs(_col(price))


def repaired_sales(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Quantity * |price| when raw sales is NULL, not positive, or inconsistent.

    A comparison with a NULL operand is not met, so positive sales stay when
    quantity or price is NULL.
    """
    s = _col(sales)
    expected = expected_sales(quantity, price)
    bad = s.isNull() | (s <= 0) | (s != expected)
    return F.when(bad, expected).otherwise(s)


def truncating_div(numerator: Column | str, denominator: Column | str) -> Column:
    """Integer division truncated toward zero (SQL ``div``); a zero divisor gives NULL."""
    return F.call_function("div", _col(numerator).cast("long"),
                           F.nullif(_col(denominator).cast("long"), F.lit(0)))


def repaired_price(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Raw sales / quantity (truncated toward zero) when price is NULL or not positive.

    Reads the raw sales, not the repaired one; a zero or NULL quantity gives NULL.
    """
    p = _col(price)
    bad = p.isNull() | (p <= 0)
    return F.when(bad, truncating_div(sales, quantity).cast("int")).otherwise(p)


def cents_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator rounded half away from zero to 2 places, as
    decimal(21,2); NULL on a zero or NULL divisor."""
    n = _col(numerator).cast("decimal(20,0)")
    d = F.nullif(_col(denominator), F.lit(0)).cast("decimal(20,0)")
    return F.round(n / d, 2).cast("decimal(21,2)")


def truncated_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator div denominator as decimal(21,2) (the cents are always zero)."""
    return truncating_div(numerator, denominator).cast("decimal(21,2)")
