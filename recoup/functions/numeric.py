"""Exact rounding and integer arithmetic as Spark column expressions.

Money stays decimal until the last step. Ratios computed as doubles are reduced to
hundredths by ``sign(x) * floor(|x| * 100 + 0.5)`` rather than ``round``: the
result then depends only on the double itself, the same in any engine.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(23,2)"


def to_money(col: Column) -> Column:
    return col.cast(MONEY)


def cents(col: Column) -> Column:
    """Round a decimal half away from zero to two places (Spark rounds decimals HALF_UP)."""
    return F.round(col, 2).cast(MONEY)


def half_away_cents(col: Column) -> Column:
    """Round a double half away from zero to two places, as decimal(23,2)."""
    x = col.cast("double")
    hundredths = (F.signum(x) * F.floor(F.abs(x) * 100.0 + 0.5)).cast("decimal(23,0)")
    return (hundredths * F.lit(Decimal("0.01"))).cast(MONEY)


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero, exact for longs; NULL when b is 0."""
    a = a.cast("long")
    b = b.cast("long")
    return F.when(b == 0, F.lit(None).cast("long")).otherwise(
        F.call_function("div", a, b)
    )
