"""Arithmetic with explicit division semantics (ANSI mode raises on a zero divisor)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _double(c: Column) -> Column:
    return c.cast("double")


def ieee_divide(numerator: Column, divisor: Column) -> Column:
    """``numerator / divisor`` as IEEE doubles: x/0 is +Infinity, -Infinity or NaN."""
    n, d = _double(numerator), _double(divisor)
    inf = F.lit(float("inf"))
    # atan2(d, -1) is +pi for +0.0 and -pi for -0.0, which gives the sign of a zero divisor.
    divisor_positive = F.atan2(d, F.lit(-1.0)) > 0
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d != 0, n / d)
        .when(F.isnan(n) | (n == 0), F.lit(float("nan")))
        .when((n > 0) == divisor_positive, inf)
        .otherwise(-inf)
    )


def percent_change(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100``; NULL when either is NULL or previous is 0."""
    cur, prev = _double(current), _double(previous)
    return F.when(prev != 0, (cur - prev) / prev * 100.0)


def percent_change_ieee(current: Column, previous: Column) -> Column:
    """``(current - previous) / previous * 100`` with IEEE results for a zero divisor."""
    cur, prev = _double(current), _double(previous)
    return ieee_divide(cur - prev, prev) * 100.0
