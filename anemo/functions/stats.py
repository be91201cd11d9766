"""Helpers for aggregates that skip null and NaN values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(c: Column | str) -> Column:
    """The value, or null where it is NaN: aggregates then skip it (infinities take part)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def finite(c: Column | str) -> Column:
    """True when the value is neither null, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(finite(c), c)
