"""Exact decimal arithmetic for shares, growth rates and ratios.

Percentages are computed on decimals and rounded half away from zero to two
places, then returned as double. Doing the division in floating point would
round some halfway cases the other way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_COUNT = "decimal(20,0)"
_HUNDRED = "decimal(3,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` rounded to 2 places; null when ``whole`` is 0 or null."""
    num = _c(part).cast(_COUNT) * F.lit(100).cast(_HUNDRED)
    return F.round(F.try_divide(num, F.nullif(_c(whole).cast(_COUNT), F.lit(0))), 2).cast("double")


def growth_percent(current: Column | str, previous: Column | str) -> Column:
    """Percent change from ``previous`` to ``current``, rounded to 2 places.

    Null when ``previous`` is null or 0.
    """
    prev = _c(previous).cast(_COUNT)
    change = (_c(current).cast(_COUNT) - prev) * F.lit(100).cast(_HUNDRED)
    return F.round(F.try_divide(change, F.nullif(prev, F.lit(0))), 2).cast("double")


def ratio_2dp(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` on decimals, rounded to 2 places."""
    return F.round(
        F.try_divide(_c(numerator).cast(_COUNT), F.nullif(_c(denominator).cast(_COUNT), F.lit(0))), 2
    ).cast("double")
