"""Exact rounding helpers.

Shares and averages are rounded half away from zero in integer or decimal arithmetic,
never in binary floating point, so 23/160 is 14.38 and not 14.37.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a, b) -> Column:
    """Integral division (SQL ``div``) of two integer or decimal columns, exact."""
    return F.call_function("div", _col(a), _col(b))


def percent(part, whole, places: int = 2) -> Column:
    """100 * part / whole rounded half away from zero to ``places`` decimals, as double.

    NULL when whole is NULL or not positive. Computed in integers, then divided once by a
    power of ten, which gives the double nearest to the exact decimal result.
    """
    p = _col(part).cast("long")
    w = _col(whole).cast("long")
    scale = 10**places
    q = int_div(F.abs(p) * F.lit(200 * scale) + w, w * F.lit(2))
    return F.when(w > 0, F.signum(p) * q / F.lit(float(scale)))


def exact_mean_rounded(total, count, places: int = 4) -> Column:
    """total / count rounded half away from zero to ``places`` decimals, as double.

    ``total`` must be an exact decimal sum; ``count`` a positive integer.
    """
    s = _col(total)
    n = _col(count).cast("decimal(20,0)")
    scale = 10**places
    q = int_div(F.abs(s) * F.lit(2 * scale) + n, n * F.lit(2))
    return F.signum(s) * q / F.lit(float(scale))
