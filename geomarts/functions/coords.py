"""Coordinate parsing and the fixed-step latitude/longitude grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a coordinate text before parsing.
WHITESPACE = " \t\n\r\f\u000b"

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
# Spark's own string-to-double cast also accepts forms such as "1.0d", "0x1p3" and "inf",
# so the shape is checked first.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Parsed values at or beyond this magnitude are treated as unusable.
MAX_ABS_COORDINATE = 1e7

# Default grid step in degrees.
GRID_STEP = 0.2


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_coordinate(text) -> Column:
    """Text to double, or NULL when the text is not a usable coordinate.

    Surrounding white space is removed; the rest must be a decimal number. Non-finite
    values and values with magnitude of at least 1e7 give NULL. Negative zero becomes
    zero so that ``0`` and ``-0.0`` are one place. No latitude/longitude range is applied.
    """
    t = F.btrim(_col(text), F.lit(WHITESPACE))
    x = F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
    return F.when(F.abs(x) < F.lit(MAX_ABS_COORDINATE), x + F.lit(0.0))


def grid_index(coord, step: float = GRID_STEP) -> Column:
    """Index of the grid cell holding a coordinate: floor(coord / step) in double arithmetic."""
    return F.floor(_col(coord) / F.lit(float(step)))


def grid_label(index, step: float = GRID_STEP) -> Column:
    """South-west edge of a cell as shortest round-trip text of index*step, without a final '.0'."""
    edge = _col(index).cast("double") * F.lit(float(step))
    return F.regexp_replace(edge.cast("string"), r"\.0$", "")


def cell_label(i, j, step: float = GRID_STEP) -> Column:
    """Cell label ``lat:lon`` from the two cell indices, e.g. ``47.6:-120.80000000000001``."""
    return F.concat(grid_label(i, step), F.lit(":"), grid_label(j, step))
