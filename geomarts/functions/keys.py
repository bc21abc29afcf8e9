"""Opaque, stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _part(c) -> Column:
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.when(text.isNull(), F.lit("N")).otherwise(F.concat(F.lit("S"), F.octet_length(text).cast("string"), F.lit(":"), text))


def surrogate_key(*cols) -> Column:
    """MD5 of the parts, each written as ``S<byte length>:<text>`` or ``N`` for NULL.

    The length prefix makes the encoding injective, so two keys are equal exactly when
    all parts are equal (NULL equal to NULL). Doubles render as their shortest
    round-trip text and dates as ISO text, so keys are the same on every run.
    """
    return F.md5(F.concat(*[_part(c) for c in cols]))
