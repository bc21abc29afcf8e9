"""Text normalisation helpers.

Spark has no built-in Unicode normalisation or full case folding, so these two are small
vectorised pandas UDFs; everything else stays in Spark's own string functions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _nfc_key(value):
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).lower().split())


@F.pandas_udf(T.StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(_nfc_key, na_action="ignore")


def name_key(col) -> Column:
    """NFC, lower case, outer white space removed, inner white space runs made one space."""
    return _name_key(F.col(col) if isinstance(col, str) else col)


def fold(text: str) -> str:
    """NFC normalisation followed by full Unicode case folding."""
    return unicodedata.normalize("NFC", text).casefold()


@F.pandas_udf(T.StringType())
def _folded(values: pd.Series) -> pd.Series:
    return values.map(fold, na_action="ignore")


def folded(col) -> Column:
    """Column of ``fold`` applied to each value (NULL stays NULL)."""
    return _folded(F.col(col) if isinstance(col, str) else col)


def nfc_lower_trim(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).lower().strip()


@F.pandas_udf(T.StringType())
def _nfc_lower_trim(values: pd.Series) -> pd.Series:
    return values.map(nfc_lower_trim, na_action="ignore")


def normalised_name(col) -> Column:
    """NFC, lower case, surrounding white space removed."""
    return _nfc_lower_trim(F.col(col) if isinstance(col, str) else col)
