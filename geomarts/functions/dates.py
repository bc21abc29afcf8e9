"""Event date validation and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly four, two and two digits. ``\z`` (not ``$``) so that a final newline does not match.
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Inclusive range of accepted years.
MIN_YEAR = 1000
MAX_YEAR = 2100

# Months of each meteorological season, northern-hemisphere naming.
SEASON_MONTHS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}

# Display order of seasons.
SEASON_RANK = {"winter": 1, "spring": 2, "summer": 3, "autumn": 4}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_date_shaped(text) -> Column:
    return _col(text).rlike(DATE_SHAPE)


def event_date(text, min_year: int = MIN_YEAR, max_year: int = MAX_YEAR) -> Column:
    """Date of an event text, or NULL.

    Only an exact ``YYYY-MM-DD`` text that names a real calendar day with a year in
    ``[min_year, max_year]`` is a date; timestamps, bare years and padded text are not.
    """
    t = _col(text)
    year = F.substring(t, 1, 4).try_cast("int")
    return F.when(is_date_shaped(t) & year.between(min_year, max_year), t.try_cast("date"))


def season(month) -> Column:
    """Season name of a month number, ignoring the hemisphere."""
    m = _col(month)
    expr = None
    for name, months in SEASON_MONTHS.items():
        expr = (F.when if expr is None else expr.when)(m.isin(*months), F.lit(name))
    return expr


def season_rank(season_name) -> Column:
    s = _col(season_name)
    expr = None
    for name, rank in SEASON_RANK.items():
        expr = (F.when if expr is None else expr.when)(s == name, F.lit(rank))
    return expr


def date_class(text, min_year: int = MIN_YEAR, max_year: int = MAX_YEAR) -> Column:
    """Shape class of a raw date text: null, empty, date, bad_date, datetime, year or other."""
    t = _col(text)
    return (
        F.when(t.isNull(), "null")
        .when(t == "", "empty")
        .when(event_date(t, min_year, max_year).isNotNull(), "date")
        .when(is_date_shaped(t), "bad_date")
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T](?s:.+)\z"), "datetime")
        .when(t.rlike(r"^[0-9]{4}\z"), "year")
        .otherwise("other")
    )
