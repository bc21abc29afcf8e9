"""Staging, the three dimensions and the event fact."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.coords import GRID_STEP, cell_label, grid_index, parse_coordinate
from geomarts.functions.dates import event_date, season
from geomarts.functions.keys import surrogate_key
from geomarts.operators.events import with_taxonomy
from geomarts.sources.tables import RAW_COLUMNS


def stage(raw: DataFrame, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """The six raw columns unchanged plus loaded_at (given, or the query's current time)."""
    stamp = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    return raw.select(*RAW_COLUMNS, stamp.alias("loaded_at"))


def category_key(name) -> F.Column:
    return surrogate_key(name)


def location_key(lat, lon) -> F.Column:
    return surrogate_key(lat, lon)


def date_key(day) -> F.Column:
    return surrogate_key(day)


def dim_category(staged: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """One keyed row per observed category text (NULL once), with group and authority."""
    names = staged.select(F.col("category").alias("category_name")).distinct()
    return with_taxonomy(names, taxonomy, "category_name").select(
        category_key("category_name").alias("category_id"),
        "category_name",
        "category_group",
        "source_authority",
    )


def dim_location(staged: DataFrame, step: float = GRID_STEP) -> DataFrame:
    """One keyed row per distinct parsed coordinate pair, with its grid cell label."""
    pairs = (
        staged.select(parse_coordinate("latitude").alias("latitude"), parse_coordinate("longitude").alias("longitude"))
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .distinct()
    )
    return pairs.select(
        location_key("latitude", "longitude").alias("location_id"),
        "latitude",
        "longitude",
        cell_label(grid_index("latitude", step), grid_index("longitude", step), step).alias("geo_hash"),
    )


def dim_date(staged: DataFrame) -> DataFrame:
    """One keyed row per distinct valid observed day with calendar parts and season."""
    days = staged.select(event_date("date").alias("full_date")).where(F.col("full_date").isNotNull()).distinct()
    return days.select(
        date_key("full_date").alias("date_id"),
        "full_date",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
        F.quarter("full_date").alias("quarter"),
        (F.dayofweek("full_date") - 1).alias("day_of_week"),
        season(F.month("full_date")).alias("season"),
    )


def fct_events(staged: DataFrame) -> DataFrame:
    """One row per raw record with nullable keys to the three dimensions.

    Keys are derived from the record itself with the same functions the dimensions use,
    so the fact needs no join and no shuffle. event_id covers category, parsed
    coordinates, name and the raw date text; it is not unique.
    """
    lat = parse_coordinate("latitude")
    lon = parse_coordinate("longitude")
    day = event_date("date")
    located = lat.isNotNull() & lon.isNotNull()
    return staged.select(
        surrogate_key("category", lat, lon, "name", "date").alias("event_id"),
        F.when(F.col("category").isNotNull(), category_key("category")).alias("category_id"),
        F.when(located, location_key(lat, lon)).alias("location_id"),
        F.when(day.isNotNull(), date_key(day)).alias("date_id"),
        F.col("name").alias("event_name"),
        F.col("description").alias("event_description"),
    )


def fct_events_by_join(staged: DataFrame, dim_cat: DataFrame, dim_loc: DataFrame, dim_day: DataFrame) -> DataFrame:
    """The fact built by looking keys up in given dimensions (left joins).

    Use this form when the dimensions come from elsewhere; with dimensions built from the
    same records it equals ``fct_events``. The location dimension grows with the data, so
    its join is left to Spark's size-checked strategy choice rather than forced to broadcast.
    """
    lat = parse_coordinate("latitude")
    lon = parse_coordinate("longitude")
    ev = staged.select(
        "category", "name", "description", "date", lat.alias("_lat"), lon.alias("_lon"), event_date("date").alias("_day")
    )
    ev = ev.join(dim_cat.select("category_id", F.col("category_name").alias("_cn")), ev["category"] == F.col("_cn"), "left")
    ev = ev.join(
        dim_loc.select("location_id", F.col("latitude").alias("_dl"), F.col("longitude").alias("_dn")),
        (ev["_lat"] == F.col("_dl")) & (ev["_lon"] == F.col("_dn")),
        "left",
    )
    ev = ev.join(dim_day.select("date_id", F.col("full_date").alias("_fd")), ev["_day"] == F.col("_fd"), "left")
    return ev.select(
        surrogate_key("category", "_lat", "_lon", "name", "date").alias("event_id"),
        "category_id",
        "location_id",
        "date_id",
        F.col("name").alias("event_name"),
        F.col("description").alias("event_description"),
    )
