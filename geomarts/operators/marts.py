"""The four marts: geo heatmap, region profile, region comparison and time trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.coords import GRID_STEP, cell_label
from geomarts.functions.dates import season
from geomarts.functions.numeric import exact_mean_rounded, percent
from geomarts.operators.events import ANOMALY, HAZARD, LANDMARK, dated_events, place_events

# Exact decimal type for coordinates: up to 7 integer digits and 10 decimals.
COORD_DECIMAL = "decimal(17,10)"


def geo_heatmap_from_places(places: DataFrame, step: float = GRID_STEP) -> DataFrame:
    agg = places.groupBy("cell_i", "cell_j", "category_group").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum(F.col("lat").cast(COORD_DECIMAL)).alias("_slat"),
        F.sum(F.col("lon").cast(COORD_DECIMAL)).alias("_slon"),
    )
    return agg.select(
        cell_label("cell_i", "cell_j", step).alias("geo_hash"),
        exact_mean_rounded("_slat", "event_count", 4).alias("latitude"),
        exact_mean_rounded("_slon", "event_count", 4).alias("longitude"),
        "category_group",
        "event_count",
    )


def geo_heatmap(raw: DataFrame, taxonomy: DataFrame, step: float = GRID_STEP) -> DataFrame:
    """Events and their centroid (mean over events, 4 places) per cell and category group."""
    return geo_heatmap_from_places(place_events(raw, taxonomy, step), step)


def region_profile_from_places(places: DataFrame, step: float = GRID_STEP, counted: bool = False) -> DataFrame:
    if counted:
        agg = places.select("cell_i", "cell_j", "category_group", "category", F.col("event_count").cast("long"))
    else:
        agg = places.groupBy("cell_i", "cell_j", "category_group", "category").agg(
            F.count(F.lit(1)).alias("event_count")
        )
    hazard = F.when(F.col("category_group") == HAZARD, F.col("event_count")).otherwise(F.lit(0)).cast("long")
    return agg.select(
        cell_label("cell_i", "cell_j", step).alias("region"),
        "category_group",
        F.col("category").alias("category_name"),
        "event_count",
        hazard.alias("hazard_count"),
        percent(hazard, F.col("event_count")).alias("risk_index"),
    )


def region_profile(raw: DataFrame, taxonomy: DataFrame, step: float = GRID_STEP) -> DataFrame:
    """Events per cell and category with the hazard count and hazard share (0 or 100)."""
    return region_profile_from_places(place_events(raw, taxonomy, step), step)


def region_counts(places: DataFrame) -> DataFrame:
    """Per cell index pair: total_count and the three group counts."""
    g = F.col("category_group")
    return places.groupBy("cell_i", "cell_j").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(g == HAZARD).alias("hazard_count"),
        F.count_if(g == LANDMARK).alias("landmark_count"),
        F.count_if(g == ANOMALY).alias("anomaly_count"),
    )


def finish_region_comparison(counts: DataFrame, step: float = GRID_STEP, keep: tuple = ()) -> DataFrame:
    """Labels and indices from per-cell counts (cell_i, cell_j, four counts), with the columns in ``keep``."""
    return counts.select(
        cell_label("cell_i", "cell_j", step).alias("region"),
        "total_count",
        "hazard_count",
        "landmark_count",
        "anomaly_count",
        percent("hazard_count", "total_count").alias("risk_index"),
        percent("landmark_count", "total_count").alias("tourism_index"),
        *keep,
    )


def region_comparison_from_places(places: DataFrame, step: float = GRID_STEP) -> DataFrame:
    return finish_region_comparison(region_counts(places), step)


def region_comparison(raw: DataFrame, taxonomy: DataFrame, step: float = GRID_STEP) -> DataFrame:
    """Per cell: counts by group, hazard share (risk_index) and landmark share (tourism_index).

    Events of group ``other`` count in total_count only.
    """
    return region_comparison_from_places(place_events(raw, taxonomy, step), step)


def cell_category_counts(places: DataFrame) -> DataFrame:
    """Per cell and category: event_count and exact decimal coordinate sums.

    The three place marts can all be derived from this small aggregate, so a warehouse
    build scans and parses the raw records once for all of them.
    """
    return places.groupBy("cell_i", "cell_j", "category", "category_group").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum(F.col("lat").cast(COORD_DECIMAL)).alias("lat_sum"),
        F.sum(F.col("lon").cast(COORD_DECIMAL)).alias("lon_sum"),
    )


def finish_geo_heatmap(sums: DataFrame, step: float = GRID_STEP, keep: tuple = ()) -> DataFrame:
    """Labels and centroids from one row per cell and group: event_count, lat_sum and lon_sum."""
    return sums.select(
        cell_label("cell_i", "cell_j", step).alias("geo_hash"),
        exact_mean_rounded("lat_sum", "event_count", 4).alias("latitude"),
        exact_mean_rounded("lon_sum", "event_count", 4).alias("longitude"),
        "category_group",
        "event_count",
        *keep,
    )


def geo_heatmap_from_counts(counts: DataFrame, step: float = GRID_STEP) -> DataFrame:
    agg = counts.groupBy("cell_i", "cell_j", "category_group").agg(
        F.sum("event_count").cast("long").alias("event_count"),
        F.sum("lat_sum").alias("lat_sum"),
        F.sum("lon_sum").alias("lon_sum"),
    )
    return finish_geo_heatmap(agg, step)


def region_profile_from_counts(counts: DataFrame, step: float = GRID_STEP) -> DataFrame:
    return region_profile_from_places(counts, step, counted=True)


def region_comparison_from_counts(counts: DataFrame, step: float = GRID_STEP) -> DataFrame:
    g = F.col("category_group")
    n = F.col("event_count")
    zero = F.lit(0).cast("long")
    agg = counts.groupBy("cell_i", "cell_j").agg(
        F.sum(n).cast("long").alias("total_count"),
        F.sum(F.when(g == HAZARD, n).otherwise(zero)).cast("long").alias("hazard_count"),
        F.sum(F.when(g == LANDMARK, n).otherwise(zero)).cast("long").alias("landmark_count"),
        F.sum(F.when(g == ANOMALY, n).otherwise(zero)).cast("long").alias("anomaly_count"),
    )
    return finish_region_comparison(agg, step)


def monthly_counts(dated: DataFrame) -> DataFrame:
    """Events per (year, month, category_name, category_group)."""
    return dated.groupBy("year", "month", F.col("category").alias("category_name"), "category_group").agg(
        F.count(F.lit(1)).alias("event_count")
    )


def with_year_over_year(counts: DataFrame, keep: tuple = ()) -> DataFrame:
    """Adds yoy_change_pct against the same month in the category's previous observed year.

    Gaps are skipped, not zero-filled. The window runs after aggregation, so each
    partition (month, category) holds at most one row per year.
    """
    w = Window.partitionBy("month", "category_name").orderBy("year")
    prev = F.lag("event_count").over(w)
    return counts.select(
        "year",
        "month",
        season("month").alias("season"),
        "category_name",
        "category_group",
        "event_count",
        percent(F.col("event_count") - prev, prev).alias("yoy_change_pct"),
        *keep,
    )


def time_trends(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Monthly events per category with the year-over-year change."""
    return with_year_over_year(monthly_counts(dated_events(raw, taxonomy)))
