"""Report queries over the warehouse tables: what the dashboard pages show.

Each returns a DataFrame; filters, regrouping, ordering and limits are part of the plan,
so they run on the cluster before any result reaches the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.dates import season_rank

# Risk bands over a region's rounded risk_index: (lower bound exclusive, label), highest first.
RISK_BANDS = ((50, "High Risk (>50%)"), (20, "Medium Risk (20-50%)"))
LOW_RISK = "Low Risk (<20%)"


def category_breakdown(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Events per category with group and authority, largest first (ties by name)."""
    counts = fact.where(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("event_count")
    )
    return (
        counts.join(dim_category, "category_id", "inner")
        .select("category_name", "category_group", "source_authority", "event_count")
        .orderBy(F.desc("event_count"), "category_name")
    )


def group_totals(breakdown: DataFrame) -> DataFrame:
    """Events per category group, largest first (ties by group)."""
    return (
        breakdown.groupBy("category_group")
        .agg(F.sum("event_count").cast("long").alias("event_count"))
        .orderBy(F.desc("event_count"), "category_group")
    )


def heatmap_points(heatmap: DataFrame, group: str | None = None) -> DataFrame:
    """Heatmap rows with a positive count, optionally for one category group."""
    rows = heatmap.where(F.col("event_count") > 0)
    if group is not None:
        rows = rows.where(F.col("category_group") == F.lit(group))
    return rows.select("geo_hash", "latitude", "longitude", "category_group", "event_count")


def group_options(heatmap: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL groups among positive heatmap rows."""
    return (
        heatmap_points(heatmap)
        .select("category_group")
        .where(F.col("category_group").isNotNull())
        .distinct()
        .orderBy("category_group")
    )


def top_cells(heatmap: DataFrame, k: int = 20) -> DataFrame:
    """The k cell-and-group rows with most events, ties by geo_hash then group."""
    return heatmap_points(heatmap).orderBy(F.desc("event_count"), "geo_hash", "category_group").limit(k)


def trend_rows(trends: DataFrame, category: str | None = None) -> DataFrame:
    """Trend rows, optionally of one category; changes are those of the whole table."""
    if category is None:
        return trends
    return trends.where(F.col("category_name") == F.lit(category))


def category_options(trends: DataFrame) -> DataFrame:
    """Sorted distinct categories that have dated events."""
    return (
        trends.select("category_name").where(F.col("category_name").isNotNull()).distinct().orderBy("category_name")
    )


def annual_volume(trends: DataFrame, category: str | None = None, since: int = 1950) -> DataFrame:
    """Events per year and group from ``since`` on."""
    return (
        trend_rows(trends, category)
        .where(F.col("year") >= since)
        .groupBy("year", "category_group")
        .agg(F.sum("event_count").cast("long").alias("event_count"))
        .orderBy("year", "category_group")
    )


def seasonality(trends: DataFrame, category: str | None = None) -> DataFrame:
    """Events per season and group over all years, in season order."""
    return (
        trend_rows(trends, category)
        .groupBy("season", "category_group")
        .agg(F.sum("event_count").cast("long").alias("event_count"))
        .withColumn("sort_key", season_rank("season"))
        .orderBy("sort_key", "category_group")
    )


def yoy_changes(trends: DataFrame, category: str | None = None, since: int = 2000, k: int = 100) -> DataFrame:
    """The k most recent monthly changes since ``since`` (year desc, category, month)."""
    return (
        trend_rows(trends, category)
        .where(F.col("yoy_change_pct").isNotNull() & (F.col("year") >= since))
        .orderBy(F.desc("year"), "category_name", "month")
        .limit(k)
        .select("year", "category_name", "event_count", "yoy_change_pct")
    )


def top_regions(comparison: DataFrame, min_events: int = 10) -> DataFrame:
    """Cells with at least ``min_events`` events, largest first (ties by region)."""
    return comparison.where(F.col("total_count") >= min_events).orderBy(F.desc("total_count"), "region")


def risk_level(index) -> F.Column:
    c = F.col(index) if isinstance(index, str) else index
    expr = None
    for bound, label in RISK_BANDS:
        expr = (F.when if expr is None else expr.when)(c > bound, F.lit(label))
    return expr.otherwise(F.lit(LOW_RISK))


def risk_levels(regions: DataFrame) -> DataFrame:
    """Region rows with their risk band label."""
    return regions.withColumn("risk_level", risk_level("risk_index"))


def risk_distribution(levels: DataFrame) -> DataFrame:
    """Regions and events per risk band that occurs."""
    return levels.groupBy("risk_level").agg(
        F.count("region").alias("region_count"), F.sum("total_count").cast("long").alias("total_events")
    )
