"""Time analyses over dated events: rollups, running totals, moving averages, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.coords import GRID_STEP, cell_label, parse_coordinate
from geomarts.functions.dates import SEASON_MONTHS, event_date
from geomarts.functions.numeric import percent
from geomarts.operators.events import dated_events, place_events, with_taxonomy

# Rollup levels by the grouping id of rollup(year, category_group, category_name).
ROLLUP_LEVELS = {0: 0, 1: 1, 3: 2, 7: 3}


def category_year_rollup(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Dated event totals per (group, category, year), (group, year), (year) and overall.

    Events are first counted at the finest level, so the rollup expands only those counts.
    """
    fine = dated_events(raw, taxonomy).groupBy("year", "category_group", F.col("category").alias("category_name")).agg(
        F.count(F.lit(1)).alias("n")
    )
    rolled = fine.rollup("year", "category_group", "category_name").agg(
        F.sum("n").cast("long").alias("event_count"), F.grouping_id().alias("_gid")
    )
    level = F.create_map(*[F.lit(x) for kv in ROLLUP_LEVELS.items() for x in kv])[F.col("_gid")]
    return rolled.select("category_group", "category_name", "year", level.cast("int").alias("level"), "event_count")


def yearly_counts(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Dated events per (category_name, year)."""
    return dated_events(raw, taxonomy).groupBy(F.col("category").alias("category_name"), "year").agg(
        F.count(F.lit(1)).alias("event_count")
    )


def cumulative_counts_by_year(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per category and year with events: the year's count and the running total."""
    w = Window.partitionBy("category_name").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return yearly_counts(raw, taxonomy).select(
        "category_name",
        "year",
        F.col("event_count").alias("yearly_count"),
        F.sum("event_count").over(w).cast("long").alias("cumulative_count"),
    )


def annual_yoy_change(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Yearly counts per category with the change against the previous year that had events."""
    w = Window.partitionBy("category_name").orderBy("year")
    prev_n = F.lag("event_count").over(w)
    return yearly_counts(raw, taxonomy).select(
        "category_name",
        "year",
        "event_count",
        F.lag("year").over(w).alias("prev_year"),
        percent(F.col("event_count") - prev_n, prev_n).alias("yoy_change_pct"),
    )


def moving_average_monthly(raw: DataFrame, taxonomy: DataFrame, months: int = 12) -> DataFrame:
    """Gap-filled monthly counts per category with a trailing ``months``-month mean.

    Each category's months run from its first to its last dated month; the calendar is
    generated per category on the executors, then joined with the counts.
    """
    counts = (
        dated_events(raw, taxonomy)
        .groupBy(F.col("category").alias("category_name"), F.trunc("event_date", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spans = counts.groupBy("category_name").agg(F.min("month_start").alias("_lo"), F.max("month_start").alias("_hi"))
    calendar = spans.select(
        "category_name", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    filled = calendar.join(counts, ["category_name", "month_start"], "left").select(
        "category_name", "month_start", F.coalesce("n", F.lit(0)).cast("long").alias("event_count")
    )
    w = Window.partitionBy("category_name").orderBy("month_start").rowsBetween(-(months - 1), Window.currentRow)
    return filled.withColumn("avg_12m", F.avg("event_count").over(w))


def monthly_count_anomalies(trends: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Trend rows whose count is more than ``threshold`` population standard deviations
    from the category's mean for that calendar month."""
    w = Window.partitionBy("category_name", "month")
    scored = trends.select(
        "year",
        "month",
        "category_name",
        "event_count",
        F.avg("event_count").over(w).alias("mean_count"),
        F.stddev_pop("event_count").over(w).alias("_std"),
    )
    z = (F.col("event_count") - F.col("mean_count")) / F.col("_std")
    return (
        scored.where(F.col("_std") > 0)
        .withColumn("z_score", z)
        .where(F.abs(F.col("z_score")) > threshold)
        .drop("_std")
    )


def decade_counts_per_cell(raw: DataFrame, taxonomy: DataFrame, step: float = GRID_STEP) -> DataFrame:
    """Located, dated events per (cell, decade, group)."""
    places = place_events(raw, taxonomy, step, keep=("date",)).withColumn("_d", event_date("date"))
    dated = places.where(F.col("_d").isNotNull())
    agg = dated.groupBy(
        "cell_i", "cell_j", (F.floor(F.year("_d") / 10) * 10).cast("int").alias("decade"), "category_group"
    ).agg(F.count(F.lit(1)).alias("event_count"))
    return agg.select(cell_label("cell_i", "cell_j", step).alias("region"), "decade", "category_group", "event_count")


def hemisphere_season(month, latitude) -> F.Column:
    """Season of a month where it happened: southern seasons are shifted by six months."""
    shifted = F.when(latitude < 0, (month + 5) % 12 + 1).otherwise(month)
    expr = None
    for name, months in SEASON_MONTHS.items():
        expr = (F.when if expr is None else expr.when)(shifted.isin(*months), F.lit(name))
    return expr


def hemisphere_seasonality(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Events per (hemisphere, local season, group); needs a category, a latitude and a date."""
    rows = raw.select(
        "category", parse_coordinate("latitude").alias("lat"), event_date("date").alias("d")
    ).where(F.col("category").isNotNull() & F.col("lat").isNotNull() & F.col("d").isNotNull())
    rows = with_taxonomy(rows, taxonomy)
    return rows.groupBy(
        F.when(F.col("lat") < 0, "south").otherwise("north").alias("hemisphere"),
        hemisphere_season(F.month("d"), F.col("lat")).alias("season"),
        "category_group",
    ).agg(F.count(F.lit(1)).alias("event_count"))


def first_last_event_per_cell(raw: DataFrame, taxonomy: DataFrame, step: float = GRID_STEP) -> DataFrame:
    """Per (cell, category): events, dated events and the first and last valid date."""
    places = place_events(raw, taxonomy, step, keep=("date",)).withColumn("_d", event_date("date"))
    agg = places.groupBy("cell_i", "cell_j", "category").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("_d").alias("dated_events"),
        F.min("_d").alias("first_date"),
        F.max("_d").alias("last_date"),
    )
    return agg.select(
        cell_label("cell_i", "cell_j", step).alias("region"),
        F.col("category").alias("category_name"),
        "events",
        "dated_events",
        "first_date",
        "last_date",
    )


def monthly_count_forecast(trends: DataFrame, history_years: int = 5) -> DataFrame:
    """Next year's monthly counts per category: the mean count of the same month over the
    category's last ``history_years`` calendar years up to its latest year (missing
    months count as zero).
    """
    last = trends.groupBy("category_name").agg(F.max("year").alias("_last"))
    months = last.select("category_name", "_last", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    recent = trends.join(last, "category_name").where(F.col("year") > F.col("_last") - history_years)
    sums = recent.groupBy("category_name", "month").agg(F.sum("event_count").alias("_s"))
    return months.join(sums, ["category_name", "month"], "left").select(
        "category_name",
        (F.col("_last") + 1).cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        (F.coalesce("_s", F.lit(0)) / F.lit(float(history_years))).alias("forecast_count"),
        F.lit(history_years).alias("history_years"),
    )
