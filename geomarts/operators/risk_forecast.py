"""Hazard events that each region should expect in a decade.

Most regions have had few events, so repeating a region's last decade repeats its luck. Regions with a
like last decade are taken together, and what followed for them on average corrects the repeated count.
The correction is the fuller, the more regions it rests on: the few busiest regions keep their own count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.functions.coords import cell_label, grid_index

DECADE = 10
# Counts up to this one have a class of their own; larger ones share one with up to twice as many.
SINGLE = 8
# Regions at which a correction is applied by half.
HALF_TRUSTED = 100


def decade_counts(hazards: DataFrame, start: int) -> DataFrame:
    """region, history (records before ``start``), last (of the ten years before it) and following (from it on)."""
    year = F.year("event_date")
    counts = hazards.groupBy(grid_index("lat").alias("cell_i"), grid_index("lon").alias("cell_j")).agg(
        F.count_if(year < start).alias("history"),
        F.count_if(year.between(start - DECADE, start - 1)).alias("last"),
        F.count_if(year.between(start, start + DECADE - 1)).alias("following"),
    )
    return counts.select(cell_label("cell_i", "cell_j").alias("region"), "history", "last", "following").where("history > 0")


def _class(last: str) -> Column:
    count = F.col(last)
    return F.when(count <= SINGLE, count).otherwise(SINGLE + F.floor(F.log2(count))).cast("int")


def train(counts: DataFrame) -> DataFrame:
    """correction for each class of regions (like), from decades whose following one is known."""
    change = F.avg(F.col("following") - F.col("last"))
    trust = F.count("*") / (F.count("*") + HALF_TRUSTED)
    return counts.groupBy(_class("last").alias("like")).agg((change * trust).alias("correction"))


def estimate(counts: DataFrame, model: DataFrame) -> DataFrame:
    """The counts with the estimate for the following decade, from what is known before it."""
    known = counts.withColumn("like", _class("last")).join(model, "like", "left")
    return known.withColumn("estimate", F.greatest(F.lit(0.0), F.col("last") + F.coalesce("correction", F.lit(0.0)))).drop("like", "correction")


def held_out_error(forecast: DataFrame) -> DataFrame:
    """Sums of squared errors: of the estimates, of repeating the last decade, and of its mean for all regions."""
    actual, last = F.col("actual_count").cast("double"), F.col("last_count").cast("double")
    sums = forecast.agg(
        F.count("*").alias("regions"),
        F.sum((F.col("expected_count") - actual) ** 2).alias("estimated"),
        F.sum((last - actual) ** 2).alias("repeated"),
        F.avg(last).alias("mean_last"),
        F.sum(actual).alias("total"),
        F.sum(actual * actual).alias("squares"),
    )
    of_mean = F.col("squares") - 2 * F.col("mean_last") * F.col("total") + F.col("regions") * F.col("mean_last") ** 2
    return sums.select("regions", "estimated", "repeated", of_mean.alias("mean_for_all"))
