"""Approximate and sampled summaries: sketches that trade exactness for one cheap pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.coords import GRID_STEP, cell_label, grid_index, parse_coordinate
from geomarts.functions.text import normalised_name
from geomarts.operators.events import place_events

# Events that look alike are numbered so many at a time.
DRAW_BLOCK = 10_000


def approx_distinct_locations_per_cell(raw: DataFrame, step: float = GRID_STEP) -> DataFrame:
    """Distinct coordinate pairs per cell.

    The count is exact: most cells hold few places, so a sketch for each cell and task would take far
    more room than the distinct places themselves.
    """
    pairs = raw.select(parse_coordinate("latitude").alias("lat"), parse_coordinate("longitude").alias("lon")).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )
    agg = pairs.distinct().groupBy(grid_index("lat", step).alias("i"), grid_index("lon", step).alias("j")).agg(
        F.count(F.lit(1)).alias("approx_locations")
    )
    return agg.select(cell_label("i", "j", step).alias("geo_hash"), "approx_locations")


def approx_cell_count_quantiles(region_comparison: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile and exact maximum of events per cell."""
    q = F.percentile_approx("total_count", [0.5, 0.9, 0.99], accuracy)
    return region_comparison.agg(q.alias("_q"), F.max("total_count").alias("max_count")).select(
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
        F.col("max_count").cast("long").alias("max_count"),
    )


def approx_distinct_names_per_category(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct normalised names per category."""
    named = raw.where(F.col("category").isNotNull() & F.col("name").isNotNull()).select("category", "name")
    per = named.groupBy("category", "name").agg(F.count(F.lit(1)).alias("_n"))
    return per.groupBy(F.col("category").alias("category_name")).agg(
        F.approx_count_distinct(normalised_name("name"), rsd).alias("approx_names")
    )


def stratified_map_sample(raw: DataFrame, taxonomy: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each place event kept with probability ``fraction``; every group keeps at least one row.

    Events that look alike on the map are counted, and each of them has a draw of its own: a hash of
    the seed, the event and its number among them. So the same seed gives the same sample however
    the input is stored or split. Groups whose draw kept nothing get their lowest-draw row.
    """
    alike = place_events(raw, taxonomy, keep=("name",)).groupBy("category_group", "category", "lat", "lon", "name").count()
    # Numbered in blocks, so that no list of numbers grows with the count.
    last = F.col("count") - 1
    blocks = alike.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(DRAW_BLOCK))))
    # The blocks of one event go to different tasks.
    blocks = blocks.repartition("lat", "lon", "name", "_from")
    places = blocks.withColumn("_n", F.explode(F.sequence("_from", F.least(last, F.col("_from") + DRAW_BLOCK - 1))))
    drawn = F.xxhash64(F.lit(seed), "category", "lat", "lon", "name", "_n")
    places = places.withColumn("_u", F.pmod(drawn, F.lit(1 << 30)) / float(1 << 30))
    cols = ["category_group", "category", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "name"]
    kept = places.where(F.col("_u") < fraction).select(*cols)
    fallback = (
        places.groupBy("category_group")
        .agg(
            F.count_if(F.col("_u") < fraction).alias("_kept"),
            F.min_by(F.struct("category", "lat", "lon", "name"), F.col("_u")).alias("_r"),
        )
        .where(F.col("_kept") == 0)
        .select("category_group", "_r.category", F.col("_r.lat").alias("latitude"), F.col("_r.lon").alias("longitude"), "_r.name")
    )
    return kept.unionByName(fallback)


def approx_top_cells(raw: DataFrame, taxonomy: DataFrame, k: int = 20, step: float = GRID_STEP) -> DataFrame:
    """The k busiest cells. Counts are combined map-side per cell, so the shuffle carries at
    most one partial count per cell per task and the result is exact."""
    counts = place_events(raw, taxonomy, step).groupBy("cell_i", "cell_j").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.desc("approx_count"), "cell_i", "cell_j").limit(k).select(
        cell_label("cell_i", "cell_j", step).alias("region"), "approx_count"
    )
