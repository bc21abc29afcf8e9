"""Typed views of raw records shared by the models and analyses.

These are the building blocks every mart starts from. Foreign keys and cells are pure
functions of a record, so the marts are computed straight from typed records with one
partial (map-side combined) aggregation each, instead of re-joining the fact with its
dimensions. The only join is with the category taxonomy, a small reference table that
Spark broadcasts after checking its size against ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.coords import GRID_STEP, grid_index, parse_coordinate
from geomarts.functions.dates import event_date

# Group and authority of a category missing from the taxonomy (NULL included).
OTHER_GROUP = "other"
UNKNOWN_AUTHORITY = "Unknown"

# The three named groups, in report order.
HAZARD, LANDMARK, ANOMALY = "hazard", "landmark", "anomaly"


def with_taxonomy(df: DataFrame, taxonomy: DataFrame, name_col: str = "category") -> DataFrame:
    """Adds category_group and source_authority by exact, case-sensitive name match."""
    tax = taxonomy.select(
        F.col("category_name").alias("_tax_name"),
        F.col("category_group").alias("_tax_group"),
        F.col("source_authority").alias("_tax_authority"),
    )
    joined = df.join(tax, df[name_col] == tax["_tax_name"], "left")
    return joined.withColumn("category_group", F.coalesce("_tax_group", F.lit(OTHER_GROUP))).withColumn(
        "source_authority", F.coalesce("_tax_authority", F.lit(UNKNOWN_AUTHORITY))
    ).drop("_tax_name", "_tax_group", "_tax_authority")


def typed(raw: DataFrame) -> DataFrame:
    """Raw rows plus lat, lon (parsed doubles or NULL) and event_date (date or NULL)."""
    return raw.withColumn("lat", parse_coordinate("latitude")).withColumn(
        "lon", parse_coordinate("longitude")
    ).withColumn("event_date", event_date("date"))


def place_events(raw: DataFrame, taxonomy: DataFrame, step: float = GRID_STEP, keep: tuple = ()) -> DataFrame:
    """Events that can be put on the map.

    Rows with a non-NULL category and both coordinates usable, repeats kept. Columns:
    category, lat, lon, any raw columns named in ``keep``, category_group,
    source_authority, cell_i and cell_j.
    """
    extra = [c for c in keep if c not in ("category", "lat", "lon")]
    located = raw.select(
        "category",
        parse_coordinate("latitude").alias("lat"),
        parse_coordinate("longitude").alias("lon"),
        *extra,
    ).where(F.col("category").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return (
        with_taxonomy(located, taxonomy)
        .withColumn("cell_i", grid_index("lat", step))
        .withColumn("cell_j", grid_index("lon", step))
    )


def dated_events(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Events with a non-NULL category and a valid date; location does not matter.

    Columns: category, category_group, event_date, year, month.
    """
    dated = (
        raw.select("category", "date")
        .where(F.col("category").isNotNull())
        .withColumn("event_date", event_date("date"))
        .where(F.col("event_date").isNotNull())
        .select("category", "event_date")
    )
    return with_taxonomy(dated, taxonomy).withColumn("year", F.year("event_date")).withColumn(
        "month", F.month("event_date")
    )
