"""Audits of the raw record table: validation, profiling, shapes, duplicates and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.coords import DECIMAL_NUMBER, MAX_ABS_COORDINATE, WHITESPACE, parse_coordinate
from geomarts.functions.dates import date_class, event_date
from geomarts.functions.numeric import percent
from geomarts.functions.text import fold, folded, name_key
from geomarts.sources.tables import RAW_COLUMNS

# Input rules checked per raw record, in report order.
RULES = ("category_null", "category_unknown", "location_missing", "date_rejected")

# Rules that stop a strict build when any record breaks them.
STRICT_RULES = ("location_missing", "date_rejected")


def rule_violations(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Raw rows that break an input rule, one row per (record, rule), with the rule name."""
    names = taxonomy.select(F.col("category_name").alias("_known"))
    cat = F.col("category")
    joined = raw.join(names, cat == F.col("_known"), "left")
    located = parse_coordinate("latitude").isNotNull() & parse_coordinate("longitude").isNotNull()
    d = F.col("date")
    rejected = d.isNotNull() & (d != "") & event_date(d).isNull()
    rules = F.array(
        F.when(cat.isNull(), F.lit("category_null")),
        F.when(cat.isNotNull() & F.col("_known").isNull(), F.lit("category_unknown")),
        F.when(~located, F.lit("location_missing")),
        F.when(rejected, F.lit("date_rejected")),
    )
    return joined.select(*RAW_COLUMNS, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"))


def rule_counts(violations: DataFrame) -> DataFrame:
    """Failing rows per rule; every rule present, 0 allowed."""
    spark = violations.sparkSession
    rules = spark.createDataFrame([(r, i) for i, r in enumerate(RULES)], "rule string, _order int")
    counts = violations.groupBy("rule").agg(F.count(F.lit(1)).alias("failing_rows"))
    return (
        rules.join(counts, "rule", "left")
        .select("rule", F.coalesce("failing_rows", F.lit(0)).cast("long").alias("failing_rows"), "_order")
        .orderBy("_order")
        .drop("_order")
    )


def column_profile(raw: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Per column: nulls, empty, blank, distinct non-NULL values and longest value.

    Columns are unpivoted into (column, value) and counted per distinct value first, so
    repeated values are combined map-side before anything is shuffled.
    """
    pairs = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in columns])).alias("p")
    ).select("p.column_name", "p.v")
    per_value = pairs.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
    v, n = F.col("v"), F.col("n")
    zero = F.lit(0).cast("long")
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(v.isNull(), n).otherwise(zero)).cast("long").alias("null_count"),
        F.sum(F.when(v == "", n).otherwise(zero)).cast("long").alias("empty_count"),
        F.sum(F.when((v != "") & v.rlike(r"(?U)^\s+\z"), n).otherwise(zero)).cast("long").alias("blank_count"),
        F.count(v).alias("distinct_count"),
        F.max(F.length(v)).alias("max_length"),
    )


def date_format_audit(raw: DataFrame) -> DataFrame:
    """Rows per (category, date shape class)."""
    return raw.groupBy("category", date_class("date").alias("date_class")).agg(F.count(F.lit(1)).alias("rows"))


def coordinate_outcome(text, bound: float) -> F.Column:
    """How a coordinate text parses: null, empty, non_finite, unparsable, huge, out_of_range, valid."""
    t = F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(WHITESPACE))
    x = t.try_cast("double")
    return (
        F.when(t.isNull(), "null")
        .when(t == "", "empty")
        .when(t.rlike(r"(?i)^[+-]?(nan|inf|infinity)$"), "non_finite")
        .when(~t.rlike(DECIMAL_NUMBER), "unparsable")
        .when(F.abs(x) >= MAX_ABS_COORDINATE, "huge")
        .when(F.abs(x) > bound, "out_of_range")
        .otherwise("valid")
    )


def coordinate_parse_audit(raw: DataFrame) -> DataFrame:
    """Rows per (coordinate column, parse outcome)."""
    outcomes = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("latitude").alias("column_name"), coordinate_outcome("latitude", 90.0).alias("outcome")),
                F.struct(F.lit("longitude").alias("column_name"), coordinate_outcome("longitude", 180.0).alias("outcome")),
            )
        ).alias("o")
    ).select("o.column_name", "o.outcome")
    return outcomes.groupBy("column_name", "outcome").agg(F.count(F.lit(1)).alias("rows"))


def duplicate_records(raw: DataFrame) -> DataFrame:
    """Distinct raw rows that occur more than once, with their number of copies."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def duplicate_place_groups(raw: DataFrame) -> DataFrame:
    """Groups of records that look like one place (same category, name key, ~110 m position)
    but are not all identical rows: records and distinct raw variants per group."""
    lat = parse_coordinate("latitude")
    lon = parse_coordinate("longitude")
    rows = raw.where(F.col("category").isNotNull() & F.col("name").isNotNull()).select(
        *RAW_COLUMNS, F.round(lat, 3).alias("lat3"), F.round(lon, 3).alias("lon3")
    ).where(F.col("lat3").isNotNull() & F.col("lon3").isNotNull())
    per_variant = rows.groupBy("lat3", "lon3", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    keyed = per_variant.withColumn("name_key", name_key("name"))
    return (
        keyed.groupBy("category", "name_key", "lat3", "lon3")
        .agg(F.sum("n").cast("long").alias("records"), F.count(F.lit(1)).alias("variants"))
        .where(F.col("variants") > 1)
    )


def top_locations(raw: DataFrame, k: int = 20) -> DataFrame:
    """The k coordinate pairs with most rows, with distinct categories and share of located rows."""
    located = raw.select(
        "category", parse_coordinate("latitude").alias("latitude"), parse_coordinate("longitude").alias("longitude")
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    per_pair_cat = located.groupBy("latitude", "longitude", "category").agg(F.count(F.lit(1)).alias("n"))
    per_pair = per_pair_cat.groupBy("latitude", "longitude").agg(
        F.sum("n").cast("long").alias("records"), F.count("category").alias("categories")
    )
    total = per_pair.agg(F.sum("records")).scalar()
    return (
        per_pair.orderBy(F.desc("records"), "latitude", "longitude")
        .limit(k)
        .select("latitude", "longitude", "records", "categories", percent("records", total).alias("share_pct"))
    )


def shared_location_categories(raw: DataFrame) -> DataFrame:
    """Pairs of categories with the number of exact places where both occur.

    Places are first reduced to their distinct categories, so each place contributes at
    most (number of categories)^2 / 2 pairs whatever its row count.
    """
    occ = (
        raw.where(F.col("category").isNotNull())
        .select(
            F.col("category"), parse_coordinate("latitude").alias("lat"), parse_coordinate("longitude").alias("lon")
        )
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .distinct()
    )
    a = occ.select(F.col("lat"), F.col("lon"), F.col("category").alias("category_a"))
    b = occ.select(F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), F.col("category").alias("category_b"))
    pairs = a.join(
        b, (a["lat"] == b["lat_b"]) & (a["lon"] == b["lon_b"]) & (a["category_a"] < b["category_b"]), "inner"
    )
    return pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("shared_places"))


def search_by_name(raw: DataFrame, term: str) -> DataFrame:
    """Rows whose name contains ``term`` after NFC and full case folding (term stripped)."""
    needle = fold(term.strip())
    return raw.where(F.col("name").isNotNull() & F.contains(folded("name"), F.lit(needle))).select(
        "category", "name", "latitude", "longitude", "date"
    )
