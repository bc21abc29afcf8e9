"""Reports over the delivery log of export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.coords import cell_label
from geomarts.operators.events import ANOMALY, HAZARD, LANDMARK, place_events
from geomarts.sources import deliveries as dv
from geomarts.sources.tables import RAW_COLUMNS

# Export day of a file is this date plus the number written after "/d" in its name.
EXPORT_EPOCH = "2024-01-01"


def bad_deliveries(decoded: DataFrame) -> DataFrame:
    """Bad deliveries with whether a later good delivery of the same file superseded them."""
    log = dv.delivery_log(decoded)
    latest_good = log.where(F.col("good")).groupBy("file_name").agg(F.max("delivered_at").alias("_good_at"))
    return (
        log.where(~F.col("good"))
        .join(latest_good, "file_name", "left")
        .select(
            "file_name",
            "delivered_at",
            F.coalesce(F.col("_good_at") > F.col("delivered_at"), F.lit(False)).alias("superseded"),
        )
    )


def file_delivery_audit(decoded: DataFrame) -> DataFrame:
    """Per file: log rows, deliveries, first and last delivery, whether the latest is good, records."""
    good_at = F.when(F.col("good"), F.col("delivered_at"))
    return decoded.select(
        "file_name", "delivered_at", "good", F.when(F.col("good"), F.size("records")).alias("n")
    ).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.count_distinct("delivered_at").alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.max_by("good", "delivered_at").alias("latest_good"),
        F.coalesce(F.max_by("n", good_at), F.lit(0)).cast("long").alias("records"),
    )


def export_day_number(file_name) -> F.Column:
    """Digits that follow the first '/d' of a name up to the next '/', as int, or NULL."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    pos = F.instr(name, "/d")
    rest = F.substring(name, pos + 2, F.lit(1 << 30))
    digits = F.regexp_extract(rest, r"^([0-9]+)(/|$)", 1)
    return F.when((pos > 0) & (digits != ""), digits.try_cast("int"))


def late_files(files: DataFrame, min_delay_days: int = 1) -> DataFrame:
    """Files whose first delivery came at least ``min_delay_days`` after their export day."""
    firsts = files.groupBy("file_name").agg(F.min("delivered_at").alias("first_delivered_at"))
    n = export_day_number("file_name")
    with_day = firsts.withColumn("_n", n).where(F.col("_n").isNotNull())
    export_date = F.date_add(F.lit(EXPORT_EPOCH).cast("date"), F.col("_n"))
    return (
        with_day.select("file_name", export_date.alias("export_date"), "first_delivered_at")
        .withColumn("delay_days", F.datediff(F.to_date("first_delivered_at"), F.col("export_date")))
        .where(F.col("delay_days") >= min_delay_days)
    )


def daily_delivery_counts(decoded: DataFrame) -> DataFrame:
    """Per arrival day: deliveries, bad deliveries and records in good deliveries."""
    log = dv.delivery_log(decoded)
    return log.groupBy(F.to_date("delivered_at").alias("delivery_date")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(~F.col("good")).alias("bad_deliveries"),
        F.coalesce(F.sum(F.when(F.col("good"), F.col("n_records"))), F.lit(0)).cast("long").alias("records"),
    )


def schema_drift(decoded: DataFrame) -> DataFrame:
    """Top-level keys of record objects in current deliveries: counts of objects and files."""
    objects = dv.explode_records(dv.current_deliveries(decoded), keep_keys=True)
    keys = objects.select("file_name", F.explode("keys").alias("key_name"))
    return keys.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("objects_with_key"),
        F.count_distinct("file_name").alias("files_with_key"),
    ).withColumn("expected", F.col("key_name").isin(*RAW_COLUMNS))


def _comings_and_goings(decoded: DataFrame) -> DataFrame:
    """Each record of a good delivery when it came (n = 1) and when the file's next one replaced it (n = -1).

    Columns: file_name, delivered_at, n and the six texts. No two deliveries are joined.
    """
    in_file = Window.partitionBy("file_name").orderBy("delivered_at")
    # Repeated log rows are one delivery.
    before = F.lag("delivered_at").over(in_file)
    log = decoded.where("good").withColumn("_before", before).where("_before is null or _before <> delivered_at")
    rows = log.withColumn("_next", F.lead("delivered_at").over(in_file)).select(
        "file_name", "delivered_at", "_next", F.explode("records").alias("_r")
    )
    signed = F.array(
        F.struct(F.col("delivered_at").alias("at"), F.lit(1).alias("n")), F.struct(F.col("_next").alias("at"), F.lit(-1).alias("n"))
    )
    counted = rows.select("file_name", *(F.col(f"_r.{c}").alias(c) for c in RAW_COLUMNS), F.explode(signed).alias("_s"))
    return counted.where("_s.at is not null").select("file_name", F.col("_s.at").alias("delivered_at"), F.col("_s.n").alias("n"), *RAW_COLUMNS)


def record_changes(decoded: DataFrame) -> DataFrame:
    """Records that each good delivery added to or removed from its file, with how many copies.

    What a correction leaves alone comes and goes at once, and so cancels out.
    """
    changes = _comings_and_goings(decoded).groupBy("file_name", "delivered_at", *RAW_COLUMNS).agg(F.sum("n").alias("_n")).where("_n <> 0")
    change = F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change")
    return changes.select("file_name", "delivered_at", change, *RAW_COLUMNS, F.abs("_n").alias("copies"))


def region_history(decoded: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Each region's event counts over time: region, valid_from, valid_to (excluded; NULL if still valid), counts.

    A row stands for the longest period without a change of its four counts. A region has no row while it
    has no events. Deliveries with one delivered_at take effect together.
    """
    places = place_events(_comings_and_goings(decoded), taxonomy, keep=("delivered_at", "n"))
    groups = {"total": F.lit(True)} | {name: F.col("category_group") == name for name in (HAZARD, LANDMARK, ANOMALY)}
    counts = [f"{name}_count" for name in groups]
    steps = places.groupBy("cell_i", "cell_j", "delivered_at").agg(
        *[F.sum(F.when(member, F.col("n")).otherwise(0)).cast("long").alias(f"{name}_count") for name, member in groups.items()]
    )
    steps = steps.where(" or ".join(f"{count} <> 0" for count in counts))
    in_cell = Window.partitionBy("cell_i", "cell_j").orderBy("delivered_at")
    so_far = in_cell.rowsBetween(Window.unboundedPreceding, 0)
    periods = steps.select(
        cell_label("cell_i", "cell_j").alias("region"),
        F.col("delivered_at").alias("valid_from"),
        F.lead("delivered_at").over(in_cell).alias("valid_to"),
        *[F.sum(count).over(so_far).alias(count) for count in counts],
    )
    return periods.where("total_count > 0")
