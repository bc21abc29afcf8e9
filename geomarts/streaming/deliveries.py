"""Streaming ingestion of delivered files, with marts and alerts that follow each batch.

The delivery log table is read with ``readStream``, and each micro-batch goes through three steps:

1. Its new deliveries are added to the stored log (see ``sources.delivery_log``). A delivery that is
   already there changes nothing, so a replayed batch does no harm.
2. Totals per cell or month are brought up to date by the records that came or went. They note which
   state of the log they stand for, so an interrupted step is made up for by the next one, and nothing
   is counted twice.
3. Marts and alerts are worked out again for those parts whose totals have changed.

Progress through the table is kept in the stream's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomarts.functions.coords import GRID_STEP, cell_label
from geomarts.functions.dates import event_date
from geomarts.operators import marts
from geomarts.operators.events import place_events, with_taxonomy
from geomarts.sources import deliveries as dv
from geomarts.sources.delivery_log import DeliveryLog
from geomarts.sources.parts import PartedTable
from geomarts.sources.tables import DELIVERY_SCHEMA, RAW_COLUMNS

# Cells are stored in bands of this many rows of the grid; bands far outside the globe share a part.
BAND_ROWS = 16
BANDS = 64
CATEGORY_PARTS = 16


def band(cell_i) -> Column:
    """Part that holds a row of cells."""
    return F.pmod(F.floor(F.col(cell_i) / BAND_ROWS), F.lit(BANDS)).cast("string")


def delivery_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int = 100) -> DataFrame:
    """Streaming DataFrame over Parquet delivery-log files of a folder, in arrival order."""
    return (
        spark.readStream.schema(DELIVERY_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def table_stream(spark: SparkSession, path: str) -> DataFrame:
    """Streaming DataFrame over the delivery log at ``path``, one Parquet file or a folder of them."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target)
    if status.isDirectory():
        return delivery_stream(spark, path)
    return delivery_stream(spark, target.getParent().toString(), file_glob=target.getName())


class Totals:
    """Sums over the current records of a log, in parts; a part without changes keeps its files.

    ``sums`` takes signed records and returns one row for each of ``keys``, where the first other
    column counts rows; ``part`` names the part that a row belongs to.
    """

    def __init__(self, log: DeliveryLog, name: str, keys: list[str], part: Column, sums: Callable[[DataFrame], DataFrame]):
        self.log, self.keys, self.part, self.sums = log, keys, part, sums
        self.table = PartedTable(log.table.store, "totals", name)

    def refresh(self) -> None:
        number = self.log.table.state()["number"]
        changes = self.log.changes(self.table.state().get("log", 0))
        if changes is None:
            return
        changed = self.sums(changes)
        values = [c for c in changed.columns if c not in self.keys]
        changed = changed.where(reduce(or_, [F.col(c) != 0 for c in values])).withColumn("part", self.part).checkpoint()
        parts = [row.part for row in changed.select("part").distinct().collect()]
        old = self.table.read(parts)
        both = changed if old is None else old.select(changed.columns).unionByName(changed)
        total = both.groupBy(*self.keys, "part").agg(*[F.sum(c).cast(changed.schema[c].dataType).alias(c) for c in values])
        if old is not None and not parts:
            self.table.note(log=number)
        else:
            self.table.replace(total.where(F.col(values[0]) != 0), parts, log=number)


class Mart:
    """A table worked out from totals, part by part; ``finish`` keeps the column ``part``."""

    def __init__(self, totals: Totals, name: str, finish: Callable[[DataFrame], DataFrame]):
        self.totals, self.finish = totals, finish
        self.table = PartedTable(totals.log.table.store, "marts", name)

    def refresh(self) -> None:
        self.totals.refresh()
        now, state = self.totals.table.state(), self.table.state()
        known = state.get("sources", {})
        stale = [part for part in now["parts"].keys() | known.keys() if now["parts"].get(part) != known.get(part)]
        if now["number"] and (stale or not state["number"]):
            rows = self.finish(self.totals.table.read(stale))
            self.table.replace(self.announce(rows, stale, now["number"]), stale, sources=now["parts"])

    def announce(self, rows: DataFrame, parts: list[str], number: int) -> DataFrame:
        """Called with the new rows of ``parts`` before they are stored."""
        return rows

    def read(self) -> DataFrame:
        return self.table.read().drop("part")


def region_counts(log: DeliveryLog, taxonomy: DataFrame) -> Totals:
    """Events per cell, in all and by group."""

    def sums(signed: DataFrame) -> DataFrame:
        sign, group = F.col("sign"), F.col("category_group")
        of_group = lambda name: F.sum(F.when(group == name, sign).otherwise(F.lit(0))).cast("long").alias(f"{name}_count")
        return place_events(signed, taxonomy, keep=("sign",)).groupBy("cell_i", "cell_j").agg(
            F.sum(sign).cast("long").alias("total_count"), of_group("hazard"), of_group("landmark"), of_group("anomaly")
        )

    return Totals(log, "region_counts", ["cell_i", "cell_j"], band("cell_i"), sums)


def region_comparison(log: DeliveryLog, taxonomy: DataFrame) -> Mart:
    return Mart(
        region_counts(log, taxonomy), "region_comparison", lambda counts: marts.finish_region_comparison(counts, keep=("part",))
    )


def geo_heatmap(log: DeliveryLog, taxonomy: DataFrame) -> Mart:
    def sums(signed: DataFrame) -> DataFrame:
        sign = F.col("sign")
        return place_events(signed, taxonomy, keep=("sign",)).groupBy("cell_i", "cell_j", "category_group").agg(
            F.sum(sign).cast("long").alias("event_count"),
            F.sum(F.col("lat").cast(marts.COORD_DECIMAL) * sign).alias("lat_sum"),
            F.sum(F.col("lon").cast(marts.COORD_DECIMAL) * sign).alias("lon_sum"),
        )

    totals = Totals(log, "heatmap_sums", ["cell_i", "cell_j", "category_group"], band("cell_i"), sums)
    return Mart(totals, "geo_heatmap", lambda rows: marts.finish_geo_heatmap(rows, keep=("part",)))


def time_trends(log: DeliveryLog, taxonomy: DataFrame) -> Mart:
    """Monthly trends; all months of a category share a part, as each is compared with an earlier one."""

    def sums(signed: DataFrame) -> DataFrame:
        dated = signed.select("category", "sign", event_date("date").alias("day")).where("category is not null and day is not null")
        return with_taxonomy(dated, taxonomy).groupBy(
            F.year("day").alias("year"), F.month("day").alias("month"), F.col("category").alias("category_name"), "category_group"
        ).agg(F.sum("sign").cast("long").alias("event_count"))

    part = F.pmod(F.xxhash64("category_name"), F.lit(CATEGORY_PARTS)).cast("string")
    totals = Totals(log, "monthly_counts", ["year", "month", "category_name", "category_group"], part, sums)
    return Mart(totals, "time_trends", lambda counts: marts.with_year_over_year(counts, keep=("part",)))


class HotCellAlerts(Mart):
    """One alert for each cell whose running count reaches ``threshold``, with a feed of what changed.

    Counts run in order of delivery time, over the first good delivery of each file. The feed has one row
    for each alert that a batch raised, corrected or withdrew: region, change, alert_at and
    count_at_alert. An alert that stays as it is appears in it once, whatever stops or repeats a batch.
    """

    def __init__(self, log: DeliveryLog, taxonomy: DataFrame, threshold: int = 500):
        def sums(signed: DataFrame) -> DataFrame:
            places = place_events(signed, taxonomy, keep=("sign", "applied_at"))
            return places.groupBy("cell_i", "cell_j", "applied_at").agg(F.sum("sign").cast("long").alias("n"))

        totals = Totals(log, "cell_steps", ["cell_i", "cell_j", "applied_at"], band("cell_i"), sums)
        super().__init__(totals, f"hot_cells_{threshold}", lambda steps: first_steps_over(steps, threshold))
        self.feed = PartedTable(log.table.store, "alerts", f"hot_cells_{threshold}")

    def announce(self, rows: DataFrame, parts: list[str], number: int) -> DataFrame:
        new, old = rows.checkpoint(), self.table.read(parts)
        old = new.limit(0) if old is None else old
        pairs = old.alias("old").join(new.alias("new"), "region", "full_outer")
        pairs = pairs.where("not (old.alert_at <=> new.alert_at and old.count_at_alert <=> new.count_at_alert)")
        change = F.when(F.col("old.alert_at").isNull(), "raised").when(F.col("new.alert_at").isNull(), "withdrawn")
        changes = pairs.select("region", change.otherwise("corrected").alias("change"), "new.alert_at", "new.count_at_alert").checkpoint()
        # A step that is done again replaces what it has announced before.
        part = f"{number:08d}"
        if part in self.feed.state()["parts"] or not changes.isEmpty():
            self.feed.append(changes.withColumn("part", F.lit(part)), part, instead_of=[part])
        return new


def first_steps_over(steps: DataFrame, threshold: int, step: float = GRID_STEP) -> DataFrame:
    """region, alert_at, count_at_alert and part: where each cell's running count first reaches ``threshold``."""
    so_far = Window.partitionBy("cell_i", "cell_j").orderBy("applied_at").rowsBetween(Window.unboundedPreceding, 0)
    running = steps.withColumn("running", F.sum("n").over(so_far)).where(F.col("running") >= threshold)
    first = running.groupBy("cell_i", "cell_j", "part").agg(F.min(F.struct("applied_at", "running")).alias("first"))
    return first.select(
        cell_label("cell_i", "cell_j", step).alias("region"),
        F.col("first.applied_at").alias("alert_at"),
        F.col("first.running").alias("count_at_alert"),
        "part",
    )


def run_stream(stream: DataFrame, log: DeliveryLog, checkpoint: str, tables: list[Mart] = ()) -> None:
    """Take in everything available in ``stream`` and stop (restartable from ``checkpoint``)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.add(batch)
        for table in tables:
            table.refresh()

    # What the last run left undone, should no new batch come.
    for table in tables:
        table.refresh()
    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def dedup_records(log: DeliveryLog) -> DataFrame:
    """Each distinct record of the current deliveries once, with its first delivery and copies."""
    return log.rows().groupBy(*RAW_COLUMNS).agg(
        F.min("applied_at").alias("first_delivered_at"), F.count(F.lit(1)).alias("copies")
    )


def delivery_windows(
    stream: DataFrame, sink: str, checkpoint: str, window: str = "1 hour", watermark: str = "2 hours"
) -> None:
    """Records and deliveries per window of delivery time; windows close at the watermark and
    deliveries arriving after their window closed are dropped. Repeated log rows count once. Closed windows are appended
    to Parquet files under ``sink``."""
    decoded = (
        dv.decode_deliveries(stream)
        .withColumn("n_records", F.when(F.col("good"), F.size("records")).otherwise(F.lit(0)))
        .withColumn("event_time", F.col("delivered_at").cast("timestamp"))
    )
    counts = (
        decoded.withWatermark("event_time", watermark)
        .dropDuplicates(["file_name", "event_time"])
        .groupBy(F.window("event_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("deliveries"), F.sum("n_records").cast("long").alias("records"))
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "deliveries",
            "records",
        )
    )
    query = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
