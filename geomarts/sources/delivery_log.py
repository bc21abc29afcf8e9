"""The stored log of deliveries: each is decoded once, and the current ones make up the raw table.

A batch adds one part with its new deliveries and leaves all others alone, so the work follows the size
of the batch. Which deliveries are current is read from the log's narrow columns. Bad deliveries stay
in the log with their payload, in quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.sources.deliveries import decode_payloads, explode_records
from geomarts.sources.parts import PartedTable, small_side
from geomarts.sources.store import TableStore
from geomarts.sources.tables import RAW_COLUMNS

# With more parts than this, the smaller ones are merged.
MOST_PARTS = 16
KEY = ["file_name", "delivered_at"]


class DeliveryLog:
    """Log of all deliveries seen; ``keep`` says which good one of a file counts: the latest or the first.

    Columns: file_name, delivered_at, good, kept (whether it counted when it came), records (if kept),
    payload (if bad).
    """

    def __init__(self, store: TableStore, keep: str = "latest"):
        self.table = PartedTable(store, "raw", "deliveries")
        self.latest = keep == "latest"

    def _chosen(self, index: DataFrame) -> DataFrame:
        """file_name and delivered_at of the delivery that counts, for each file with a good one."""
        best = F.max("delivered_at") if self.latest else F.min("delivered_at")
        return index.where("kept").groupBy("file_name").agg(best.alias("delivered_at"))

    def add(self, batch: DataFrame) -> bool:
        """Take in the deliveries of a batch that are not in the log yet; False if there are none."""
        batch = batch.select(*KEY, "payload")
        index = self.table.read()
        if index is not None:
            new = batch.select(*KEY).distinct().join(index.select(*KEY), KEY, "left_anti").checkpoint()
            if new.isEmpty():
                return False
            batch = batch.join(small_side(new), KEY, "left_semi")
        decoded = batch.select(*KEY, "payload", decode_payloads("payload").alias("decoded")).select(
            *KEY, "decoded.good", "decoded.records", F.when(~F.col("decoded.good"), F.col("payload")).alias("payload")
        )
        time = F.col("delivered_at")
        by_file = Window.partitionBy("file_name").orderBy(F.desc("good"), time.desc() if self.latest else time)
        ranked = decoded.select(
            "*", F.row_number().over(by_file).alias("place"), F.lag("delivered_at").over(by_file).alias("before")
        )
        # Repeated rows of one delivery stand side by side.
        once = ranked.where(~time.eqNullSafe(F.col("before")))
        kept = F.col("good") & (F.col("place") == 1)
        if index is not None:
            applied = self._chosen(index).withColumnRenamed("delivered_at", "applied")
            once = once.join(applied, "file_name", "left")
            newer = time > F.col("applied") if self.latest else time < F.col("applied")
            kept = kept & F.coalesce(newer, F.lit(True))
        rows = once.withColumn("kept", kept).select(
            *KEY, "good", "kept", F.when(F.col("kept"), F.col("records")).alias("records"), "payload", F.lit("").alias("part")
        )
        self._append(rows)
        return True

    def _append(self, rows: DataFrame) -> None:
        state = self.table.state()
        part = f"{state['number'] + 1:08d}"
        self.table.append(rows, part)
        parts = sorted(self.table.state()["parts"])
        if len(parts) > MOST_PARTS:
            self.compact(parts)

    def compact(self, parts: list[str]) -> None:
        """Merge parts into one, without the records of deliveries that have been replaced since.

        The largest part is left out until the others hold half as many rows, so that each row is
        rewritten a few times only, however many batches come.
        """
        sizes = {row.part: row["count"] for row in self.table.read(parts).groupBy("part").count().collect()}
        largest = max(sizes, key=sizes.get)
        if 3 * sizes[largest] > 2 * sum(sizes.values()):
            parts = [part for part in parts if part != largest]
        replaced = self._replaced().withColumn("replaced", F.lit(True))
        rows = self.table.read(parts).join(small_side(replaced), KEY, "left")
        rows = rows.withColumn("kept", F.col("kept") & F.col("replaced").isNull()).drop("replaced")
        rows = rows.withColumn("records", F.when(F.col("kept"), F.col("records")))
        self.table.append(rows.select(*self.table.read().columns), f"{self.table.state()['number'] + 1:08d}", instead_of=parts)

    def _replaced(self) -> DataFrame:
        """Deliveries with records that no longer count."""
        index = self.table.read().where("kept").select(*KEY)
        return index.join(self._chosen(self.table.read()), KEY, "left_anti").checkpoint()

    def current(self) -> DataFrame:
        """Deliveries that count: file_name, delivered_at, records."""
        # Only the few replaced ones are looked up, so the records themselves are not shuffled.
        rows = self.table.read().where("kept").select(*KEY, "records")
        return rows.join(small_side(self._replaced()), KEY, "left_anti")

    def rows(self) -> DataFrame:
        """The raw table: file_name, the six texts and applied_at."""
        return explode_records(self.current())

    def quarantined(self) -> DataFrame:
        """Bad deliveries with their payload."""
        return self.table.read().where(~F.col("good")).select(*KEY, "payload")

    def changes(self, since: int) -> DataFrame | None:
        """Records that came (sign 1) or went (-1) after commit ``since``; None if the log has not changed.

        Columns: the six texts, applied_at and sign. Only parts with such records are read in full.
        """
        before, now = self.table.state(since), self.table.state()
        if before["number"] == now["number"]:
            return None
        added = now["parts"].keys() - before["parts"].keys()
        if not before["number"]:
            return _signed(self.current(), 1)
        touched = self.table.read(added).select("file_name").distinct()
        old_index = self.table.read(number=since)
        old = self._chosen(old_index).join(touched, "file_name", "left_semi")
        new = self._chosen(self.table.read()).join(touched, "file_name", "left_semi")
        gone = old.join(new, KEY, "left_anti").checkpoint()
        come = small_side(new.join(old, KEY, "left_anti").checkpoint())
        parts = old_index.where("kept").select(*KEY, "part").join(gone, KEY, "left_semi").select("part").distinct()
        lost = self.table.read([row.part for row in parts.collect()], number=since).where("kept").join(small_side(gone), KEY, "left_semi")
        found = self.table.read(added).where("kept").join(come, KEY, "left_semi")
        return _signed(lost, -1).unionByName(_signed(found, 1))


def _signed(deliveries: DataFrame, sign: int) -> DataFrame:
    return explode_records(deliveries).select(*RAW_COLUMNS, "applied_at", F.lit(sign).alias("sign"))
