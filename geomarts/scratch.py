"""Intermediate tables in the shared checkpoint folder, and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.session import work_dir

# Largest table that is sent whole to every executor; a larger one is joined by a shuffle.
BROADCAST_ROWS = 2_000_000
# Spark's setting to delete the shuffle files of a query when it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables that one run writes below a fresh folder of ``spark.checkpoint.dir``.

    A saved table cuts the lineage: a lost executor costs a reread, not a recomputation, and a
    plan that uses the table twice computes it once. Shuffle files are deleted as soon as the table
    that they led to is written, and the table itself by ``drop``.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{work_dir(spark)}/scratch-{uuid.uuid4().hex}"
        self._tables: dict[int, tuple[DataFrame, str]] = {}
        self._count = 0

    def path(self, name: str) -> str:
        """A new path for this run; each call gives another one."""
        self._count += 1
        return f"{self.root}/{self._count:03d}-{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        target = self.path(name)
        before = self.spark.conf.get(CLEAN_UP, "false")
        self.spark.conf.set(CLEAN_UP, "true")
        try:
            df.write.option("compression", "zstd").parquet(target)
        finally:
            self.spark.conf.set(CLEAN_UP, before)
        table = self.spark.read.schema(df.schema).parquet(target)
        self._tables[id(table)] = table, target
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that ``save`` returned and that nothing may read any more."""
        for table in tables:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._tables.pop(id(table))[1])
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def small_side(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint if it has at most BROADCAST_ROWS rows, else unchanged.

    ``df`` is counted, so it should be a saved table of a few narrow columns.
    """
    rows = df.count() if rows is None else rows
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df
