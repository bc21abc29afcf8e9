"""Source tables and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The six fields of a source record, in load order. All are text in the raw layer.
RAW_COLUMNS = ("category", "latitude", "longitude", "name", "description", "date")

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

TAXONOMY_SCHEMA = T.StructType(
    [
        T.StructField("category_name", T.StringType(), False),
        T.StructField("category_group", T.StringType(), False),
        T.StructField("source_authority", T.StringType(), False),
    ]
)

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("delivered_at", T.TimestampNTZType(), False),
        T.StructField("payload", T.StringType(), False),
    ]
)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of a source folder (``<source_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def place_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records: six nullable text columns, one row per source record, no key."""
    return read_table(spark, source_dir, "place_records").select(*RAW_COLUMNS)


def category_taxonomy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known categories with their group and source authority."""
    return read_table(spark, source_dir, "category_taxonomy").select(
        "category_name", "category_group", "source_authority"
    )


def record_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing log of delivered export files: file_name, delivered_at, payload."""
    return read_table(spark, source_dir, "record_files").select("file_name", "delivered_at", "payload")
