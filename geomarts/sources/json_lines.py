"""JSON Lines record files: the scalable form of the source export.

A folder of JSON Lines files is split across tasks by Spark (one file is never read by
one task for the whole folder), and the fixed six-field text schema means no inference
pass and no type drift between files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomarts.sources.tables import RAW_COLUMNS, RAW_SCHEMA


def read_json_lines(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Records of every JSON Lines file under ``path`` with the fixed raw schema.

    A malformed line fails the read, unless ``strict`` is off: then such lines are dropped.
    Keys outside the schema are ignored; a missing key or JSON null gives NULL.
    """
    return (
        spark.read.schema(RAW_SCHEMA)
        .option("mode", "FAILFAST" if strict else "DROPMALFORMED")
        .option("multiLine", "false")
        .option("encoding", "UTF-8")
        .json(path)
        .select(*RAW_COLUMNS)
    )


def write_json_lines(df: DataFrame, path: str, files: int) -> None:
    """Write records as ``files`` JSON Lines files (NULL fields are left out)."""
    df.select(*RAW_COLUMNS).repartition(files).write.mode("errorifexists").json(path)
