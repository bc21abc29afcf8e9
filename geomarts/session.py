"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Session setting that names the warehouse root; defaults to a folder under the checkpoint dir.
WAREHOUSE_CONF = "spark.geomarts.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "geomarts", **conf) -> SparkSession:
    """SparkSession with adaptive execution on and the UI off.

    Extra ``conf`` items are applied as given (dots written as underscores are not rewritten).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables, checkpoints and stream state of this application.

    This is the folder the cluster names in ``spark.checkpoint.dir`` (or the one already
    set on the SparkContext). Only when neither is set and the master is local, a fresh
    temporary folder is made and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="geomarts-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the stored warehouse tables."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return work_dir(spark) + "/warehouse"
