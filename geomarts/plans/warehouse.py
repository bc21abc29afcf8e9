"""The warehouse build: load raw, then rebuild staging, dimensions, fact and marts.

Dependency order::

    raw -> staged (view) -> dim_category, dim_location, dim_date -> fct_events
                         -> cell_category_counts -> geo_heatmap, region_profile, region_comparison
                         -> time_trends

Every stored table is published atomically through the table store, with a fingerprint
of its inputs. A build ends by committing a manifest that names the exact version of
every table, so readers that open the warehouse through the manifest always see one
consistent build. With ``resume=True`` tables whose fingerprint is unchanged are kept,
so a build that stopped part-way continues where it stopped and ends with the same
tables as an uninterrupted build.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.operators import marts, quality, star
from geomarts.operators.events import place_events
from geomarts.plans.loading import RAW_LAYER, RAW_TABLE, load_raw_full_refresh
from geomarts.sources.store import TableStore

# Layer (namespace) of every stored table.
LAYERS = {
    "raw": RAW_LAYER,
    "dim_category": "ds",
    "dim_location": "ds",
    "dim_date": "ds",
    "fct_events": "ds",
    "cell_category_counts": "work",
    "geo_heatmap": "marts",
    "region_profile": "marts",
    "region_comparison": "marts",
    "time_trends": "marts",
}

# Stored folder name of each table, where it differs from the model name.
STORED_NAMES = {"raw": RAW_TABLE}


def stored_location(name: str) -> tuple[str, str]:
    """(layer, stored table name) of a warehouse table."""
    return LAYERS[name], STORED_NAMES.get(name, name)


# Tables reported by a build, in dependency order.
REPORTED_TABLES = (
    "raw",
    "staged",
    "dim_category",
    "dim_location",
    "dim_date",
    "fct_events",
    "geo_heatmap",
    "region_profile",
    "region_comparison",
    "time_trends",
)

# Layer and name of the report of the declared checks; each build stores one.
CHECK_REPORT = ("quality", "check_results")

# Changing this invalidates stored tables on resume.
MODEL_VERSION = "1"

BUILD_REPORT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def _hash(*parts) -> str:
    return hashlib.sha256(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:32]


def input_fingerprint(spark: SparkSession, df: DataFrame) -> str:
    """Fingerprint of a file-based DataFrame's input: its files with size and modification time."""
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for f in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(f)
        st = path.getFileSystem(hconf).getFileStatus(path)
        entries.append((f, st.getLen(), st.getModificationTime()))
    return _hash(entries)


def open_warehouse(spark: SparkSession, store: TableStore, register: bool = True) -> dict[str, DataFrame]:
    """Tables of the last complete build, as DataFrames; also registered as temp views.

    ``staged`` is a view over the same raw version with its load stamp.
    """
    manifest = store.current("_builds", "warehouse")
    if manifest is None:
        raise FileNotFoundError(f"no complete warehouse build under {store.root}")
    tables = build_tables(store, manifest)
    if register:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
    return tables


def build_tables(store: TableStore, manifest: dict) -> dict[str, DataFrame]:
    """Tables of the build that a manifest names."""
    tables = {}
    for name, version in manifest["versions"].items():
        layer, stored = stored_location(name)
        tables[name] = store.spark.read.parquet(store.table_dir(layer, stored) + "/" + version)
    loaded_at = _dt.datetime.fromisoformat(manifest["loaded_at"]) if manifest.get("loaded_at") else None
    tables["staged"] = star.stage(tables["raw"], loaded_at)
    return tables


class WarehouseBuild:
    """One build of the warehouse into a table store."""

    def __init__(self, spark: SparkSession, store: TableStore, loaded_at: _dt.datetime | None = None, resume: bool = False):
        self.spark = spark
        self.store = store
        self.loaded_at = loaded_at
        self.resume = resume
        self.commits: dict[str, dict] = {}

    def _up_to_date(self, name: str, fingerprint: str) -> dict | None:
        if not self.resume:
            return None
        info = self.store.current(*stored_location(name))
        if info is not None and info.get("fingerprint") == fingerprint:
            return info
        return None

    def _table(self, name: str) -> DataFrame:
        layer, stored = stored_location(name)
        return self.spark.read.parquet(self.store.table_dir(layer, stored) + "/" + self.commits[name]["version"])

    def _publish(self, name: str, build, *inputs: str) -> None:
        fingerprint = _hash(MODEL_VERSION, name, [self.commits[i]["version"] for i in inputs])
        info = self._up_to_date(name, fingerprint)
        if info is None:
            info = self.store.publish(build(), *stored_location(name), fingerprint=fingerprint)
        self.commits[name] = info

    def load(self, files: DataFrame, strict: bool = False) -> dict:
        fingerprint = _hash(MODEL_VERSION, "raw", input_fingerprint(self.spark, files))
        info = self._up_to_date("raw", fingerprint)
        if info is None:
            info = load_raw_full_refresh(self.spark, files, self.store, strict=strict, fingerprint=fingerprint)["commit"]
        self.commits["raw"] = info
        return info

    def use_raw(self, raw_version: dict) -> None:
        self.commits["raw"] = raw_version

    def build_models(self, taxonomy: DataFrame, taxonomy_fingerprint: str, name: str | None = None) -> DataFrame:
        self.commits["taxonomy"] = {"version": taxonomy_fingerprint}
        staged = star.stage(self._table("raw"), self.loaded_at)
        staged.createOrReplaceTempView("staged")
        self._publish("dim_category", lambda: star.dim_category(staged, taxonomy), "raw", "taxonomy")
        self._publish("dim_location", lambda: star.dim_location(staged), "raw")
        self._publish("dim_date", lambda: star.dim_date(staged), "raw")
        self._publish("fct_events", lambda: star.fct_events(staged), "raw", "dim_category", "dim_location", "dim_date")
        self._publish(
            "cell_category_counts", lambda: marts.cell_category_counts(place_events(staged, taxonomy)), "raw", "taxonomy"
        )

        def counts() -> DataFrame:
            return self._table("cell_category_counts")

        self._publish("geo_heatmap", lambda: marts.geo_heatmap_from_counts(counts()), "cell_category_counts")
        self._publish("region_profile", lambda: marts.region_profile_from_counts(counts()), "cell_category_counts")
        self._publish("region_comparison", lambda: marts.region_comparison_from_counts(counts()), "cell_category_counts")
        self._publish("time_trends", lambda: marts.time_trends(staged, taxonomy), "raw", "taxonomy")
        manifest = {
            "versions": {n: self.commits[n]["version"] for n in LAYERS},
            "rows": {n: self.commits[n]["rows"] for n in LAYERS},
            "loaded_at": self.loaded_at.isoformat() if self.loaded_at else None,
            "name": name,
        }
        fingerprint = _hash(manifest["versions"])
        self._check(manifest, fingerprint)
        current = self.store.current("_builds", "warehouse")
        if not (current and current.get("fingerprint") == fingerprint):
            self.store._write_new_file(
                self.store.table_dir("_builds", "warehouse") + "/_commits/" + self._next_build_name(),
                json.dumps({**manifest, "version": "manifest", "fingerprint": fingerprint, "rows": 0}),
            )
        return self.report()

    def _check(self, manifest: dict, fingerprint: str) -> None:
        """Run the declared checks on the new tables and store their report beside them."""
        report = self.store.current(*CHECK_REPORT)
        if not (report and report.get("fingerprint") == fingerprint):
            self.store.publish(quality.run_checks(build_tables(self.store, manifest)), *CHECK_REPORT, fingerprint=fingerprint)

    def _next_build_name(self) -> str:
        names = self.store._commit_names("_builds", "warehouse")
        seq = int(names[-1].split(".")[0]) + 1 if names else 1
        return f"{seq:08d}.json"

    def report(self) -> DataFrame:
        rows = []
        for name in REPORTED_TABLES:
            source = "raw" if name == "staged" else name
            rows.append((name, int(self.commits[source]["rows"])))
        return self.spark.createDataFrame(rows, BUILD_REPORT_SCHEMA)


def build_warehouse(
    spark: SparkSession,
    files: DataFrame,
    taxonomy: DataFrame,
    store: TableStore,
    loaded_at: _dt.datetime | None = None,
    strict: bool = False,
    resume: bool = False,
    name: str | None = None,
) -> DataFrame:
    """Load delivered files into raw, rebuild and check every model, commit the manifest.

    Returns one row per table (table_name, row_count). Any failure stops the build at that
    table and is raised; tables committed before it stay, and the previous manifest still
    names the previous complete build.
    """
    build = WarehouseBuild(spark, store, loaded_at=loaded_at, resume=resume)
    build.load(files, strict=strict)
    return build.build_models(taxonomy, input_fingerprint(spark, taxonomy), name)


def build_from_raw(
    spark: SparkSession,
    raw: DataFrame,
    taxonomy: DataFrame,
    store: TableStore,
    loaded_at: _dt.datetime | None = None,
    resume: bool = False,
) -> DataFrame:
    """Build every model from an existing raw record table (copied into the store first)."""
    build = WarehouseBuild(spark, store, loaded_at=loaded_at, resume=resume)
    fingerprint = _hash(MODEL_VERSION, "raw", input_fingerprint(spark, raw))
    info = build._up_to_date("raw", fingerprint)
    if info is None:
        info = store.publish(raw, RAW_LAYER, RAW_TABLE, fingerprint=fingerprint)
    build.use_raw(info)
    return build.build_models(taxonomy, input_fingerprint(spark, taxonomy))
