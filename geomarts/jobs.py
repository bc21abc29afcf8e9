"""Runnable jobs: one function per query, each taking (spark, source_dir).

``source_dir`` is a folder of Parquet tables (``place_records``, ``record_files``,
``category_taxonomy``). Jobs that must store tables write them through a ``TableStore``
under the session's warehouse folder (``spark.geomarts.warehouse.dir``, or a
``warehouse`` folder under ``spark.checkpoint.dir``). Report parameters default to the
values the dashboard uses.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import approx, audits, cleaning, delivery_audits, density, episodes, marts, quality, reports, risk_forecast, similarity, spatial, star, surroundings, temporal
from geomarts.operators import text as text_ops
from geomarts.operators.events import place_events
from geomarts.plans import dashboard, loading, warehouse
from geomarts.session import warehouse_dir
from geomarts.session import work_dir as work_dir_for_checkpoints
from geomarts.sources import deliveries as dv
from geomarts.sources import tables
from geomarts.sources.delivery_log import DeliveryLog
from geomarts.sources.store import TableStore
from geomarts.streaming import deliveries as streams

# Load stamp used when none is given, so repeated runs give identical staging rows.
DEFAULT_LOADED_AT = _dt.datetime(2025, 1, 1, 0, 0, 0)

# Categories a group report uses by default.
DEFAULT_MAP_GROUP = "hazard"
DEFAULT_TREND_CATEGORY = "tornadoes"

# Groups accepted by the category-group check.
ACCEPTED_GROUPS = ("hazard", "landmark", "anomaly")

# Delivery boundary of the mid-year build.
MID_YEAR = "2024-07-01 00:00:00"


def store_for(spark: SparkSession, job: str) -> TableStore:
    """Table store of one job under the session's warehouse folder."""
    return TableStore(spark, f"{warehouse_dir(spark)}/{job}")


def _raw(spark, source_dir):
    return tables.place_records(spark, source_dir)


def _tax(spark, source_dir):
    return tables.category_taxonomy(spark, source_dir)


# -- staging, dimensions, fact, marts ---------------------------------------------------------


def stage_records(spark: SparkSession, source_dir: str, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Staging view: raw rows unchanged plus loaded_at; registered as temp view ``staged``.

    ``loaded_at`` is the load stamp; by default the time at which the query starts.
    """
    staged = star.stage(_raw(spark, source_dir), loaded_at)
    staged.createOrReplaceTempView("staged")
    return spark.table("staged")


def _publish_and_read(spark: SparkSession, job: str, layer: str, name: str, df: DataFrame) -> DataFrame:
    store = store_for(spark, job)
    store.publish(df, layer, name)
    return store.read(layer, name)


def build_dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    df = star.dim_category(_raw(spark, source_dir), _tax(spark, source_dir))
    return _publish_and_read(spark, "build_dim_category", "ds", "dim_category", df)


def build_dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    df = star.dim_location(_raw(spark, source_dir))
    return _publish_and_read(spark, "build_dim_location", "ds", "dim_location", df)


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    df = star.dim_date(_raw(spark, source_dir))
    return _publish_and_read(spark, "build_dim_date", "ds", "dim_date", df)


def build_fct_events(spark: SparkSession, source_dir: str) -> DataFrame:
    df = star.fct_events(_raw(spark, source_dir))
    return _publish_and_read(spark, "build_fct_events", "ds", "fct_events", df)


def build_geo_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    df = marts.geo_heatmap(_raw(spark, source_dir), _tax(spark, source_dir))
    return _publish_and_read(spark, "build_geo_heatmap", "marts", "geo_heatmap", df)


def build_region_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    df = marts.region_profile(_raw(spark, source_dir), _tax(spark, source_dir))
    return _publish_and_read(spark, "build_region_profile", "marts", "region_profile", df)


def build_region_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    df = marts.region_comparison(_raw(spark, source_dir), _tax(spark, source_dir))
    return _publish_and_read(spark, "build_region_comparison", "marts", "region_comparison", df)


def build_time_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    df = marts.time_trends(_raw(spark, source_dir), _tax(spark, source_dir))
    return _publish_and_read(spark, "build_time_trends", "marts", "time_trends", df)


def build_warehouse(spark: SparkSession, source_dir: str, resume: bool = False) -> DataFrame:
    """Load delivered files into raw and rebuild every model; one row per table."""
    store = store_for(spark, "build_warehouse")
    return warehouse.build_warehouse(
        spark,
        tables.record_files(spark, source_dir),
        _tax(spark, source_dir),
        store,
        loaded_at=DEFAULT_LOADED_AT,
        resume=resume,
    )


def resume_warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, keeping every table already built from the same inputs."""
    return build_warehouse(spark, source_dir, resume=True)


# -- reports ----------------------------------------------------------------------------------


def _stored_mart(spark: SparkSession, source_dir: str, name: str, build) -> DataFrame:
    """A mart as reports read it: from storage, built first if the source tables have changed since."""
    store, _ = _stream_store(spark, "report_marts", source_dir)
    raw, tax = _raw(spark, source_dir), _tax(spark, source_dir)
    fingerprint = ":".join([warehouse.MODEL_VERSION, *(warehouse.input_fingerprint(spark, table) for table in (raw, tax))])
    if (store.current("marts", name) or {}).get("fingerprint") != fingerprint:
        store.publish(build(raw, tax), "marts", name, fingerprint=fingerprint)
    return store.read("marts", name)


def category_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return reports.category_breakdown(star.fct_events(raw), star.dim_category(raw, _tax(spark, source_dir)))


def group_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.group_totals(category_breakdown(spark, source_dir))


def _heatmap(spark, source_dir):
    return _stored_mart(spark, source_dir, "geo_heatmap", marts.geo_heatmap)


def heatmap_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.heatmap_points(_heatmap(spark, source_dir))


def heatmap_points_by_group(spark: SparkSession, source_dir: str, group: str | None = DEFAULT_MAP_GROUP) -> DataFrame:
    return reports.heatmap_points(_heatmap(spark, source_dir), group)


def group_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.group_options(_heatmap(spark, source_dir))


def top_cells(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return reports.top_cells(_heatmap(spark, source_dir), k)


def _trends(spark, source_dir):
    return _stored_mart(spark, source_dir, "time_trends", marts.time_trends)


def trend_rows_by_category(
    spark: SparkSession, source_dir: str, category: str | None = DEFAULT_TREND_CATEGORY
) -> DataFrame:
    return reports.trend_rows(_trends(spark, source_dir), category)


def category_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_options(_trends(spark, source_dir))


def annual_volume(spark: SparkSession, source_dir: str, category: str | None = None, since: int = 1950) -> DataFrame:
    return reports.annual_volume(_trends(spark, source_dir), category, since)


def seasonality(spark: SparkSession, source_dir: str, category: str | None = None) -> DataFrame:
    return reports.seasonality(_trends(spark, source_dir), category)


def yoy_changes(
    spark: SparkSession, source_dir: str, category: str | None = None, since: int = 2000, k: int = 100
) -> DataFrame:
    return reports.yoy_changes(_trends(spark, source_dir), category, since, k)


def _comparison(spark, source_dir):
    return _stored_mart(spark, source_dir, "region_comparison", marts.region_comparison)


def top_regions(spark: SparkSession, source_dir: str, min_events: int = 10) -> DataFrame:
    return reports.top_regions(_comparison(spark, source_dir), min_events)


def risk_levels(spark: SparkSession, source_dir: str, min_events: int = 10) -> DataFrame:
    return reports.risk_levels(top_regions(spark, source_dir, min_events))


def risk_distribution(spark: SparkSession, source_dir: str, min_events: int = 10) -> DataFrame:
    return reports.risk_distribution(risk_levels(spark, source_dir, min_events))


def refresh_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and events of every dashboard report, from the latest complete build of these deliveries."""
    store, _ = _stream_store(spark, "refresh_dashboard", source_dir)
    return dashboard.refresh_dashboard(spark, _files(spark, source_dir), _tax(spark, source_dir), store, _dt.datetime.now())


def warehouse_sql(spark: SparkSession, source_dir: str, query: str | None = None) -> DataFrame:
    """Run SQL over the stored tables of a complete build (default: a per-group summary)."""
    store = store_for(spark, "warehouse_sql")
    warehouse.build_from_raw(spark, _raw(spark, source_dir), _tax(spark, source_dir), store, loaded_at=DEFAULT_LOADED_AT, resume=True)
    warehouse.open_warehouse(spark, store)
    text = query or (
        "SELECT c.category_group, count(*) AS events, count(f.location_id) AS located, count(f.date_id) AS dated "
        "FROM fct_events f JOIN dim_category c ON f.category_id = c.category_id "
        "GROUP BY c.category_group"
    )
    return spark.sql(text)


# -- data checks ------------------------------------------------------------------------------


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.not_null(star.fct_events(_raw(spark, source_dir)), "location_id")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unique(star.fct_events(_raw(spark, source_dir)), "event_id")


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose category key has no parent among the known taxonomy categories."""
    raw = _raw(spark, source_dir)
    tax = _tax(spark, source_dir)
    dim = star.dim_category(raw, tax)
    known = dim.join(tax.select("category_name"), "category_name", "left_semi")
    orphans = quality.relationships(star.fct_events(raw), "category_id", known, "category_id")
    counts = orphans.groupBy("category_id").agg(F.count(F.lit(1)).alias("orphan_rows"))
    return counts.join(dim.select("category_id", "category_name"), "category_id").select("category_name", "orphan_rows")


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    dim = star.dim_category(_raw(spark, source_dir), _tax(spark, source_dir))
    bad = quality.accepted_values(dim, "category_group", ACCEPTED_GROUPS)
    return bad.groupBy("category_group").agg(F.count(F.lit(1)).alias("rows"))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failures of the declared checks, from the report that each build of the warehouse stores."""
    store = store_for(spark, "quality_report")
    warehouse.build_from_raw(spark, _raw(spark, source_dir), _tax(spark, source_dir), store, loaded_at=DEFAULT_LOADED_AT, resume=True)
    return store.read(*warehouse.CHECK_REPORT)


# -- delivered files --------------------------------------------------------------------------


def _files(spark, source_dir):
    return tables.record_files(spark, source_dir)


def ingest_json_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every current delivery (file_name + six texts); bad deliveries are quarantined."""
    store = store_for(spark, "ingest_json_files")
    files = _files(spark, source_dir)
    decoded = dv.decode_deliveries(files)
    bad = decoded.where(~F.col("good")).select("file_name", "delivered_at").dropDuplicates()
    store.publish(files.join(bad, ["file_name", "delivered_at"], "left_semi").dropDuplicates(["file_name", "delivered_at"]), "quarantine", "bad_deliveries")
    rows = dv.explode_records(dv.current_deliveries(decoded)).select("file_name", *tables.RAW_COLUMNS)
    store.publish(rows, loading.RAW_LAYER, "ingested_records")
    return store.read(loading.RAW_LAYER, "ingested_records")


def quarantine_bad_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bad deliveries with whether a later good one superseded them; payloads are quarantined."""
    store = store_for(spark, "quarantine_bad_files")
    files = _files(spark, source_dir)
    bad = delivery_audits.bad_deliveries(dv.decode_deliveries(files))
    store.publish(bad, "quarantine", "bad_delivery_list")
    listed = store.read("quarantine", "bad_delivery_list")
    payloads = files.dropDuplicates(["file_name", "delivered_at"]).join(listed, ["file_name", "delivered_at"], "inner")
    store.publish(payloads, "quarantine", "bad_deliveries")
    return listed


def load_raw_full_refresh(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Replace the raw table with the current deliveries' records; one report row."""
    store = store_for(spark, "load_raw_full_refresh")
    result = loading.load_raw_full_refresh(spark, _files(spark, source_dir), store, strict=strict)
    return loading.load_report(spark, result)


def incremental_load_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge deliveries before mid-year, then the rest, into the stored raw table."""
    store, _ = _stream_store(spark, "incremental_load_upsert", source_dir)
    return loading.incremental_load(_files(spark, source_dir), store, [MID_YEAR])


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_audits.schema_drift(dv.decode_deliveries(_files(spark, source_dir)))


def file_delivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_audits.file_delivery_audit(dv.decode_deliveries(_files(spark, source_dir)))


def late_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_audits.late_files(_files(spark, source_dir).select("file_name", "delivered_at"))


def daily_delivery_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_audits.daily_delivery_counts(dv.decode_deliveries(_files(spark, source_dir)))


def record_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records added and removed by each delivery, for copies that follow corrections."""
    changes = delivery_audits.record_changes(dv.decode_deliveries(_files(spark, source_dir)))
    return _publish_and_read(spark, "record_change_feed", loading.RAW_LAYER, "record_changes", changes)


def region_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event counts of every region in each period of the delivery history."""
    history = delivery_audits.region_history(dv.decode_deliveries(_files(spark, source_dir)), _tax(spark, source_dir))
    return _publish_and_read(spark, "region_history", "marts", "region_history", history)


def region_change_between_builds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells whose total or risk index differs between the mid-year build and the current one."""
    files = _files(spark, source_dir)
    tax = _tax(spark, source_dir)
    before_files = files.where(F.col("delivered_at") < F.lit(MID_YEAR).cast("timestamp_ntz"))
    before = marts.region_comparison(dv.current_records(before_files), tax)
    after = marts.region_comparison(dv.current_records(files), tax)
    b = before.select("region", F.col("total_count").alias("total_before"), F.col("risk_index").alias("risk_before"))
    a = after.select("region", F.col("total_count").alias("total_after"), F.col("risk_index").alias("risk_after"))
    joined = b.join(a, "region", "full_outer").select(
        "region",
        F.coalesce("total_before", F.lit(0)).cast("long").alias("total_before"),
        F.coalesce("total_after", F.lit(0)).cast("long").alias("total_after"),
        "risk_before",
        "risk_after",
    )
    return joined.withColumn("delta", F.col("total_after") - F.col("total_before")).where(
        (F.col("total_before") != F.col("total_after")) | ~F.col("risk_before").eqNullSafe(F.col("risk_after"))
    )


# -- raw record audits ------------------------------------------------------------------------


def validate_raw_records(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Failing rows per input rule; failing rows are stored with their rule names."""
    store = store_for(spark, "validate_raw_records")
    store.publish(audits.rule_violations(_raw(spark, source_dir), _tax(spark, source_dir)), "quarantine", "rule_violations")
    counts = audits.rule_counts(store.read("quarantine", "rule_violations"))
    if strict:
        broken = [r["rule"] for r in counts.collect() if r["rule"] in audits.STRICT_RULES and r["failing_rows"] > 0]
        if broken:
            raise ValueError(f"raw records break rules: {', '.join(broken)}")
    return counts


def clean_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Analysis-ready records: typed, trimmed, dated from every source format, each once."""
    clean = cleaning.clean_records(_raw(spark, source_dir), _tax(spark, source_dir))
    return _publish_and_read(spark, "clean_records", "ds", "clean_records", clean)


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.column_profile(_raw(spark, source_dir))


def date_format_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.date_format_audit(_raw(spark, source_dir))


def coordinate_parse_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.coordinate_parse_audit(_raw(spark, source_dir))


def duplicate_record_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_records(_raw(spark, source_dir))


def duplicate_place_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_place_groups(_raw(spark, source_dir))


def top_locations(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return audits.top_locations(_raw(spark, source_dir), k)


def shared_location_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.shared_location_categories(_raw(spark, source_dir))


def search_places_by_name(spark: SparkSession, source_dir: str, term: str = "falls") -> DataFrame:
    return audits.search_by_name(_raw(spark, source_dir), term)


# -- time analyses ----------------------------------------------------------------------------


def category_year_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.category_year_rollup(_raw(spark, source_dir), _tax(spark, source_dir))


def cumulative_counts_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.cumulative_counts_by_year(_raw(spark, source_dir), _tax(spark, source_dir))


def moving_average_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.moving_average_monthly(_raw(spark, source_dir), _tax(spark, source_dir))


def monthly_count_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.monthly_count_anomalies(_trends(spark, source_dir))


def annual_yoy_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.annual_yoy_change(_raw(spark, source_dir), _tax(spark, source_dir))


def decade_counts_per_cell(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.decade_counts_per_cell(_raw(spark, source_dir), _tax(spark, source_dir))


def hemisphere_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.hemisphere_seasonality(_raw(spark, source_dir), _tax(spark, source_dir))


def first_last_event_per_cell(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.first_last_event_per_cell(_raw(spark, source_dir), _tax(spark, source_dir))


def monthly_count_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.monthly_count_forecast(_trends(spark, source_dir))


# -- spatial analyses -------------------------------------------------------------------------


def cell_neighbourhood_density(spark: SparkSession, source_dir: str) -> DataFrame:
    return spatial.cell_neighbourhood_density(_raw(spark, source_dir), _tax(spark, source_dir))


def hotspot_gi_star(spark: SparkSession, source_dir: str) -> DataFrame:
    return spatial.hotspot_gi_star(_raw(spark, source_dir), _tax(spark, source_dir))


def dense_cell_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    work_dir_for_checkpoints(spark)
    return spatial.dense_cell_clusters(_raw(spark, source_dir), _tax(spark, source_dir))


def nearest_landmark_to_hazard(spark: SparkSession, source_dir: str) -> DataFrame:
    work_dir_for_checkpoints(spark)
    return spatial.nearest_landmark_to_hazard(_raw(spark, source_dir), _tax(spark, source_dir))


def anomalies_around_quakes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anomalies within 100 km of each earthquake or eruption, a year before and after it."""
    work_dir_for_checkpoints(spark)
    return surroundings.anomalies_around_quakes(_raw(spark, source_dir), _tax(spark, source_dir))


def place_surroundings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hazards, landmarks and anomalies within 20 km of each landmark place."""
    work_dir_for_checkpoints(spark)
    return surroundings.place_surroundings(_raw(spark, source_dir), _tax(spark, source_dir))


def hazard_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outbreaks and swarms of hazard events, each as one occurrence."""
    work_dir_for_checkpoints(spark)
    found = episodes.hazard_episodes(_raw(spark, source_dir), _tax(spark, source_dir))
    return _publish_and_read(spark, "hazard_episodes", "marts", "hazard_episodes", found)


def hazard_risk_forecast(spark: SparkSession, source_dir: str, held_out: int = 2015) -> DataFrame:
    """Hazard events that each region should expect per decade, with the decade from ``held_out`` on as a check.

    Stores the models, and the held-out error beside those of two plain guesses.
    """
    work_dir_for_checkpoints(spark)
    store, ahead = store_for(spark, "hazard_risk_forecast"), held_out + risk_forecast.DECADE
    hazards = episodes.hazard_records(_raw(spark, source_dir), _tax(spark, source_dir)).checkpoint()
    before, held, now = (risk_forecast.decade_counts(hazards, year) for year in (held_out - risk_forecast.DECADE, held_out, ahead))
    store.publish(risk_forecast.train(before), "ml", "risk_model_held_out")
    store.publish(risk_forecast.train(held), "ml", "risk_model")
    checked = risk_forecast.estimate(held, store.read("ml", "risk_model_held_out"))
    coming = risk_forecast.estimate(now, store.read("ml", "risk_model"))
    forecast = checked.join(coming.select("region", F.col("estimate").alias("next_count")), "region").select(
        "region",
        F.col("history").alias("history_count"),
        F.col("estimate").alias("expected_count"),
        F.col("following").alias("actual_count"),
        "next_count",
        F.col("last").alias("last_count"),
    )
    store.publish(forecast, "marts", "hazard_risk")
    stored = store.read("marts", "hazard_risk")
    store.publish(risk_forecast.held_out_error(stored), "ml", "risk_held_out_error")
    return stored.drop("last_count")


def density_place_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of event places that lie close together, sparse places marked as noise."""
    work_dir_for_checkpoints(spark)
    return density.density_place_clusters(_raw(spark, source_dir))


def similar_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five busy regions whose mix of categories is most like that of each busy region."""
    work_dir_for_checkpoints(spark)
    return similarity.similar_regions(_raw(spark, source_dir), _tax(spark, source_dir))


def geohash_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return spatial.geohash_cells(_raw(spark, source_dir), _tax(spark, source_dir))


def multi_resolution_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return spatial.multi_resolution_heatmap(_raw(spark, source_dir), _tax(spark, source_dir))


def top_category_per_cell(spark: SparkSession, source_dir: str) -> DataFrame:
    return spatial.top_category_per_cell(_raw(spark, source_dir), _tax(spark, source_dir))


def category_correlation_across_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    return spatial.category_correlation_across_cells(spark, _raw(spark, source_dir), _tax(spark, source_dir))


def kmeans_place_clusters(spark: SparkSession, source_dir: str, k: int = 12) -> DataFrame:
    return spatial.kmeans_place_clusters(_raw(spark, source_dir), _tax(spark, source_dir), k)


# -- text analyses ----------------------------------------------------------------------------


def description_term_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return text_ops.description_term_counts(_raw(spark, source_dir), _tax(spark, source_dir))


def distinctive_terms_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return text_ops.distinctive_terms(_raw(spark, source_dir))


def category_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and store the classifier, store its held-out accuracy, return held-out labels."""
    store = store_for(spark, "category_classifier")
    predicted = text_ops.category_classifier(
        spark, _raw(spark, source_dir), _tax(spark, source_dir), f"{store.root}/models/category_classifier"
    )
    store.publish(predicted, "ml", "held_out_predictions")
    held_out = store.read("ml", "held_out_predictions")
    store.publish(text_ops.accuracy(held_out), "ml", "held_out_accuracy")
    return held_out


# -- approximate summaries --------------------------------------------------------------------


def approx_distinct_locations_per_cell(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_locations_per_cell(_raw(spark, source_dir))


def approx_cell_count_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_cell_count_quantiles(_comparison(spark, source_dir))


def approx_distinct_names_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_names_per_category(_raw(spark, source_dir))


def stratified_map_sample(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    return approx.stratified_map_sample(_raw(spark, source_dir), _tax(spark, source_dir), fraction, seed)


def approx_top_cells(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return approx.approx_top_cells(_raw(spark, source_dir), _tax(spark, source_dir), k)


# -- streaming --------------------------------------------------------------------------------


def _stream_store(spark: SparkSession, job: str, source_dir: str) -> tuple[TableStore, str]:
    """Store and checkpoint folder of an incremental job over one source folder."""
    work_dir_for_checkpoints(spark)
    tag = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    store = store_for(spark, f"{job}/{tag}")
    return store, f"{store.root}/_progress"


def _deliveries_stream(spark, source_dir):
    return streams.table_stream(spark, f"{source_dir.rstrip('/')}/record_files.parquet")


def _stream_into(spark: SparkSession, source_dir: str, job: str, tables=lambda log: [], keep: str = "latest"):
    """Stream the deliveries of a folder into a job's log; returns the log and the tables that follow it."""
    store, checkpoint = _stream_store(spark, job, source_dir)
    log = DeliveryLog(store, keep)
    following = tables(log)
    streams.run_stream(_deliveries_stream(spark, source_dir), log, checkpoint, following)
    return log, following


def streaming_file_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current records of all files, taken in as a stream; bad deliveries stay in quarantine in the log."""
    log, _ = _stream_into(spark, source_dir, "streaming_file_ingest")
    return log.rows()


def streaming_region_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region comparison kept current while files stream in, with redelivery corrections."""
    tax = _tax(spark, source_dir)
    _, [mart] = _stream_into(spark, source_dir, "streaming_region_counts", lambda log: [streams.region_comparison(log, tax)])
    return mart.read()


def streaming_time_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trend mart with year-over-year changes kept current while files stream in."""
    tax = _tax(spark, source_dir)
    _, [mart] = _stream_into(spark, source_dir, "streaming_time_trends", lambda log: [streams.time_trends(log, tax)])
    return mart.read()


def streaming_dedup_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct current record once, with its first delivery time and copies."""
    log, _ = _stream_into(spark, source_dir, "streaming_dedup_records")
    return streams.dedup_records(log)


def streaming_hot_cell_alerts(spark: SparkSession, source_dir: str, threshold: int = 500) -> DataFrame:
    """One alert per cell whose running count from first good deliveries reaches ``threshold``."""
    alerts = lambda log: [streams.HotCellAlerts(log, _tax(spark, source_dir), threshold)]
    _, [mart] = _stream_into(spark, source_dir, "streaming_hot_cell_alerts", alerts, keep="first")
    return mart.read()


def streaming_delivery_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly delivery-time windows closed by a two-hour watermark; late deliveries dropped."""
    store, checkpoint = _stream_store(spark, "streaming_delivery_windows", source_dir)
    sink = f"{store.root}/windows"
    streams.delivery_windows(_deliveries_stream(spark, source_dir), sink, checkpoint)
    return spark.read.schema("window_start timestamp_ntz, window_end timestamp_ntz, deliveries long, records long").parquet(sink)


def incremental_mart_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the place marts from deliveries before mid-year, then bring them up to date with the rest.

    Only parts of the marts with changed cells are written; a repeated call writes nothing.
    """
    store, _ = _stream_store(spark, "incremental_mart_refresh", source_dir)
    files, tax, log = _files(spark, source_dir), _tax(spark, source_dir), DeliveryLog(store)
    comparison, heatmap = streams.region_comparison(log, tax), streams.geo_heatmap(log, tax)
    middle = F.lit(MID_YEAR).cast("timestamp_ntz")
    for batch in (files.where(F.col("delivered_at") < middle), files.where(F.col("delivered_at") >= middle)):
        log.add(batch)
        comparison.refresh()
        heatmap.refresh()
    return comparison.read()
