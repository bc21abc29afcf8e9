"""Dashboard reports from the stored tables of one complete warehouse build."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.operators import reports
from geomarts.plans import warehouse
from geomarts.sources.store import TableStore

REPORT_LAYER = "reports"
SUMMARY = "dashboard"
# Columns that count a report's events; each report has one of them at most.
EVENT_COLUMNS = ("event_count", "total_count", "total_events")


def dashboard_reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every report over the tables of one build, for all groups and categories."""
    breakdown = reports.category_breakdown(tables["fct_events"], tables["dim_category"])
    heatmap, trends = tables["geo_heatmap"], tables["time_trends"]
    regions = reports.top_regions(tables["region_comparison"])
    levels = reports.risk_levels(regions)
    return {
        "category_breakdown": breakdown,
        "group_totals": reports.group_totals(breakdown),
        "heatmap_points": reports.heatmap_points(heatmap),
        "group_options": reports.group_options(heatmap),
        "top_cells": reports.top_cells(heatmap),
        "trend_rows_by_category": reports.trend_rows(trends),
        "category_options": reports.category_options(trends),
        "annual_volume": reports.annual_volume(trends),
        "seasonality": reports.seasonality(trends),
        "yoy_changes": reports.yoy_changes(trends),
        "top_regions": regions,
        "risk_levels": levels,
        "risk_distribution": reports.risk_distribution(levels),
    }


def _summary(name: str, report: DataFrame) -> DataFrame:
    counted = [c for c in EVENT_COLUMNS if c in report.columns]
    total = F.coalesce(F.sum(counted[0]), F.lit(0)) if counted else F.lit(None)
    return report.agg(F.count(F.lit(1)).alias("row_count"), total.cast("long").alias("event_total")).select(
        F.lit(name).alias("report_name"), "row_count", "event_total"
    )


def refresh_dashboard(spark: SparkSession, files: DataFrame, taxonomy: DataFrame, store: TableStore, loaded_at=None) -> DataFrame:
    """Bring build and reports up to date; one row per report with its rows and events.

    Tables whose input has not changed are not built again. The summary is stored last and names the
    version of every report, so readers that start from it keep the previous reports until then.
    """
    warehouse.build_warehouse(spark, files, taxonomy, store, loaded_at=loaded_at, resume=True)
    build = store.current("_builds", "warehouse")["fingerprint"]
    served = store.current(REPORT_LAYER, SUMMARY)
    if served is None or served["fingerprint"] != build:
        versions, summaries = {}, []
        for name, report in dashboard_reports(warehouse.open_warehouse(spark, store, register=False)).items():
            versions[name] = store.publish(report, REPORT_LAYER, name, fingerprint=build)["version"]
            summaries.append(_summary(name, store.read(REPORT_LAYER, name)))
        store.publish(reduce(DataFrame.unionByName, summaries), REPORT_LAYER, SUMMARY, fingerprint=build, reports=versions)
    return store.read(REPORT_LAYER, SUMMARY)
