"""Each query against its independent DuckDB statement, on the small and the odd tables."""

import math

import duckdb
import pytest

from geomarts import jobs
from geomarts.operators import reference_sql as sql

CASES = {
    "dim_category": (jobs.build_dim_category, sql.DIM_CATEGORY_SQL),
    "dim_location": (jobs.build_dim_location, sql.DIM_LOCATION_SQL),
    "dim_date": (jobs.build_dim_date, sql.DIM_DATE_SQL),
    "fct_events": (jobs.build_fct_events, sql.FCT_EVENTS_SQL),
    "geo_heatmap": (jobs.build_geo_heatmap, sql.GEO_HEATMAP_SQL),
    "region_profile": (jobs.build_region_profile, sql.REGION_PROFILE_SQL),
    "region_comparison": (jobs.build_region_comparison, sql.REGION_COMPARISON_SQL),
    "time_trends": (jobs.build_time_trends, sql.TIME_TRENDS_SQL),
    "category_breakdown": (jobs.category_breakdown, sql.CATEGORY_BREAKDOWN_SQL),
    "group_totals": (jobs.group_totals, sql.GROUP_TOTALS_SQL),
    "heatmap_points": (jobs.heatmap_points, sql.HEATMAP_POINTS_SQL),
    "heatmap_points_by_group": (jobs.heatmap_points_by_group, sql.HEATMAP_POINTS_HAZARD_SQL),
    "group_options": (jobs.group_options, sql.GROUP_OPTIONS_SQL),
    "top_cells": (jobs.top_cells, sql.TOP_CELLS_SQL),
    "trend_rows_by_category": (jobs.trend_rows_by_category, sql.TREND_ROWS_TORNADOES_SQL),
    "category_options": (jobs.category_options, sql.CATEGORY_OPTIONS_SQL),
    "annual_volume": (jobs.annual_volume, sql.ANNUAL_VOLUME_SQL),
    "seasonality": (jobs.seasonality, sql.SEASONALITY_SQL),
    "yoy_changes": (jobs.yoy_changes, sql.YOY_CHANGES_SQL),
    "top_regions": (jobs.top_regions, sql.TOP_REGIONS_SQL),
    "risk_levels": (jobs.risk_levels, sql.RISK_LEVELS_SQL),
    "risk_distribution": (jobs.risk_distribution, sql.RISK_DISTRIBUTION_SQL),
    "check_not_null": (jobs.check_not_null, sql.CHECK_NOT_NULL_SQL),
    "check_unique": (jobs.check_unique, sql.CHECK_UNIQUE_SQL),
    "check_relationships": (jobs.check_relationships, sql.CHECK_RELATIONSHIPS_SQL),
    "check_accepted_values": (jobs.check_accepted_values, sql.CHECK_ACCEPTED_VALUES_SQL),
    "quality_report": (jobs.quality_report, sql.QUALITY_REPORT_SQL),
    "validate_raw_records": (jobs.validate_raw_records, sql.VALIDATE_RAW_RECORDS_SQL),
    "raw_column_profile": (jobs.raw_column_profile, sql.RAW_COLUMN_PROFILE_SQL),
    "date_format_audit": (jobs.date_format_audit, sql.DATE_FORMAT_AUDIT_SQL),
    "coordinate_parse_audit": (jobs.coordinate_parse_audit, sql.COORDINATE_PARSE_AUDIT_SQL),
    "duplicate_record_counts": (jobs.duplicate_record_counts, sql.DUPLICATE_RECORD_COUNTS_SQL),
    "duplicate_place_groups": (jobs.duplicate_place_groups, sql.DUPLICATE_PLACE_GROUPS_SQL),
    "top_locations": (jobs.top_locations, sql.TOP_LOCATIONS_SQL),
    "shared_location_categories": (jobs.shared_location_categories, sql.SHARED_LOCATION_CATEGORIES_SQL),
    "category_year_rollup": (jobs.category_year_rollup, sql.CATEGORY_YEAR_ROLLUP_SQL),
    "cumulative_counts_by_year": (jobs.cumulative_counts_by_year, sql.CUMULATIVE_COUNTS_BY_YEAR_SQL),
    "annual_yoy_change": (jobs.annual_yoy_change, sql.ANNUAL_YOY_CHANGE_SQL),
    "decade_counts_per_cell": (jobs.decade_counts_per_cell, sql.DECADE_COUNTS_PER_CELL_SQL),
    "hemisphere_seasonality": (jobs.hemisphere_seasonality, sql.HEMISPHERE_SEASONALITY_SQL),
    "first_last_event_per_cell": (jobs.first_last_event_per_cell, sql.FIRST_LAST_EVENT_PER_CELL_SQL),
    "cell_neighbourhood_density": (jobs.cell_neighbourhood_density, sql.CELL_NEIGHBOURHOOD_DENSITY_SQL),
    "top_category_per_cell": (jobs.top_category_per_cell, sql.TOP_CATEGORY_PER_CELL_SQL),
    "multi_resolution_heatmap": (jobs.multi_resolution_heatmap, sql.MULTI_RESOLUTION_HEATMAP_SQL),
    "moving_average_monthly": (jobs.moving_average_monthly, sql.MOVING_AVERAGE_MONTHLY_SQL),
    "monthly_count_anomalies": (jobs.monthly_count_anomalies, sql.MONTHLY_COUNT_ANOMALIES_SQL),
}

ORDERED = {"category_breakdown", "group_totals", "group_options", "top_cells", "category_options", "annual_volume",
           "seasonality", "yoy_changes", "top_regions", "top_locations"}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _duck(folder):
    con = duckdb.connect()
    for name in ("place_records", "category_taxonomy", "record_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    fn, text = CASES[name]
    df = fn(spark, path)
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    res = _duck(path).execute(text)
    want = [tuple(_norm(x) for x in r) for r in res.fetchall()]
    assert df.columns == [d[0] for d in res.description]
    if name in ORDERED and name != "top_locations":
        assert got == want
    else:
        assert sorted(got, key=_key) == sorted(want, key=_key)
