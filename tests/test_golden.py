"""Twelve hand-made records with expected warehouse outputs."""

import datetime as dt

from geomarts.operators import marts, reports, star
from tests.conftest import raw_frame

# Made-up records for the test: duplicates, unknown and odd dates, unusable coordinates.
GOLDEN = [
    {"category": "tornadoes", "latitude": "10.05", "longitude": "20.05", "name": "A", "description": "x", "date": "2000-01-02"},
    {"category": "tornadoes", "latitude": "10.05", "longitude": "20.05", "name": "A", "description": "y", "date": "2000-01-02"},
    {"category": "tornadoes", "latitude": "10.15", "longitude": "20.15", "name": "B", "date": "2003-01-15"},
    {"category": "caves", "latitude": "10.05", "longitude": "20.05", "name": "C", "date": None},
    {"category": "ufo_sightings", "latitude": "10.1", "longitude": "20.1", "name": "D", "date": "2003-07-04T21:00:00"},
    {"category": "waterfalls", "latitude": "10.1", "longitude": "20.1", "name": "E", "date": ""},
    {"category": "meteorite_landings", "latitude": "0.6", "longitude": "-0.05", "name": "F", "date": "0860-05-19"},
    {"category": "earthquakes", "latitude": "0.7", "longitude": "-0.05", "name": "G", "date": "1908-12-28"},
    {"category": "volcanoes", "latitude": "0.7", "longitude": "-0.05", "name": "H", "date": "2101-01-01"},
    {"category": "bigfoot_sightings", "latitude": "47.7511", "longitude": "-120.7401", "name": None, "date": "2000-06-16"},
    {"category": "tornadoes", "latitude": None, "longitude": None, "name": "I", "date": "2004-01-10"},
    {"category": "caves", "name": "J", "date": "2001-02-30"},
]


def test_golden_dimensions_and_fact(spark, small_dir):
    from geomarts.sources.tables import category_taxonomy

    raw = raw_frame(spark, GOLDEN)
    tax = category_taxonomy(spark, small_dir)
    assert star.dim_category(raw, tax).count() == 8
    assert star.dim_location(raw).count() == 6
    assert star.dim_date(raw).count() == 5
    fact = star.fct_events(raw)
    assert fact.count() == 12
    assert fact.select("event_id").distinct().count() == 11


def test_golden_region_comparison(spark, small_dir):
    from geomarts.sources.tables import category_taxonomy

    rows = marts.region_comparison(raw_frame(spark, GOLDEN), category_taxonomy(spark, small_dir)).collect()
    got = {r.region: tuple(r)[1:] for r in rows}
    assert got == {
        "10:20": (6, 3, 1, 1, 50.0, 16.67),
        "0.4:-0.2": (1, 0, 1, 0, 0.0, 100.0),
        "0.6000000000000001:-0.2": (2, 2, 0, 0, 100.0, 0.0),
        "47.6:-120.80000000000001": (1, 0, 0, 1, 0.0, 0.0),
    }


def test_golden_time_trends(spark, small_dir):
    from geomarts.sources.tables import category_taxonomy

    rows = marts.time_trends(raw_frame(spark, GOLDEN), category_taxonomy(spark, small_dir)).collect()
    got = sorted((r.year, r.month, r.season, r.category_name, r.event_count, r.yoy_change_pct) for r in rows)
    assert got == [
        (1908, 12, "winter", "earthquakes", 1, None),
        (2000, 1, "winter", "tornadoes", 2, None),
        (2000, 6, "summer", "bigfoot_sightings", 1, None),
        (2003, 1, "winter", "tornadoes", 1, -50.0),
        (2004, 1, "winter", "tornadoes", 1, 0.0),
    ]


def test_golden_heatmap_profile_and_totals(spark, small_dir):
    from geomarts.sources.tables import category_taxonomy

    raw = raw_frame(spark, GOLDEN)
    tax = category_taxonomy(spark, small_dir)
    heat = marts.geo_heatmap(raw, tax).collect()
    assert len(heat) == 7
    hz = [r for r in heat if r.geo_hash == "10:20" and r.category_group == "hazard"][0]
    assert (hz.event_count, hz.latitude, hz.longitude) == (3, 10.0833, 20.0833)
    assert marts.region_profile(raw, tax).count() == 8
    totals = reports.group_totals(reports.category_breakdown(star.fct_events(raw), star.dim_category(raw, tax)))
    assert [tuple(r) for r in totals.collect()] == [("hazard", 6), ("landmark", 3), ("anomaly", 2), ("other", 1)]


def test_staging_keeps_rows_and_stamp(spark):
    raw = raw_frame(spark, GOLDEN)
    stamp = dt.datetime(2025, 1, 1)
    staged = star.stage(raw, stamp).collect()
    assert len(staged) == 12 and {r.loaded_at for r in staged} == {stamp}


def test_fact_by_join_equals_derived_keys(spark, small_dir):
    from geomarts.sources.tables import category_taxonomy, place_records

    raw = place_records(spark, small_dir)
    tax = category_taxonomy(spark, small_dir)
    derived = star.fct_events(raw)
    joined = star.fct_events_by_join(raw, star.dim_category(raw, tax), star.dim_location(raw), star.dim_date(raw))
    assert derived.exceptAll(joined).count() == 0 and joined.exceptAll(derived).count() == 0
