"""Cleaned records, changes between deliveries and the stored dashboard reports."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from geomarts import jobs
from geomarts.plans import dashboard
from geomarts.sources import tables
from geomarts.sources.store import TableStore


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_changes_lead_to_the_current_records(spark, request, folder):
    path = request.getfixturevalue(folder)
    files = defaultdict(Counter)
    changes = jobs.record_change_feed(spark, path).collect()
    for r in sorted(changes, key=lambda r: r.delivered_at):
        files[r.file_name][tuple(r)[3:9]] += r.copies if r.change == "added" else -r.copies
    current = defaultdict(Counter)
    for r in jobs.ingest_json_files(spark, path).collect():
        current[r.file_name][tuple(r)[1:]] += 1
    assert {f: +c for f, c in files.items() if +c} == current
    assert all(n >= 0 for c in files.values() for n in c.values())


def test_a_correction_is_one_record_removed_and_one_added(spark):
    payloads = ['[{"name": "a"}, {"name": "b"}, {"name": "b"}]', "broken", '[{"name": "a"}, {"name": "b"}, {"name": "c"}]', "[]"]
    log = [("f", f"2024-01-0{i + 1} 00:00:00", p) for i, p in enumerate(payloads)]
    files = spark.createDataFrame(log + log[:1], "file_name string, at string, payload string")
    files = files.select("file_name", F.col("at").cast("timestamp_ntz").alias("delivered_at"), "payload")
    got = jobs.delivery_audits.record_changes(jobs.dv.decode_deliveries(files)).collect()
    assert {(r.delivered_at.day, r.change, r.name, r.copies) for r in got} == {
        (1, "added", "a", 1), (1, "added", "b", 2), (3, "removed", "b", 1), (3, "added", "c", 1),
        (4, "removed", "a", 1), (4, "removed", "b", 1), (4, "removed", "c", 1),
    }


def test_dashboard_is_served_from_one_build(spark, small_dir, scratch):
    store = TableStore(spark, scratch)
    files, taxonomy = tables.record_files(spark, small_dir), tables.category_taxonomy(spark, small_dir)
    first = {tuple(r) for r in dashboard.refresh_dashboard(spark, files, taxonomy, store).collect()}
    versions = store.current("reports", "dashboard"), store.current("marts", "geo_heatmap")
    again = {tuple(r) for r in dashboard.refresh_dashboard(spark, files, taxonomy, store).collect()}
    assert again == first and len(first) == 13
    assert versions == (store.current("reports", "dashboard"), store.current("marts", "geo_heatmap"))
    current = jobs.ingest_json_files(spark, small_dir).where("category is not null")
    rows = {name: (n, total) for name, n, total in first}
    assert rows["category_breakdown"] == (current.select("category").distinct().count(), current.count())
    assert rows["group_options"][1] is None and rows["category_options"][1] is None
