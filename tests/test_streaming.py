"""Streaming jobs: many micro-batches, out-of-order arrival, restarts and replays."""

import json

from pyspark.sql import functions as F

from geomarts import jobs
from geomarts.operators import marts
from geomarts.sources import deliveries as dv
from geomarts.sources import delivery_log
from geomarts.sources.delivery_log import DeliveryLog
from geomarts.sources.store import TableStore
from geomarts.sources.tables import category_taxonomy, record_files
from geomarts.streaming import deliveries as streams


def _split_log(spark, files, folder, parts):
    """Write the delivery log as ``parts`` Parquet files in table order."""
    rows = files.withColumn("_part", F.monotonically_increasing_id() % parts).cache()
    for p in range(parts):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/log/part={p:03d}")
    rows.unpersist()


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_stream_in_batches_with_restart_equals_batch(spark, small_dir, scratch):
    files = record_files(spark, small_dir)
    tax = category_taxonomy(spark, small_dir)
    _split_log(spark, files, scratch, 4)
    log = DeliveryLog(TableStore(spark, scratch + "/store"))
    counts, trends = streams.region_comparison(log, tax), streams.time_trends(log, tax)
    checkpoint = scratch + "/checkpoint"
    # First run sees two of the four files, the restarted run the rest.
    first = streams.delivery_stream(spark, scratch + "/log/part=00[01]", files_per_batch=1)
    streams.run_stream(first, log, checkpoint + "-a", [counts, trends])
    rest = streams.delivery_stream(spark, scratch + "/log", file_glob="*.parquet", files_per_batch=1)
    streams.run_stream(rest, log, checkpoint + "-b", [counts, trends])
    # Restart of a finished stream and a replayed batch change nothing.
    streams.run_stream(streams.delivery_stream(spark, scratch + "/log", files_per_batch=2), log, checkpoint + "-b", [counts, trends])
    assert not log.add(files)
    counts.refresh()
    trends.refresh()
    current = dv.current_records(files)
    assert _sorted(counts.read()) == _sorted(marts.region_comparison(current, tax))
    assert _sorted(trends.read()) == _sorted(marts.time_trends(current, tax))
    got_rows = _sorted(log.rows().select("file_name", "category", "latitude", "longitude", "name", "description", "date"))
    assert got_rows == _sorted(current.select("file_name", "category", "latitude", "longitude", "name", "description", "date"))


def test_marts_catch_up_after_missed_refresh(spark, small_dir, scratch):
    files = record_files(spark, small_dir)
    tax = category_taxonomy(spark, small_dir)
    log = DeliveryLog(TableStore(spark, scratch))
    counts, heat = streams.region_comparison(log, tax), streams.geo_heatmap(log, tax)
    early = files.where(F.col("delivered_at") < F.lit("2024-05-01").cast("timestamp_ntz"))
    log.add(early)
    counts.refresh()
    # A crash after the log's commit, and one after that of the totals: the next refresh makes up for both.
    log.add(files)
    heat.totals.refresh()
    for _ in range(2):
        counts.refresh()
        heat.refresh()
    current = dv.current_records(files)
    assert _sorted(counts.read()) == _sorted(marts.region_comparison(current, tax))
    assert _sorted(heat.read()) == _sorted(marts.geo_heatmap(current, tax))


def test_first_delivery_counts_for_alerts(spark, small_dir, scratch):
    files = record_files(spark, small_dir)
    log = DeliveryLog(TableStore(spark, scratch), keep="first")
    log.add(files.where(F.col("delivered_at") >= F.lit("2024-05-01").cast("timestamp_ntz")))
    log.add(files)
    state = {r.file_name: r.delivered_at for r in log.current().collect()}
    decoded = dv.decode_deliveries(files).where("good").groupBy("file_name").agg(F.min("delivered_at").alias("t"))
    assert state == {r.file_name: r.t for r in decoded.collect()}


def _deliveries(spark, *rows):
    """Made-up deliveries: (file name, day of January, [(category, latitude)]), or a text as a bad payload."""
    payload = lambda records: records if isinstance(records, str) else json.dumps([{"category": c, "latitude": lat, "longitude": 0} for c, lat in records])
    df = spark.createDataFrame([(name, f"2024-01-{day:02d} 00:00:00", payload(r)) for name, day, r in rows], "file_name string, at string, payload string")
    return df.select("file_name", F.col("at").cast("timestamp_ntz").alias("delivered_at"), "payload")


def _files_of(table):
    return {part: table.state()["parts"][part] for part in table.state()["parts"]}


def test_only_what_a_batch_changes_is_written(spark, small_dir, scratch):
    tax = category_taxonomy(spark, small_dir)
    log = DeliveryLog(TableStore(spark, scratch))
    mart = streams.region_comparison(log, tax)
    log.add(_deliveries(spark, ("a", 2, [("caves", 1), ("caves", 50)]), ("b", 2, [("tornadoes", 1)]), ("bad", 2, "<html>")))
    mart.refresh()
    before, log_before = _files_of(mart.table), _files_of(log.table)
    # The file "a" comes again without its southern record; an older delivery of "b" and repeated rows change nothing.
    log.add(_deliveries(spark, ("a", 3, [("caves", 50)]), ("a", 3, [("caves", 50)]), ("b", 1, [("caves", 80)]), ("bad", 2, "<html>")))
    mart.refresh()
    after, log_after = _files_of(mart.table), _files_of(log.table)
    south, north = str(5 // streams.BAND_ROWS), str(250 // streams.BAND_ROWS)
    assert before.keys() == after.keys() == {south, north} and before[north] == after[north] and before[south] != after[south]
    assert log_before.items() < log_after.items() and len(log_after) == 2
    added = log.table.read(log_after.keys() - log_before.keys()).collect()
    assert sorted((r.file_name, r.kept, r.records is None) for r in added) == [("a", True, False), ("b", False, True)]
    assert {(r.region, r.total_count) for r in mart.read().collect()} == {("1:0", 1), ("50:0", 1)}
    assert [(r.file_name, r.payload) for r in log.quarantined().collect()] == [("bad", "<html>")]
    commits = (log.table.state()["number"], mart.table.state()["number"])
    assert not log.add(_deliveries(spark, ("a", 3, [("caves", 50)]), ("bad", 2, "<html>")))
    mart.refresh()
    assert commits == (log.table.state()["number"], mart.table.state()["number"])
    # An empty redelivery takes the last record of a part away.
    log.add(_deliveries(spark, ("b", 5, [])))
    mart.refresh()
    assert _files_of(mart.table) == {north: after[north]}


def test_merged_parts_hold_the_same_rows(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(delivery_log, "MOST_PARTS", 3)
    tax = category_taxonomy(spark, small_dir)
    log = DeliveryLog(TableStore(spark, scratch))
    mart = streams.region_comparison(log, tax)
    for day in range(1, 8):
        log.add(_deliveries(spark, ("same", day, [("caves", day)]), (f"file {day}", day, [("caves", 40), ("tornadoes", day)])))
        if day % 3 == 0:
            mart.refresh()
    mart.refresh()
    assert len(log.table.state()["parts"]) <= 3
    assert {(r.region, r.total_count) for r in mart.read().collect()} == {("40:0", 7), ("7:0", 2), *((f"{d}:0", 1) for d in range(1, 7))}
    assert log.current().where("file_name = 'same'").count() == 1
    assert log.table.read().where("kept").count() < 14


def test_alerts_are_raised_corrected_and_withdrawn_once(spark, small_dir, scratch):
    """Three caves in one cell raise an alert; earlier deliveries that come late move it."""
    tax = category_taxonomy(spark, small_dir)
    log = DeliveryLog(TableStore(spark, scratch), keep="first")
    alerts = streams.HotCellAlerts(log, tax, threshold=3)
    caves = lambda n, latitude=10: [("caves", latitude)] * n

    def after(*rows):
        log.add(_deliveries(spark, *rows))
        alerts.refresh()
        # A restarted job begins with another refresh.
        streams.HotCellAlerts(log, tax, threshold=3).refresh()
        return [(r.region, r.alert_at.day, r.count_at_alert) for r in alerts.read().collect()]

    assert after(("a", 10, caves(2))) == []
    assert after(("b", 12, caves(2))) == [("10:0", 12, 4)]
    assert after(("c", 14, caves(5)), ("d", 14, caves(1, 60))) == [("10:0", 12, 4)]
    assert after(("e", 11, caves(1))) == [("10:0", 11, 3)]
    # Earlier first deliveries of three files hold fewer records, so two are left.
    assert after(("a", 1, []), ("c", 1, []), ("b", 1, caves(1))) == []
    feed = sorted((r.part, r.region, r.change, r.alert_at and r.alert_at.day, r.count_at_alert) for r in alerts.feed.read().collect())
    assert [row[1:] for row in feed] == [("10:0", "raised", 12, 4), ("10:0", "corrected", 11, 3), ("10:0", "withdrawn", None, None)]


def test_stream_jobs_read_a_folder_of_parts(spark, small_dir, odd_dir, scratch):
    files = record_files(spark, small_dir)
    files.repartition(3).write.parquet(f"{scratch}/record_files.parquet")
    one, many = jobs.streaming_file_ingest(spark, small_dir), jobs.streaming_file_ingest(spark, scratch)
    assert many.count() > 0 and _sorted(one) == _sorted(many)
    windows = jobs.streaming_delivery_windows(spark, scratch)
    assert windows.count() > 0


def test_incremental_load_keeps_sources_apart(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        loaded = jobs.incremental_load_upsert(spark, folder).drop("applied_at")
        assert _sorted(loaded) == _sorted(jobs.ingest_json_files(spark, folder))


def test_payloads_that_are_no_text_are_bad():
    assert dv.decode_payload('[{"name": "\\ud800"}]') == (False, None)
    assert dv.decode_payload('[{"name": ' + "[" * 900 + "]" * 900 + "}]")[0] in (True, False)
    assert dv.decode_payload('[{"name": ' + "[" * 200_000 + "]" * 200_000 + "}]") == (False, None)
