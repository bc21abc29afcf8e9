"""Region history: at any moment it equals the region comparison over the deliveries known by then."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geomarts import jobs
from geomarts.operators import marts
from geomarts.sources import deliveries as dv
from geomarts.sources.tables import category_taxonomy, record_files

COUNTS = ["region", "total_count", "hazard_count", "landmark_count", "anomaly_count"]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_history_gives_the_counts_of_any_moment(spark, request, folder):
    path = request.getfixturevalue(folder)
    history = [r.asDict() for r in jobs.region_history(spark, path).collect()]
    files, taxonomy = record_files(spark, path), category_taxonomy(spark, path)
    times = sorted(r.delivered_at for r in files.select("delivered_at").distinct().collect())
    for moment in (times[0] - dt.timedelta(seconds=1), times[len(times) // 2], times[-3], times[-1]):
        known = files.where(F.col("delivered_at") <= F.lit(str(moment)).cast("timestamp_ntz"))
        want = {tuple(r) for r in marts.region_comparison(dv.current_records(known), taxonomy).select(COUNTS).collect()}
        valid = [h for h in history if h["valid_from"] <= moment and (h["valid_to"] is None or moment < h["valid_to"])]
        assert len(valid) == len(want) and {tuple(h[c] for c in COUNTS) for h in valid} == want


def test_periods_touch_only_where_counts_change(spark, small_dir):
    regions = {}
    for r in sorted(jobs.region_history(spark, small_dir).collect(), key=lambda r: (r.region, r.valid_from)):
        before = regions.get(r.region)
        if before:
            assert before.valid_to <= r.valid_from
            assert before.valid_to < r.valid_from or [before[c] for c in COUNTS] != [r[c] for c in COUNTS]
        regions[r.region] = r
    assert regions
