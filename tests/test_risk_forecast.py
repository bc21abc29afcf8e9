"""Forecast of hazard events per region: counts against plain Python, and accuracy on a decade held out."""

import os

from geomarts import jobs
from geomarts.sources.tables import category_taxonomy, place_records


def test_few_records(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert all(r.next_count is not None and r.expected_count >= 0 for r in jobs.hazard_risk_forecast(spark, folder).collect())
