"""Approximate summaries against exact values, term counts against plain Python, and the
classifier's held-out acceptance."""

import math
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from geomarts import jobs
from geomarts.operators import marts, star
from geomarts.sources.tables import category_taxonomy, place_records


def test_approx_distinct_locations_within_bounds(spark, small_dir):
    exact = {r.geo_hash: r["count"] for r in star.dim_location(place_records(spark, small_dir)).groupBy("geo_hash").count().collect()}
    approx = {r.geo_hash: r.approx_locations for r in jobs.approx_distinct_locations_per_cell(spark, small_dir).collect()}
    assert set(approx) == set(exact)
    close = sum(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(approx[k] - v) <= max(0.15 * v, 2) for k, v in exact.items())


def test_approx_quantiles_within_rank_bounds(spark, small_dir):
    totals = sorted(r.total_count for r in marts.region_comparison(place_records(spark, small_dir), category_taxonomy(spark, small_dir)).collect())
    n = len(totals)
    row = jobs.approx_cell_count_quantiles(spark, small_dir).first()
    assert row.max_count == totals[-1]
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        exact_rank = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(totals) if v == got]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1


def test_stratified_sample_bounds(spark, small_dir):
    sample = jobs.stratified_map_sample(spark, small_dir).collect()
    again = jobs.stratified_map_sample(spark, small_dir).collect()
    assert sorted(map(tuple, sample), key=str) == sorted(map(tuple, again), key=str)
    from geomarts.operators.events import place_events

    sizes = {r.category_group: r["count"] for r in place_events(place_records(spark, small_dir), category_taxonomy(spark, small_dir)).groupBy("category_group").count().collect()}
    got = Counter(r.category_group for r in sample)
    p = 0.01
    for g, n in sizes.items():
        assert got[g] >= 1
        assert abs(got[g] - p * n) <= 4 * math.sqrt(n * p * (1 - p)) + 1 or got[g] == 1


def test_approx_top_cells_exact(spark, small_dir):
    cmp = marts.region_comparison(place_records(spark, small_dir), category_taxonomy(spark, small_dir))
    exact = {r.region: r.total_count for r in cmp.collect()}
    got = jobs.approx_top_cells(spark, small_dir).collect()
    c20 = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    assert len(got) == min(20, len(exact))
    assert all(exact[r.region] == r.approx_count and r.approx_count >= 0.99 * c20 for r in got)


def test_term_counts_match_python(spark, small_dir):
    tax = {r.category_name: r.category_group for r in category_taxonomy(spark, small_dir).collect()}
    occ, rec = Counter(), Counter()
    for r in place_records(spark, small_dir).where(F.col("category").isNotNull()).collect():
        words = [w.lower() for w in re.findall(r"[^\W\d_]+", r.description or "")]
        words = [w for w in words if len(w) >= 2]
        g = tax.get(r.category, "other")
        for w, c in Counter(words).items():
            occ[(g, w)] += c
            rec[(g, w)] += 1
    got = {(r.category_group, r.term): (r.occurrences, r.records) for r in jobs.description_term_counts(spark, small_dir).collect()}
    assert got == {k: (occ[k], rec[k]) for k in occ}


def test_distinct_names_estimate(spark, small_dir):
    exact = defaultdict(set)
    for r in place_records(spark, small_dir).where("category IS NOT NULL AND name IS NOT NULL").collect():
        exact[r.category].add(unicodedata.normalize("NFC", r.name).lower().strip())
    got = {r.category_name: r.approx_names for r in jobs.approx_distinct_names_per_category(spark, small_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - len(v)) <= 0.1 * len(v) for c, v in exact.items())


def test_classifier_acceptance(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = jobs.category_classifier(spark, folder).collect()
    acc = sum(r.category == r.predicted_category for r in rows) / len(rows)
    top = Counter(r.category for r in rows).most_common(1)[0][1] / len(rows)
    assert acc >= 0.85 and acc > top
    per = defaultdict(list)
    for r in rows:
        per[r.category].append(r.category == r.predicted_category)
    assert all(sum(v) / len(v) > 0.5 for v in per.values() if len(v) >= 50)


@pytest.mark.parametrize("term", ["falls", "  FALLS "])
def test_name_search_ignores_case(spark, small_dir, term):
    got = jobs.search_places_by_name(spark, small_dir, term).count()
    want = sum(
        1 for r in place_records(spark, small_dir).collect()
        if r.name is not None and "falls" in unicodedata.normalize("NFC", r.name).casefold()
    )
    assert got == want


def test_map_sample_does_not_depend_on_partitions(spark, small_dir):
    from geomarts.operators.approx import stratified_map_sample
    from geomarts.sources.tables import category_taxonomy, place_records

    raw, taxonomy = place_records(spark, small_dir), category_taxonomy(spark, small_dir)
    one, two = (stratified_map_sample(df, taxonomy, 0.1) for df in (raw, raw.repartition(7)))
    assert one.count() > 0 and one.exceptAll(two).count() == 0 and two.exceptAll(one).count() == 0


def test_map_sample_draws_each_copy_of_a_record(spark, small_dir):
    from geomarts.operators.approx import stratified_map_sample
    from geomarts.sources.tables import category_taxonomy

    # One made-up record, repeated.
    n, p = 25_000, 0.01
    raw = spark.range(n).selectExpr(
        "'caves' as category", "'47.5' as latitude", "'8.5' as longitude", "'Cave' as name", "'' as description", "'' as date"
    )
    for seed in range(3):
        got = stratified_map_sample(raw, category_taxonomy(spark, small_dir), p, seed).count()
        assert abs(got - p * n) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_one_letter_words_are_no_terms(spark):
    from geomarts.operators.text import terms

    row = spark.createDataFrame([("İ ab AB c",)], "description string").select(terms("description").alias("t")).first()
    assert row.t == ["ab", "ab"]
