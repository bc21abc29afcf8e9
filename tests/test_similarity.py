"""Similar regions against a comparison of all pairs."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from geomarts.operators import similarity
from geomarts.operators.events import place_events
from geomarts.sources.tables import category_taxonomy, place_records

from .conftest import raw_frame


def expected(places, k=5, min_events=10):
    counts = defaultdict(Counter)
    for r in places:
        counts[r.region][r.category] += 1
    busy = {region: c for region, c in counts.items() if c.total() >= min_events}
    square = {region: sum(n * n for n in c.values()) for region, c in busy.items()}
    rows = {}
    for region, mine in busy.items():
        squared = lambda other: Fraction(sum(n * busy[other][c] for c, n in mine.items()) ** 2, square[region] * square[other])
        ranked = sorted((-squared(other), other) for other in busy if other != region)[:k]
        rows |= {(region, i + 1): (other, math.sqrt(-value)) for i, (value, other) in enumerate(ranked)}
    return rows


def labelled(raw, taxonomy):
    from geomarts.functions.coords import cell_label

    return place_events(raw, taxonomy).select(cell_label("cell_i", "cell_j").alias("region"), "category").collect()


def check(raw, taxonomy):
    got = {(r.region, r.rank): (r.similar_region, r.similarity) for r in similarity.similar_regions(raw, taxonomy).collect()}
    want = expected(labelled(raw, taxonomy))
    assert {key: value[0] for key, value in got.items()} == {key: value[0] for key, value in want.items()}
    assert all(got[key][1] == pytest.approx(want[key][1], abs=1e-12) for key in want)
    return len(want)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_similar_regions_of_stored_records(spark, request, folder):
    path = request.getfixturevalue(folder)
    check(place_records(spark, path), category_taxonomy(spark, path))


def test_similar_regions_of_many_mixes(spark, small_dir, monkeypatch):
    """Made-up regions, many with one mix, some with nothing in common, in slices of a few mixes."""
    monkeypatch.setattr(similarity, "SLICE", 7)
    rng = random.Random(6)
    names = ["caves", "tornadoes", "volcanoes", "unknown a", "unknown b"]
    rows = []
    for cell in range(140):
        weights = rng.choice([[1, 0, 0, 0, 0], [2, 1, 0, 0, 0], [rng.random() ** 3 for _ in names]])
        for name in rng.choices(names, weights, k=rng.choice([9, 10, 12, 30])):
            rows.append({"category": name, "latitude": str(cell % 12 + 0.1), "longitude": str(cell // 12 + 0.1)})
    taxonomy = category_taxonomy(spark, small_dir)
    assert check(raw_frame(spark, rows), taxonomy) > 400
    # Fewer regions than are asked for, and none.
    assert check(raw_frame(spark, [row for row in rows if row["longitude"] == "0.1" and row["latitude"] < "11"][:60]), taxonomy) < 30
    assert check(raw_frame(spark, rows[:3]), taxonomy) == 0
