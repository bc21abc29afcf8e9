"""One file with a JSON array, read in parts of any size. The records are made up for the tests."""

import json
import random

import pytest

from geomarts.sources.json_array import read_json_array
from geomarts.sources.tables import RAW_COLUMNS

TRICKY = ['quote " brace { bracket [', "back\\slash\\", '\\"', "]}],[{", "é漢😀\n\t", "", " {\"category\": 1}, ", "\\\\\\\\" * 9]


def write(folder, text):
    path = f"{folder}/records.json"
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def rows(spark, path, part_bytes):
    return sorted(map(repr, map(tuple, read_json_array(spark, path, part_bytes).collect())))


def test_rows_are_the_same_for_any_parts(spark, scratch):
    rng = random.Random(2)
    objects, expected = [], []
    for i in range(60):
        record = {c: rng.choice([*TRICKY, None]) for c in RAW_COLUMNS}
        record["latitude"] = rng.choice([None, "47.7500", "-0", "nan", "1e5"])
        expected.append(repr(tuple(record[c] for c in RAW_COLUMNS)))
        keys = rng.sample(RAW_COLUMNS, 6)
        shown = {k: record[k] for k in keys if record[k] is not None or rng.random() < 0.5}
        if rng.random() < 0.3:
            shown["tags"] = [{"nested": ["}", {"category": "x"}]}, []]
        text = json.dumps(shown, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 2]))
        if record["latitude"] in ("47.7500", "-0", "1e5"):
            text = text.replace(f'"latitude": "{record["latitude"]}"', f'"latitude": {record["latitude"]}')
        objects.append(text)
    path = write(scratch, " [" + ",\n ".join(objects) + " ]\n")
    for part_bytes in (1 << 20, 1009, 211):
        assert rows(spark, path, part_bytes) == sorted(expected)
    # Parts of a few bytes begin at every kind of place.
    path = write(scratch, "[" + ",".join(objects[:3]) + "]")
    for part_bytes in (5, 7):
        assert rows(spark, path, part_bytes) == sorted(expected[:3])


@pytest.mark.parametrize("text", ["[]", " [ \n ] "])
def test_empty_array(spark, scratch, text):
    path = write(scratch, text)
    assert rows(spark, path, 1000) == rows(spark, path, 1) == []


@pytest.mark.parametrize(
    "text",
    ["", "{}", "[{}", '[{"name": "a"}, {"name": "b', "[{}, {}] []", "[{},]", "[,{}]", "[{} {}]", "[{}, 1]", "[{}, [{}]]", "<html>", "[{}],[{}]"],
)
def test_anything_else_fails(spark, scratch, text):
    path = write(scratch, text)
    for part_bytes in (1000, 3):
        with pytest.raises(Exception, match="NotAnArray|not complete"):
            rows(spark, path, part_bytes)
