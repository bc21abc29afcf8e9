"""Delivered-file decoding, current deliveries and loads."""

import pandas as pd
import pytest

from geomarts import jobs
from geomarts.sources import deliveries as dv
from geomarts.sources.tables import record_files


def test_decode_keeps_token_text():
    good, recs = dv.decode_payload(
        '[{"category": "caves", "latitude": 47.750, "longitude": -0.0, "name": null, "x": 1, "date": true},'
        ' {"latitude": NaN, "longitude": Infinity, "name": [1, {"a" : 2.50}], "description": {"k" : "v"}}]'
    )
    assert good
    assert recs[0]["latitude"] == "47.750" and recs[0]["longitude"] == "-0.0" and recs[0]["date"] == "true"
    assert recs[0]["name"] is None and recs[0]["keys"] == ["category", "latitude", "longitude", "name", "x", "date"]
    assert recs[1]["latitude"] == "NaN" and recs[1]["longitude"] == "Infinity"
    assert recs[1]["name"] == '[1,{"a":2.50}]' and recs[1]["description"] == '{"k":"v"}'


@pytest.mark.parametrize(
    "payload,good",
    [("[]", True), ("  [ {} ]\n", True), ('[{"a": 1}, 1]', False), ('[{"a": 1}', False),
     ("<html>error</html>", False), ('[{"a": 1}] tail', False), ('{"a": 1}', False), ("[null]", False), ("", False)],
)
def test_good_and_bad_payloads(payload, good):
    assert dv.decode_payload(payload)[0] is good


def _brute_force_current(rows):
    """Latest good delivery per file, decoded in plain Python."""
    best = {}
    for r in rows:
        ok, recs = dv.decode_payload(r.payload)
        if ok and (r.file_name not in best or r.delivered_at > best[r.file_name][0]):
            best[r.file_name] = (r.delivered_at, recs)
    out = []
    for name, (_, recs) in best.items():
        for rec in recs:
            out.append((name,) + tuple(rec[c] for c in ("category", "latitude", "longitude", "name", "description", "date")))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_ingest_matches_brute_force(spark, request, folder):
    path = request.getfixturevalue(folder)
    rows = record_files(spark, path).collect()
    got = sorted((tuple(r) for r in jobs.ingest_json_files(spark, path).collect()), key=str)
    assert got == _brute_force_current(rows)


def test_schema_drift_counts(spark, small_dir):
    rows = record_files(spark, small_dir).collect()
    expected = {}
    current = {}
    for r in rows:
        ok, recs = dv.decode_payload(r.payload)
        if ok and (r.file_name not in current or r.delivered_at > current[r.file_name][0]):
            current[r.file_name] = (r.delivered_at, recs)
    for name, (_, recs) in current.items():
        for rec in recs:
            for k in rec["keys"]:
                n, files = expected.get(k, (0, set()))
                expected[k] = (n + 1, files | {name})
    got = {r.key_name: (r.objects_with_key, r.files_with_key, r.expected) for r in jobs.schema_drift_report(spark, small_dir).collect()}
    six = {"category", "latitude", "longitude", "name", "description", "date"}
    assert got == {k: (n, len(f), k in six) for k, (n, f) in expected.items()}


def test_json_lines_round_trip(spark, small_dir, scratch):
    from geomarts.sources import json_lines
    from geomarts.sources.tables import place_records

    raw = place_records(spark, small_dir)
    json_lines.write_json_lines(raw, scratch + "/jsonl", 8)
    back = json_lines.read_json_lines(spark, scratch + "/jsonl", strict=True)
    assert raw.exceptAll(back).count() == 0 and back.exceptAll(raw).count() == 0


def test_a_batch_is_decoded_in_blocks(monkeypatch):
    monkeypatch.setattr(dv, "BLOCK_CHARS", 100)
    payloads = ['[{"name": "%d"}]' % i for i in range(50)] + [None, "no JSON"]
    blocks = list(dv.decoded_blocks(iter([pd.Series(payloads[:30]), pd.Series(payloads[30:])])))
    assert max(len(block) for block in blocks) <= 8
    assert [tuple(row) for block in blocks for row in block.itertuples(index=False)] == [dv.decode_payload(p) for p in payloads]


def test_payloads_leave_a_batch_one_by_one(monkeypatch):
    monkeypatch.setattr(dv, "BLOCK_CHARS", 100)
    taken = []

    class Payload:
        def as_py(self):
            taken.append(self)
            return '[{"name": "a"}]'

    blocks = dv.decode_payloads.func(iter([[Payload() for _ in range(50)]]))
    assert len(next(blocks)) == len(taken) < 10
