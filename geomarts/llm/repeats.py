"""Removal of every byte in a long string that occurs twice in the corpus.

Suffix arrays find the repeated strings, but no array could hold the whole corpus. So the places
where a long string may start are first dealt out by content: the *anchor* of a place is the
short substring with the smallest hash among those in the next DEPTH bytes. Equal strings have equal
anchors. Neighbouring places with one anchor form a *region*, the text from the first of them to
the end of the last one's string. Regions with one anchor and equal text settle each other; only
regions that share an anchor but differ in text are sorted, anchor by anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .hashing import Substrings, mix
from .scratch import small_side
from .suffixes import common_prefixes, suffix_array

# Shortest repeated string that is removed, in bytes, and the length of an anchor.
DEPTH = 400
ANCHOR = 48
# Text that one suffix array holds, about, and regions of one anchor that are sorted together.
SHARD_BYTES = 1_000_000
GROUP_REGIONS = 8_000

REGION = "doc_id long, start int, stop int, anchor long, content long"
FOUND = "doc_id long, start int, stop int, string long"


def regions(data: np.ndarray, depth: int = DEPTH, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """First and last start, anchor hash and text hash of each region of one document."""
    if len(data) < depth:
        return tuple(np.empty(0, dtype=t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    substrings = Substrings(data)
    n = len(data) - anchor + 1
    hashes = substrings.hash(slice(0, n), slice(anchor, anchor + n))
    # The place in the low bits: of equal hashes, the leftmost is the smallest.
    bits = np.uint64(n.bit_length())
    least, width = (hashes >> bits << bits) | np.arange(n, dtype=np.uint64), 1
    window = depth - anchor + 1
    while 2 * width <= window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if window > width:
        least = np.minimum(least[: width - window], least[window - width :])
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    last = np.append(first[1:], len(place)) - 1
    text = substrings.hash(first, last + depth) ^ mix((place[first] - first).astype(np.uint64))
    return first, last, hashes[place[first]], text


def _region_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, data in zip(batch["doc_id"].to_pylist(), batch["data"]):
            first, last, anchor, text = regions(np.frombuffer(data.as_py(), dtype=np.uint8))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": np.full(len(first), doc_id, dtype=np.int64),
                    "start": first.astype(np.int32),
                    "stop": last.astype(np.int32),
                    "anchor": anchor.view(np.int64),
                    "content": text.view(np.int64),
                }
            )


def repeated_places(texts: list[bytes], depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """Which places of the joined texts start a string that another place starts too.

    A place counts if ``depth`` bytes of its text follow. Returns a flag and the number of the
    string for each byte of the texts, joined by a byte that UTF-8 never has.
    """
    joined = np.frombuffer(b"\xff".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    order = suffix_array(joined, depth)
    string = np.cumsum(common_prefixes(joined, order) < depth)
    starts = (np.repeat(ends, np.diff(ends, prepend=-1))[: len(joined)] - np.arange(len(joined))) >= depth
    often = np.bincount(string, starts[order]) > 1
    number = np.empty(len(joined), dtype=np.int32)
    number[order] = string
    return often[number] & starts, number


def _sort_shard(table: pa.Table) -> pa.Table:
    """Runs of repeated places in one shard of regions.

    Where an anchor has more regions than fit one shard, equal strings may lie in several. Then
    each string that the shard has but once is named by a hash, as is one place of each other.
    """
    texts, rows = [t.as_py() for t in table["text"]], table.drop_columns("text").to_pylist()
    flags, number = repeated_places(texts)
    out: dict[str, list] = {"doc_id": [], "start": [], "stop": [], "string": []}

    def add(row: dict, starts, stops, strings) -> None:
        for values, new in zip(out.values(), ([row["doc_id"]] * len(starts), starts, stops, strings)):
            values.extend(new)

    at, named = 0, set()
    for row, text in zip(rows, texts):
        places = len(text) - DEPTH + 1
        flag = flags[at : at + places]
        edge = np.flatnonzero(np.diff(flag.astype(np.int8), prepend=0, append=0))
        add(row, (row["start"] + edge[::2]).tolist(), (row["start"] + edge[1::2] - 1).tolist(), [None] * (len(edge) // 2))
        if row["parts"] > 1:
            new = np.array([i for i in range(places) if not (number[at + i] in named or named.add(number[at + i]))], dtype=np.int64)
            strings = Substrings(np.frombuffer(text, dtype=np.uint8)).hash(new, new + DEPTH)
            add(row, (row["start"] + new).tolist(), (row["start"] + new).tolist(), strings.view(np.int64).tolist())
        at += len(text) + 1
    return pa.table(
        {"doc_id": pa.array(out["doc_id"], pa.int64()), "start": pa.array(out["start"], pa.int32()), "stop": pa.array(out["stop"], pa.int32()), "string": pa.array(out["string"], pa.int64())}
    )


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])))
def _merged(starts: pa.Array) -> pa.Array:
    """Disjoint spans, ascending, that cover the strings at all these runs of places."""
    out = []
    for found in starts.to_pylist():
        spans: list[dict] = []
        for start, stop in sorted((s["start"], s["stop"]) for s in found):
            if spans and start <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], stop + DEPTH)
            else:
                spans.append({"start": start, "end": stop + DEPTH})
        out.append(spans)
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


@F.arrow_udf(T.BinaryType())
def _without(data: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for value, cut in zip(data, spans):
        value, last, kept = value.as_py(), 0, []
        for span in cut.as_py() or []:
            kept.append(value[last : span["start"]])
            last = span["end"]
        out.append(b"".join([*kept, value[last:]]))
    return pa.array(out, pa.binary())


def repeated_spans(rows: DataFrame, scratch, group_regions: int = GROUP_REGIONS) -> DataFrame:
    """doc_id and spans (start, end in bytes) of the repeated strings in ``rows`` (doc_id, data)."""
    found = scratch.save(rows.mapInArrow(_region_rows, REGION), "regions")
    # Copies are combined before each shuffle, so text that many documents share is no burden.
    contents = found.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in ("doc_id", "start", "stop"))
    )
    contents = scratch.save(contents, "contents")
    equal = found.join(contents.filter("n > 1").select("anchor", "content"), ["anchor", "content"])

    anchors = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    parts = F.ceil(F.col("texts") / group_regions).cast("int")
    differing = scratch.save(
        contents.join(anchors, "anchor").select(
            "doc_id", "start", "stop", "anchor", parts.alias("parts"), F.pmod(F.xxhash64("content"), parts).alias("part")
        ),
        "differing",
    )
    size = differing.agg(F.sum(F.col("stop") - F.col("start") + DEPTH)).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor", "part"), F.lit(size // SHARD_BYTES + 1))
    text = F.substring("data", F.col("start") + 1, F.col("stop") - F.col("start") + DEPTH)
    sorted_runs = scratch.save(
        rows.join(small_side(differing), "doc_id")
        .select("doc_id", "start", "parts", shard.alias("shard"), text.alias("text"))
        .groupBy("shard")
        .applyInArrow(_sort_shard, FOUND),
        "runs",
    )
    strings = sorted_runs.filter("string is not null")
    across = strings.join(strings.groupBy("string").count().filter("count > 1").select("string"), "string")
    run = "doc_id", "start", "stop"
    places = equal.select(*run).union(sorted_runs.filter("string is null").select(*run)).union(across.select(*run))
    # A document's runs are at most as many as its bytes.
    runs = places.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("runs"))
    return runs.select("doc_id", _merged("runs").alias("spans"))


def remove_repeats(docs: DataFrame, scratch, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, kept (the bytes that are left), spans (what was cut), n_bytes of every document.

    Each byte goes that lies in a string of DEPTH bytes which also starts anywhere else, in the same
    document or another; strings don't cross documents, and both occurrences go.

    A null text is empty. Rows that repeat an id repeat each other's text, and lose it. A row without
    an id keeps its text and repeats nothing. An empty table gives an empty result.
    """
    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("data")
    )
    spans = scratch.save(repeated_spans(rows.filter("doc_id is not null"), scratch), "spans")
    cut = rows.join(small_side(spans), "doc_id", "left")
    return cut.select(
        "doc_id",
        F.octet_length("data").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.when(F.col("spans").isNull(), F.col("data")).otherwise(_without("data", "spans")).alias("kept"),
    )
