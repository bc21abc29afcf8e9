"""Removal of repeated passages by content-defined chunks.

A chunk ends where a gear hash, which rolls over the last bytes, is largest among its neighbours. So its
ends depend on the text around them alone: after an insertion the chunks are soon the same again. Chunks
with one digest are copies, and the first stays. A run of copies is then extended byte by byte to both
sides, as far as the text equals that around the first occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from .scratch import small_side

# Shortest passage that is removed, in bytes: shorter ones are set phrases.
MIN_RUN = 120
# Bytes that the gear hash looks back on, a power of two.
REACH = 32
# A chunk ends where the hash is the largest of so many bytes to each side; chunks have three times as many.
APART = 16
# Bytes by which a run of equal chunks may be extended to each side.
BESIDE = 256
# Chunks are matched with the repeated ones in so many parts, so that only one part at a time is shuffled on disk.
PARTS = 2

# One random number per byte value, from a fixed seed: all tasks and runs must agree.
GEAR = np.random.Generator(np.random.PCG64(20)).integers(0, 1 << 64, 256, dtype=np.uint64)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hash at each byte: the sum of GEAR[byte] << age over the last REACH bytes.

    The sum over 2n bytes is the sum over n bytes, plus that of the n bytes before shifted by n.
    """
    h = GEAR[data]
    n = 1
    while n < REACH:
        h[n:] = h[n:] + (h[:-n] << np.uint64(n))
        n *= 2
    return h


def chunk_ends(data: bytes) -> np.ndarray:
    """Ends of the chunks of ``data``, ascending; the last is its length."""
    if len(data) <= 2 * APART:
        return np.array([len(data)] if data else [], dtype=np.int64)
    hashes = gear_hashes(np.frombuffer(data, dtype=np.uint8))
    largest, n = hashes, 1
    while n < APART:
        largest = np.maximum(largest[:-n], largest[n:])
        n *= 2
    middle = hashes[APART:-APART]
    marks = np.flatnonzero((middle >= largest[: len(middle)]) & (middle >= largest[APART + 1 :])) + APART + 1
    if (np.diff(marks) < APART).any():
        # Text that repeats itself every few bytes has equal hashes; there a chunk holds several repeats.
        chosen = [0]
        while chosen[-1] < len(marks):
            chosen.append(int(np.searchsorted(marks, marks[chosen[-1]] + APART)))
        marks = marks[chosen[:-1]]
    return np.append(marks, len(data))


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def digest(chunk: bytes) -> int:
    """64 bits of a strong digest; a passage is removed for several of them in a row."""
    return int.from_bytes(hashlib.blake2b(chunk, digest_size=8).digest(), "little", signed=True)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of each text; ``again`` marks one that the same text had before."""
    for batch in batches:
        counts, starts, sizes, digests, again = [], [], [], [], []
        for text in batch["text"]:
            data, start, seen = _bytes(text.as_py()), 0, set()
            ends = chunk_ends(data).tolist()
            for end in ends:
                d = digest(data[start:end])
                starts.append(start)
                sizes.append(end - start)
                digests.append(d)
                again.append(d in seen)
                seen.add(d)
                start = end
            counts.append(len(ends))
        columns = {
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), counts),
            "start": pa.array(starts, pa.int32()),
            "size": pa.array(sizes, pa.int32()),
            "digest": pa.array(digests, pa.int64()),
            "again": pa.array(again, pa.bool_()),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _runs(spans: list[dict]) -> list[list[dict]]:
    """Chunks that follow each other without a gap."""
    runs: list[list[dict]] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if runs and runs[-1][-1]["start"] + runs[-1][-1]["size"] == span["start"]:
            runs[-1].append(span)
        else:
            runs.append([span])
    return runs


ENDS = pa.list_(pa.struct([("start", pa.int32()), ("digest", pa.int64()), ("opens", pa.bool_()), ("closes", pa.bool_())]))


@F.arrow_udf(from_arrow_schema(pa.schema([("ends", ENDS)]))["ends"].dataType)
def _run_ends(spans: pa.Array) -> pa.Array:
    """First and last chunk of each run, and which of the two it is; it may be both."""
    out = []
    for found in spans.to_pylist():
        ends = {}
        for run in _runs(found):
            for s in (run[0], run[-1]):
                ends[s["start"]] = {"start": s["start"], "digest": s["digest"], "opens": s is run[0], "closes": s is run[-1]}
        out.append(list(ends.values()))
    return pa.array(out, ENDS)


AROUND = pa.list_(
    pa.struct([("digest", pa.int64()), ("first_end", pa.int32()), ("before", pa.binary()), ("after", pa.binary())])
)


@F.arrow_udf(from_arrow_schema(pa.schema([("around", AROUND)]))["around"].dataType)
def _around(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    """Each wanted chunk with the BESIDE bytes before and after it."""
    out = []
    for text, chunks in zip(texts, wanted.to_pylist()):
        data, found = _bytes(text.as_py()), []
        for c in chunks:
            start, end = c["start"], c["start"] + c["size"]
            # Rows that repeat an id may have other texts.
            if digest(data[start:end]) == c["digest"]:
                before, after = data[max(0, start - BESIDE) : start], data[end : end + BESIDE]
                found.append({"digest": c["digest"], "first_end": end, "before": before, "after": after})
        out.append(found)
    return pa.array(out, AROUND)


def _common_start(one: bytes, two: bytes) -> int:
    """Number of equal bytes at the beginning of both."""
    n = min(len(one), len(two))
    if one[:n] == two[:n]:
        return n
    return next(i for i in range(n) if one[i] != two[i])


def repeated_runs(data: bytes, spans: list[dict], edges: list[dict]) -> list[list[int]]:
    """Start and end of each stretch of ``data`` that repeats earlier text, ascending.

    ``spans`` are the repeated chunks. ``edges`` has, for the outer ones of each run, the text before or
    after the first occurrence, and where that ends if it is in ``data`` itself, else null.
    """
    beside = {e["start"]: e for e in edges}
    spans = [s for s in spans if digest(data[s["start"] : s["start"] + s["size"]]) == s["digest"]]
    runs: list[list[int]] = []
    for run in _runs(spans):
        start, end = run[0]["start"], run[-1]["start"] + run[-1]["size"]
        if (edge := beside.get(start)) and edge["before"] is not None:
            # The first occurrence stays, also if it stands just before.
            least = max(start - BESIDE, edge["own_end"] or 0, 0)
            start -= _common_start(data[least:start][::-1], edge["before"][::-1])
        if (edge := beside.get(run[-1]["start"])) and edge["after"] is not None:
            end += _common_start(data[end : end + BESIDE], edge["after"])
        if runs and runs[-1][1] >= start:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return runs


CUT = pa.schema(
    [("text", pa.string()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
)


@F.arrow_udf(from_arrow_schema(CUT))
def _cut(texts: pa.Array, spans: pa.Array, edges: pa.Array) -> pa.Array:
    """Texts without the repeated runs of at least MIN_RUN bytes; a run never parts a character."""
    out = []
    for text, found, beside in zip(texts, spans, edges):
        data = _bytes(text.as_py())
        runs = repeated_runs(data, found.as_py() or [], beside.as_py() or [])
        kept, last, removed, n = [], 0, 0, 0
        for start, end in runs:
            if end - start < MIN_RUN:
                continue
            while start < end and data[start] & 0xC0 == 0x80:
                start += 1
            while end < len(data) and end > start and data[end] & 0xC0 == 0x80:
                end -= 1
            kept.append(data[last:start])
            last, removed, n = end, removed + end - start, n + 1
        rest = b"".join([*kept, data[last:]])
        out.append(
            {
                "text": rest.decode("utf-8", "surrogatepass"),
                "n_bytes": len(data),
                "n_removed": removed,
                "n_spans": n,
                "kept_sha256": hashlib.sha256(rest).hexdigest(),
            }
        )
    return pa.array(out, pa.struct(list(CUT)))


def remove_repeats(docs: DataFrame, scratch, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the passages that an earlier one has.

    Returns doc_id, text (what is left), n_bytes, n_removed, n_spans (runs removed) and kept_sha256
    (of what is left). Of equal chunks, the first of the document with the smallest id stays. Repeats
    shorter than MIN_RUN bytes stay too.

    A null text is empty. Rows that repeat an id are one document told twice: the chunks of each
    stay or go alike. A row without an id is never the first, and keeps its text. An empty table
    gives an empty result.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    known = rows.filter(F.col("doc_id").isNotNull())
    found = known.mapInArrow(_chunks, "doc_id long, start int, size int, digest long, again boolean")
    found = scratch.save(found, "chunks")
    # Copies are combined before the shuffle, so a chunk that all documents share is no burden.
    several = found.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.bool_or("again").alias("twice")
    )
    several = scratch.save(several.filter("first < last or twice").select("digest", "first"), "several")
    n, parts = several.count(), []
    for part in range(PARTS):
        mine = F.pmod("digest", F.lit(PARTS)) == part
        parts.append(scratch.save(found.filter(mine).join(small_side(several.filter(mine), n), "digest"), "shared"))
    shared = reduce(DataFrame.unionByName, parts)
    scratch.drop(found, several)

    # A document's spans are at most its own length.
    repeated = shared.filter("again or doc_id > first")
    spans = repeated.groupBy("doc_id").agg(F.collect_set(F.struct("start", "size", "digest")).alias("spans"))
    spans = scratch.save(spans, "spans")
    ends = scratch.save(spans.select("doc_id", F.explode(_run_ends("spans")).alias("end")).select("doc_id", "end.*"), "ends")

    firsts = shared.filter("doc_id = first and not again").join(ends.select("digest").distinct(), "digest", "left_semi")
    firsts = firsts.groupBy("digest", "doc_id", "size").agg(F.min("start").alias("start"))
    wanted = firsts.groupBy("doc_id").agg(F.collect_list(F.struct("digest", "start", "size")).alias("wanted"))
    wanted = scratch.save(wanted, "wanted")
    scratch.drop(*parts)
    around = known.join(wanted, "doc_id").select("doc_id", F.explode(_around("text", "wanted")).alias("at"))
    around = scratch.save(around.select(F.col("doc_id").alias("first"), "at.*").dropDuplicates(["digest"]), "around")
    scratch.drop(wanted)

    own_end = F.when(F.col("doc_id") == F.col("first"), F.col("first_end")).alias("own_end")
    before, after = F.when(F.col("opens"), F.col("before")).alias("before"), F.when(F.col("closes"), F.col("after")).alias("after")
    edges = ends.join(around, "digest").groupBy("doc_id").agg(
        F.collect_set(F.struct("start", own_end, before, after)).alias("edges")
    )
    edges = scratch.save(edges, "edges")
    scratch.drop(ends, around)
    cut = _cut("text", "spans", "edges").alias("cut")
    return rows.join(spans, "doc_id", "left").join(edges, "doc_id", "left").select("doc_id", cut).select("doc_id", "cut.*")
