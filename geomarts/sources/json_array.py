"""One large file that holds a single JSON array of records, read in parallel.

Such a file has no line or other mark that a reader could start at: any bracket may stand in a text,
and all records may share one line. So the file is read twice. First, each part reports how it changes
the state of the reader (within a text or not, and how many brackets are open), whichever state it
starts in. Put together, these reports give every part its true state. Then each part finds the first
record that starts in it and decodes from there up to the first record of a later part.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from geomarts.sources.deliveries import parse_json, record_texts
from geomarts.sources.tables import RAW_COLUMNS, RAW_SCHEMA

PART_BYTES = 16 << 20
# First stretch to search for a record; each further one is four times as long.
SEARCHED = 1 << 14

# A JSON text, closed or cut off by the end of the data, or a bracket.
STRUCTURE = re.compile(rb'"(?:[^"\\]++|\\.)*+(?P<closed>"?)|[\[\]{}]', re.DOTALL)
TEXT = re.compile(rb'"(?:[^"\\]++|\\.)*+"?', re.DOTALL)
REST_OF_TEXT = re.compile(rb'(?:[^"\\]++|\\.)*+"', re.DOTALL)
# Objects in the outer array start while one bracket is open.
RECORD_DEPTH = 1


class NotAnArray(ValueError):
    """The file is not one complete JSON array of objects."""


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def _reader(path: str) -> tuple[Callable[[int, int], bytes], int]:
    """A function that reads the bytes from one place up to another, and the file's size."""
    system, name = _open(path)
    file = system.open_input_file(name)
    return lambda start, end: file.read_at(max(0, end - start), start), file.size()


def _after_escape(read: Callable[[int, int], bytes], size: int, place: int) -> int:
    """The first place from ``place`` on that does not follow a backslash."""
    while 0 < place < size and read(place - 1, place) == b"\\":
        place += 1
    return min(place, size)


def _effect(data: bytes, in_text: bool) -> tuple[bool, int]:
    """Whether the data ends within a text, and how many brackets it leaves open."""
    if in_text:
        rest = REST_OF_TEXT.match(data)
        if not rest:
            return True, 0
        data = data[rest.end() :]
    last = b""

    def leave_out(text: re.Match) -> bytes:
        nonlocal last
        last = text[0]
        return b""

    bare = TEXT.sub(leave_out, data)
    cut_off = data.endswith(last) and last != b"" and not STRUCTURE.fullmatch(last)["closed"]
    return cut_off, sum(map(bare.count, (b"[", b"{"))) - sum(map(bare.count, (b"]", b"}")))


def _first_record(read: Callable[[int, int], bytes], start: int, end: int, in_text: bool, depth: int) -> int:
    """Place of the first record that starts from ``start`` on and before ``end``; else ``end``."""
    length = SEARCHED
    while True:
        data, opened = read(start, min(start + length, end)), depth
        rest = REST_OF_TEXT.match(data) if in_text else None
        if rest or not in_text:
            for mark in STRUCTURE.finditer(data, rest.end() if rest else 0):
                if mark[0] == b"{" and opened == RECORD_DEPTH:
                    return start + mark.start()
                opened += {b"[": 1, b"{": 1, b"]": -1, b"}": -1}.get(mark[0], 0)
        if start + length >= end:
            return end
        length *= 4


def _records(data: bytes, first: bool, last: bool) -> list[dict]:
    """Records of a stretch from one record to a later one, or from the file's start or to its end.

    Each stretch has to be whole elements with a comma after each, so that all together are one array.
    """
    text = data.decode("utf-8").strip(" \t\r\n")
    opening, closing = ("[" if first else ""), ("]" if last else ",")
    if not (text.startswith(opening) and text.endswith(closing) and len(text) >= len(opening + closing)):
        raise ValueError("a record or the array is not complete")
    values = parse_json("[" + text[len(opening) : len(text) - len(closing)] + "]")
    if not (all(isinstance(value, dict) for value in values) and (values or (first and last))):
        raise ValueError("an element is missing or no object")
    return [record_texts(value) for value in values]


def read_json_array(spark: SparkSession, path: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """The six texts of every record in the file at ``path``, which all executors can read.

    Numbers keep the text that they have in the file; null and missing keys are NULL, other keys are
    left out. The rows don't depend on ``part_bytes``. If the file is not one complete array of
    objects, reading it fails with ``NotAnArray`` in some task, so store the result as a whole.
    """
    read, size = _reader(path)
    n_parts = max(1, -(-size // part_bytes))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, size = _reader(path)
        for batch in batches:
            for part in batch["id"].to_pylist():
                start, end = (_after_escape(read, size, place * part_bytes) for place in (part, part + 1))
                data = read(start, end)
                (text_0, open_0), (text_1, open_1) = _effect(data, False), _effect(data, True)
                yield pa.RecordBatch.from_pylist(
                    [{"part": part, "start": start, "text_0": text_0, "open_0": open_0, "text_1": text_1, "open_1": open_1}]
                )

    reports = spark.range(n_parts, numPartitions=n_parts).mapInArrow(
        report, "part long, start long, text_0 boolean, open_0 long, text_1 boolean, open_1 long"
    )
    in_text, depth, states = False, 0, []
    # One short row for each part.
    for row in sorted(reports.collect()):
        states.append((row.start, in_text, depth))
        in_text, opened = (row.text_1, row.open_1) if in_text else (row.text_0, row.open_0)
        depth += opened
    states.append((size, False, 0))
    parts = [(*this, *following) for this, following in zip(states[:-1], states[1:])]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, size = _reader(path)
        for batch in batches:
            for start, in_text, depth, end, end_in_text, end_depth in zip(*(column.to_pylist() for column in batch.columns)):
                first = start == 0
                begin = 0 if first else _first_record(read, start, end, in_text, depth)
                if begin == end and not first:
                    continue
                stop = _first_record(read, end, size, end_in_text, end_depth)
                try:
                    records = _records(read(begin, stop), first, stop == size)
                except (ValueError, RecursionError) as error:
                    raise NotAnArray(f"{path}, bytes {begin} to {stop}: {error}") from error
                for at in range(0, len(records), 10_000):
                    yield pa.RecordBatch.from_pylist(
                        records[at : at + 10_000], schema=pa.schema([(c, pa.string()) for c in RAW_COLUMNS])
                    )

    schema = "start long, in_text boolean, depth long, end long, end_in_text boolean, end_depth long"
    return spark.createDataFrame(parts, schema).repartition(n_parts).mapInArrow(decode, RAW_SCHEMA)
