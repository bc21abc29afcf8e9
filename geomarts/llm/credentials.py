"""Secrets in texts: by fixed patterns, and by comparing how characters follow each other.

Patterns find secrets that are announced (``password = ...``) or have a known shape. Other keys look
like nothing but random characters. Two Markov models, one of random strings and one of ordinary
words and identifiers, tell these from long names: a run of characters is a secret if the first model
explains it so much better that this outweighs how rare secrets are.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch

# Names of the kinds, in the order in which spans with one start are listed.
ASSIGN, ACCESS, HEX, RANDOM = KINDS = "assign", "access", "hex", "random"

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
# A value must have 8 characters. The pattern takes shorter ones too, as they end the search there.
SHORTEST_VALUE = 8
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_KEY = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

# Runs that the models judge: as long as the shortest common keys.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
JUDGED = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
# How many ordinary runs there may be for each secret. The likelihood ratio has to exceed it.
ODDS = 1e6

# Number of each byte in the models: its place in the alphabet from 1 on, and 0 for all others.
N_CODES = len(ALPHABET) + 1
CODES = np.zeros(256, dtype=np.int64)
CODES[np.frombuffer(ALPHABET.encode(), dtype=np.uint8)] = np.arange(1, N_CODES)

SPANS = "array<struct<kind: string, start: long, end: long>>"
RUNS = "array<struct<start: long, end: long, run: string>>"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what the fixed patterns find, by start and kind."""
    spans = [(ASSIGN, *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    spans += [(ACCESS, *m.span()) for m in ACCESS_KEY.finditer(text)]
    spans += [(HEX, *m.span()) for m in HEX_KEY.finditer(text)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _free_runs(text: str, taken: list[tuple[str, int, int]]) -> list[dict]:
    """Long runs of key characters that no pattern has touched."""
    return [
        {"start": m.start(), "end": m.end(), "run": m[0]}
        for m in JUDGED.finditer(text)
        if not any(start < m.end() and m.start() < end for _, start, end in taken)
    ]


def _follow_counts(texts: list[str]) -> np.ndarray:
    """How often each character follows each other one, in all texts together."""
    # A line break before, between and after the texts keeps them apart.
    codes = CODES[np.frombuffer(("\n" + "\n".join(texts) + "\n").encode(), dtype=np.uint8)]
    return np.bincount(codes[:-1] * N_CODES + codes[1:], minlength=N_CODES**2)


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, random to ordinary, of each character after each other one.

    ``samples`` has texts labelled by the boolean ``random``. All are counted, so there may be any
    number; null ones are left out. What was never seen counts as half an occurrence.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, N_CODES**2), dtype=np.int64)
        for batch in batches:
            labels = np.array(batch["random"].to_pylist(), dtype=bool)
            texts = batch["text"].to_pylist()
            for label in (0, 1):
                totals[label] += _follow_counts([text for text, is_random in zip(texts, labels) if is_random == label])
        label, pair = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(label), pa.array(pair), pa.array(totals[label, pair])], names=["label", "pair", "n"]
        )

    known = samples.filter("text is not null and random is not null").select("text", "random")
    counted = known.mapInArrow(count, "label long, pair long, n long").groupBy("label", "pair").agg(F.sum("n").alias("n"))
    totals = np.full((2, N_CODES**2), 0.5)
    # At most one row for each label and pair of characters, however many samples there are.
    for row in counted.collect():
        totals[row.label, row.pair] += row.n
    totals = totals.reshape(2, N_CODES, N_CODES)
    ordinary, random = np.log(totals / totals.sum(axis=2, keepdims=True))
    return random - ordinary


def score(ratios: np.ndarray, run: str) -> float:
    """Log-likelihood ratio of a whole run."""
    codes = CODES[np.frombuffer(f"\n{run}\n".encode(), dtype=np.uint8)]
    return float(ratios[codes[:-1], codes[1:]].sum())


def labelled_samples(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Samples for ``train`` from a corpus: its texts, and one random key for each of them.

    Texts stand for ordinary writing, in capitals too, as constants are written that way. Digests
    stand for random keys: in hexadecimal, in base 64 and in letters and digits only.
    """
    digest = F.unhex(F.sha2(F.concat(F.lit("key:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256))
    key = F.base64(digest)
    shapes = F.array(F.lower(F.hex(digest)), key, F.regexp_replace(key, "[^A-Za-z0-9]", ""))
    ordinary = docs.select(F.explode(F.array(text, F.upper(text))).alias("text"), F.lit(False).alias("random"))
    return ordinary.unionByName(docs.select(F.explode(shapes).alias("text"), F.lit(True).alias("random")))


def find_secrets(
    docs: DataFrame, scratch: Scratch, samples: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """doc_id, base and spans of every text: what the patterns find, and that with the models' finds.

    Both are arrays of (kind, start, end), in characters with the end left out, by start and kind. The
    models only judge runs that no pattern has touched. They learn from ``samples`` (text, random), or
    from the corpus itself. A null or empty text has no spans; rows that repeat an id are searched each
    by itself; an empty table gives no rows.
    """

    place = [("start", pa.int64()), ("end", pa.int64())]
    span_type = pa.list_(pa.struct([("kind", pa.string()), *place]))
    run_type = pa.list_(pa.struct([*place, ("run", pa.string())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, runs = [], []
            for value in batch["text"]:
                content = value.as_py() or ""
                spans = pattern_spans(content)
                base.append([dict(zip(("kind", "start", "end"), span)) for span in spans])
                runs.append(_free_runs(content, spans))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(base, span_type), pa.array(runs, run_type)], names=["doc_id", "base", "runs"]
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    searched = scratch.save(rows.mapInArrow(search, f"doc_id long, base {SPANS}, runs {RUNS}"), "searched")
    ratios = train(labelled_samples(docs, doc_id, text) if samples is None else samples)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for base, runs in zip(batch["base"].to_pylist(), batch["runs"].to_pylist()):
                secret = [run for run in runs if score(ratios, run["run"]) > math.log(ODDS)]
                found = base + [{"kind": RANDOM, "start": run["start"], "end": run["end"]} for run in secret]
                spans.append(sorted(found, key=lambda span: (span["start"], KINDS.index(span["kind"]))))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["base"], pa.array(spans, span_type)], names=["doc_id", "base", "spans"]
            )

    return searched.mapInArrow(judge, f"doc_id long, base {SPANS}, spans {SPANS}")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
