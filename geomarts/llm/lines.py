"""Removal of lines that nearly repeat another line of the corpus.

MinHash signatures of character shingles propose pairs of lines, their exact similarity decides,
and one line of each connected group stays. Shingles are hashed with numpy inside Spark's tasks;
joins, comparisons and groups are Spark's own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import linked_groups
from .hashing import FACTORS, mix
from .scratch import small_side

SIMILARITY = 0.75
# A shingle is this many characters, from any character on.
SHINGLE_CHARS = 10
# The smallest hash of each of so many bins is the signature; two neighbouring bins make a band.
BINS = 16
# Words of 64 bits that tell most unlike sets of shingles apart.
PARITY_WORDS = 16
# Characters whose shingles are hashed at once; a longer line is hashed alone.
BLOCK_CHARS = 1_000_000
WHITE_SPACE = " \t\r\f\v"
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def line_forms(text: str | None, min_chars: int = SHINGLE_CHARS) -> list[tuple[int, str]]:
    """Place and form of each line of at least ``min_chars`` characters.

    The form is in lower case and has no white space around it.
    """
    forms = ((at, line.strip(WHITE_SPACE).lower()) for at, line in enumerate((text or "").split("\n")))
    return [(at, form) for at, form in forms if len(form) >= max(min_chars, SHINGLE_CHARS)]


def _windows(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` codes from each place on, put together from those of half the length."""
    if n == 1:
        return codes
    half = n // 2
    h = _windows(codes, half)
    h = h[:-half] * np.uint64(pow(int(FACTORS[0]), half, 1 << 64)) + h[half:]
    return h[:-1] * FACTORS[0] + codes[n - 1 :] if n % 2 else h


def shingle_hashes(forms: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Index of the form and 64-bit hash of every shingle, in the order of the text."""
    codes = np.frombuffer("".join(forms).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    lengths = np.array([len(form) for form in forms])
    begins = np.ones(len(codes), dtype=bool)
    begins[(np.cumsum(lengths)[:, None] - np.arange(1, SHINGLE_CHARS)).ravel()] = False
    hashes = mix(_windows(codes, SHINGLE_CHARS)[begins[: 1 - SHINGLE_CHARS]])
    return np.repeat(np.arange(len(forms)), lengths - SHINGLE_CHARS + 1), hashes


def band_keys(forms: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Index of the form and key, for each different band of each form.

    This is one-permutation MinHash: the hashes fall into bins by their leading bits, and the smallest
    of each bin is one value of the signature. An empty bin, as short lines have many, borrows the
    value of the next one. Lines of similarity 0.75 have a band in common with a chance above 0.98.
    """
    owner, hashes = shingle_hashes(forms)
    minima = np.full(len(forms) * BINS, EMPTY)
    np.minimum.at(minima, owner * BINS + (hashes >> np.uint64(60)).astype(np.int64), hashes)
    minima = minima.reshape(-1, BINS)
    while (minima == EMPTY).any():
        minima = np.where(minima == EMPTY, np.roll(minima, -1, axis=1), minima)
    keys = np.sort(mix(minima[:, ::2] * FACTORS[1] + minima[:, 1::2]), axis=1)
    new = np.ones(keys.shape, dtype=bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.nonzero(new)[0], keys[new]


def _ids(forms: list[str]) -> np.ndarray:
    digests = (hashlib.blake2b(form.encode("utf-8", "surrogatepass"), digest_size=8).digest() for form in forms)
    return np.frombuffer(b"".join(digests), dtype=np.int64)


def _blocks(forms: Iterator[str]) -> Iterator[list[str]]:
    block, size = [], 0
    for form in forms:
        if block and size + len(form) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append(form)
        size += len(form)
    if block:
        yield block


def _place_rows(min_chars: int):
    """Task that lists the lines of each document (doc_id, text)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_forms(text.as_py(), min_chars) for text in batch["text"]]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(lines) for lines in found]),
                    "at": pa.array([at for lines in found for at, _ in lines], pa.int32()),
                    "id": _ids([form for lines in found for _, form in lines]),
                }
            )

    return rows


def _distinct_forms(batch: pa.RecordBatch, min_chars: int) -> dict[str, None]:
    return dict.fromkeys(form for text in batch["text"] for _, form in line_forms(text.as_py(), min_chars))


def _key_rows(min_chars: int):
    """Task that lists the band keys of each different line of a batch."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for forms in _blocks(iter(_distinct_forms(batch, min_chars))):
                owner, keys = band_keys(forms)
                yield pa.RecordBatch.from_pydict({"id": _ids(forms)[owner], "key": keys.view(np.int64)})

    return rows


def _form_rows(min_chars: int):
    """Task that lists the different lines of a batch."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for forms in _blocks(iter(_distinct_forms(batch, min_chars))):
                yield pa.RecordBatch.from_pydict({"id": _ids(forms), "form": forms})

    return rows


SETS = "id long, form string, n int, " + ", ".join(f"parity{i} long" for i in range(PARITY_WORDS))


def _shingle_sets(forms: list[str]) -> np.ndarray:
    """The different shingles of each form, ascending: index of the form, then half of the hash."""
    owner, hashes = shingle_hashes(forms)
    both = np.sort((owner.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)))
    # np.unique takes many times as long, as it looks each value up in a hash table.
    return both[np.diff(both, prepend=~both[:1]) != 0]


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line (id, form) with the size n of its set of shingles and the set's parity.

    Half of each hash tells the shingles of two lines apart. The parity has 64 * PARITY_WORDS bits, and
    each hash flips the one that it falls on. A hash that two sets share flips the same bit in both, so
    their parities differ in no more bits than the sets do in hashes.
    """
    for batch in batches:
        start = 0
        for forms in _blocks(form.as_py() for form in batch["form"]):
            both = _shingle_sets(forms)
            owner, half = (both >> np.uint64(32)).astype(np.int64), both.astype(np.uint32)
            parity = np.zeros(len(forms) * PARITY_WORDS, dtype=np.uint64)
            np.bitwise_xor.at(parity, owner * PARITY_WORDS + (half >> 6) % PARITY_WORDS, np.uint64(1) << (half & 63).astype(np.uint64))
            sizes = np.bincount(owner, minlength=len(forms)).astype(np.int32)
            columns = {"id": batch["id"].slice(start, len(forms)), "form": forms, "n": sizes}
            words = parity.view(np.int64).reshape(-1, PARITY_WORDS)
            yield pa.RecordBatch.from_pydict(columns | {f"parity{i}": words[:, i].copy() for i in range(PARITY_WORDS)})
            start += len(forms)


def comparable(similarity: float) -> Column:
    """Whether sizes and parities of the sets of two sides, _a and _b, leave this Jaccard similarity possible."""
    n_a, n_b = F.col("n_a"), F.col("n_b")
    differing = sum(F.bit_count(F.col(f"parity{i}_a").bitwiseXOR(F.col(f"parity{i}_b"))) for i in range(PARITY_WORDS))
    return (F.least(n_a, n_b) >= similarity * F.greatest(n_a, n_b)) & (
        (1 + similarity) * differing <= (1 - similarity) * (n_a + n_b)
    )


@F.arrow_udf(T.LongType())
def common_shingles(a: pa.Array, b: pa.Array) -> pa.Array:
    """Number of shingles that the forms of each pair share."""
    chars = np.cumsum(pc.add(pc.utf8_length(a), pc.utf8_length(b)).to_numpy(zero_copy_only=False))
    cuts = [0, *(np.flatnonzero(np.diff(chars // BLOCK_CHARS)) + 1), len(a)]
    counts = [np.empty(0, dtype=np.int64)]
    for start, end in zip(cuts, cuts[1:]):
        if start < end:
            left, right = (_shingle_sets(forms[start:end].to_pylist()) for forms in (a, b))
            both = np.intersect1d(left, right, assume_unique=True)
            counts.append(np.bincount((both >> np.uint64(32)).astype(np.int64), minlength=end - start))
    return pa.array(np.concatenate(counts), pa.int64())


def similar(similarity: float) -> Column:
    """Whether the sets of two sides, _a and _b, have at least this Jaccard similarity."""
    common = common_shingles("form_a", "form_b")
    return (1 + similarity) * common >= similarity * (F.col("n_a") + F.col("n_b"))


def _side(rows: DataFrame, side: str) -> DataFrame:
    """``rows`` with all columns but the key named for one side of a pair."""
    return rows.withColumnsRenamed({c: f"{c}_{side}" for c in rows.columns if c != "key"})


def drop_similar_lines(
    docs: DataFrame,
    scratch,
    doc_id: str = "doc_id",
    text: str = "text",
    similarity: float = SIMILARITY,
    min_chars: int = SHINGLE_CHARS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """doc_id, text without repeated lines, n_lines and n_removed of every document.

    ``keep`` names columns of ``docs`` to hand through.

    Lines of at least ``min_chars`` characters are linked if their character shingles are similar;
    of each connected group, the first line of the document with the smallest id stays. Lines end
    at a line feed; letter case and white space around them do not count, and lines shorter than a
    shingle (list marks, headings) always stay. A pair of similarity 0.75 is found with a chance above 0.98.

    A null text stays null and has no lines. Rows that repeat an id are one document: the same lines
    of each go. A row without an id keeps all its lines. An empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.struct(*keep).alias("kept"))
    named = rows.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    # Equal lines are one node, so that copies never meet as pairs.
    places = named.mapInArrow(_place_rows(min_chars), "doc_id long, at int, id long")
    listed = named.select("text").mapInArrow(_key_rows(min_chars), "id long, key long")
    at_key = Window.partitionBy("key").orderBy("id")
    beside = listed.withColumn("before", F.lag("id").over(at_key)).withColumn("after", F.lead("id").over(at_key))
    # Of keys with several ids, each id has a row beside another id.
    keys = scratch.save(beside.filter("before <> id or after <> id").select("key", "id").distinct(), "keys")

    wanted = scratch.save(keys.select("id").distinct(), "wanted")
    forms = named.select("text").mapInArrow(_form_rows(min_chars), "id long, form string")
    forms = forms.join(small_side(wanted), "id", "left_semi").dropDuplicates(["id"])
    sets = scratch.save(forms.mapInArrow(_set_rows, SETS), "sets")
    scratch.drop(wanted)

    def with_sides(pairs: DataFrame, some: DataFrame) -> DataFrame:
        for side in "b", "a":
            pairs = pairs.join(_side(some, side).withColumnRenamed(f"id_{side}", side), side)
        return pairs

    def verify(pairs: DataFrame) -> DataFrame:
        # Only pairs that may be similar fetch their text. Its shingles are worked out again, as stored
        # hashes would take several times the room of the text itself.
        near = with_sides(pairs, sets.drop("form")).filter(comparable(similarity)).select("a", "b")
        return with_sides(near, sets.select("id", "form", "n")).filter(similar(similarity)).select("a", "b")

    def across(open_keys: DataFrame) -> DataFrame:
        # Sizes and parities travel with the keys, so that the join drops most unlike pairs itself; the
        # text, which takes more room, is only fetched for the others.
        rows = scratch.save(open_keys.join(sets.drop("form"), "id"), "apart")
        apart = F.expr("key = key_b and id_a < id_b and component_a <> component_b")
        other = _side(rows, "b").withColumnRenamed("key", "key_b")
        met = _side(rows, "a").join(other, apart & comparable(similarity))
        met = scratch.save(met.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct(), "met")
        return verify(met)

    groups = linked_groups(keys, verify, scratch, across=across)
    groups = scratch.save(groups, "groups")
    scratch.drop(keys, sets)
    placed = places.join(small_side(groups), "id", "left")
    placed = scratch.save(placed.select("doc_id", "at", F.coalesce("component", "id").alias("line_group")), "places")
    scratch.drop(groups)
    first = placed.groupBy("line_group").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.count(F.lit(1)).alias("n")
    )
    first = scratch.save(first.filter("n > 1"), "repeated")
    repeated = placed.join(first, "line_group")
    # In the group's first document, the first of its lines stays.
    kept_at = repeated.filter("doc_id = first_doc").groupBy("line_group").agg(F.min("at").alias("kept_at"))
    gone = repeated.join(kept_at, "line_group").filter("doc_id <> first_doc or at <> kept_at")
    gone = scratch.save(gone.groupBy("doc_id").agg(F.collect_set("at").alias("gone")), "gone")
    scratch.drop(placed, first)

    all_lines = F.split("text", "\n")
    stays = F.filter(all_lines, lambda line, at: ~F.array_contains("gone", at))
    n_gone = gone.agg(F.sum(F.size("gone") + 1)).first()[0] or 0
    result = rows.join(small_side(gone, n_gone), "doc_id", "left")
    return result.select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n")).alias("text"),
        F.coalesce(F.size(all_lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
        *(F.col(f"kept.{c}").alias(c) for c in keep),
    )
