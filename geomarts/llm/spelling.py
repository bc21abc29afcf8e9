"""Spelling variants: words one edit apart, each pointing to the more frequent form.

Only words that hold nearly the same letters can be one edit apart, so words are laid out in blocks by
length and by how many letters of each class they have: one edit leads to the same block or to one of a
few near it. For two blocks, one matrix product of letter counts gives the squared distances of all
their words. Changing a letter makes it two, adding one makes it one; only such pairs are compared
letter by letter. Large blocks are cut into slices, so no task holds more than two slices at a time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch, small_side

# Words are runs of these characters; only A to Z are lower-cased.
WORD = re.compile("[a-zÀ-ÿ]+")
# Letters by how common they are in European languages; dealt out in turn, they give even classes.
COMMON_FIRST = "etaoinshrdlucmfwypvbgkjqxz"
CLASSES = 6
# Words of one slice of a block.
SLICE = 2048
# Distinct words that a counting task gathers before it passes their counts on.
GATHERED = 500_000
# Letters of the count vectors: a to z, then U+00C0 to U+00FF.
N_LETTERS = 26 + 64


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """word and n, its occurrences in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_pydict(
                {"word": pa.array(list(counts), pa.string()), "n": pa.array(list(counts.values()), pa.int64())}
            )
            counts.clear()
            return batch

        for batch in batches:
            for value in batch["text"]:
                # Bytes are lower-cased from A to Z only.
                counts.update(WORD.findall((value.as_py() or "").encode().lower().decode()))
                if len(counts) > GATHERED:
                    yield passed_on()
        yield passed_on()

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _class_counts(word: str) -> Column:
    """Letters of each class in a word; accented ones are all in the first."""
    others = [F.length(word) - F.length(F.translate(word, COMMON_FIRST[c::CLASSES], "")) for c in range(1, CLASSES)]
    return F.array(F.length(word) - sum(others), *others)


def _nearby() -> Column:
    """What one edit can add to the counts; of two opposite steps only one is listed."""
    steps = [[0] * CLASSES]
    for i in range(CLASSES):
        steps.append([int(c == i) for c in range(CLASSES)])
        steps += [[int(c == i) - int(c == j) for c in range(CLASSES)] for j in range(i + 1, CLASSES)]
    return F.array(*[F.array(*[F.lit(n) for n in step]) for step in steps])


def _slices(words: DataFrame, scratch: Scratch) -> DataFrame:
    """block, slice, letters (all its words in a row), length (of one word) and counts."""
    words = words.select("word", "n", _class_counts("word").alias("block"))
    sizes = scratch.save(words.groupBy("block").agg(F.ceil(F.count("*") / SLICE).alias("n_slices")), "block-sizes")
    placed = words.join(small_side(sizes), "block").withColumn("slice", F.pmod(F.xxhash64("word"), "n_slices"))
    listed = placed.groupBy("block", "slice").agg(F.collect_list(F.struct("word", "n")).alias("words"))
    return listed.select(
        "block",
        "slice",
        F.concat_ws("", "words.word").alias("letters"),
        F.length(F.col("words")[0]["word"]).alias("length"),
        F.col("words.n").alias("n"),
    )


class _Slice:
    """Words of one length as a matrix of code points and one of letter counts."""

    def __init__(self, letters: str, length: int, n: np.ndarray):
        self.codes = np.frombuffer(letters.encode("utf-32-le"), dtype="<u4").reshape(-1, length)
        self.letters, self.length, self.n = letters, length, n
        codes = self.codes.astype(np.int64)
        places = np.where(codes < 128, codes - ord("a"), codes - 0xC0 + 26) + N_LETTERS * np.arange(len(codes))[:, None]
        # Whole numbers are exact in 32 bits as long as no square exceeds 2^24.
        dtype = np.float32 if length < 2000 else np.float64
        self.counts = np.bincount(places.ravel(), minlength=N_LETTERS * len(codes)).reshape(-1, N_LETTERS).astype(dtype)
        self.half_square = np.einsum("ij,ij->i", self.counts, self.counts) / 2

    def word(self, i: int) -> str:
        return self.letters[i * self.length : (i + 1) * self.length]


def _one_edit(a: _Slice, b: _Slice) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose words are one edit apart; those of ``b`` may be one letter longer."""
    longer = b.length - a.length
    used = a.counts.any(axis=0) & b.counts.any(axis=0)
    product = a.counts[:, used] @ b.counts[:, used].T
    product -= b.half_square
    # This is minus half the squared distance, which is 2 for a changed letter and 1 for an added one.
    i, j = np.nonzero(product == (a.half_square - (0.5 if longer else 1.0))[:, None])
    short, long = a.codes[i], b.codes[j]
    if not longer:
        near = np.count_nonzero(short != long, axis=1) == 1
    else:
        # Up to some place the words agree, and from there on with the longer one moved by one.
        ahead = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
        behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
        near = ahead + behind >= a.length
    return i[near], j[near]


def _summary(words: _Slice, rows: np.ndarray, others: _Slice, near: np.ndarray) -> Iterator[tuple]:
    """(word, near words, n of the most frequent one, that word) for each distinct row."""
    # The slice is in no order, so ties are settled on the words themselves.
    order = np.lexsort((-others.n[near], rows))
    rows, near = rows[order], near[order]
    bounds = np.flatnonzero(np.diff(rows, prepend=-1, append=-1))
    for first, last in zip(bounds[:-1], bounds[1:]):
        most = others.n[near[first]]
        tied = near[first:last][others.n[near[first:last]] == most]
        yield words.word(rows[first]), int(last - first), int(most), min(map(others.word, tied))


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """word, n_near, and form and form_n of the most frequent near word, for words that have any.

    ``words`` has distinct words with their occurrences n.
    """
    slices = scratch.save(_slices(words, scratch), "slices")
    moved = slices.withColumn("step", F.explode(_nearby())).withColumn(
        "block", F.zip_with("block", "step", lambda count, step: count + step)
    )
    mine = moved.select("block", *[F.col(c).alias(f"{c}_a") for c in ("slice", "letters", "length", "n")], F.expr("forall(step, s -> s = 0)").alias("own"))
    theirs = slices.select("block", *[F.col(c).alias(f"{c}_b") for c in ("slice", "letters", "length", "n")])
    pairs = mine.join(theirs, "block").filter("not own or slice_a <= slice_b")
    pairs = pairs.select("letters_a", "length_a", "n_a", "letters_b", "length_b", "n_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for la, length_a, na, lb, length_b, nb in zip(*batch.columns):
                a = _Slice(la.as_py(), length_a.as_py(), na.values.to_numpy())
                b = _Slice(lb.as_py(), length_b.as_py(), nb.values.to_numpy())
                i, j = _one_edit(a, b)
                found += _summary(a, i, b, j)
                # A slice compared with itself gives each pair both ways already.
                if a.letters != b.letters:
                    found += _summary(b, j, a, i)
            columns = zip(*found) if found else [[]] * 4
            types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["word", "n_near", "form_n", "form"]
            )

    found = pairs.mapInArrow(compare, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n")
    )


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """word and root, the last word on its way from form to form, for all words that have a form.

    Each round doubles the steps taken. Every step at least doubles the occurrences, so ways are short.
    """
    ways = scratch.save(forms.select("word", F.col("form").alias("root")), "ways")
    while True:
        ahead = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = scratch.save(ways.join(ahead, "root", "left"), "ways")
        if longer.filter("next is not null").isEmpty():
            return longer.select("word", "root")
        ways = longer.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(
    docs: DataFrame, scratch: Scratch, text: str = "text", min_length: int = 5, min_count: int = 3, ratio: int = 2
) -> DataFrame:
    """word, form, root, n, n_near and form_n of every frequent word in the texts.

    Words are distinct after lower-casing A to Z, with ``min_length`` letters and ``min_count``
    occurrences (n) at least. Near words are one added, deleted or changed letter apart; n_near counts
    them. A word's form is the near word with most occurrences (ties: the first in code-point order), if
    these are at least ``ratio`` times its own; else form and form_n are null. Its root is where the way
    from form to form ends: itself, if it has no form. Null, empty and repeated texts count as they are;
    a table without words gives no rows.
    """
    words = count_words(docs, text).filter((F.length("word") >= min_length) & (F.col("n") >= min_count))
    words = scratch.save(words, "words")
    near = words.join(near_words(words, scratch), "word", "left")
    has_form = F.col("form_n") >= ratio * F.col("n")
    near = near.select(
        "word",
        F.when(has_form, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("form_n")).alias("form_n"),
    )
    near = scratch.save(near, "near")
    roots = _roots(near.filter("form is not null"), scratch)
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
