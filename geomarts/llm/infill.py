"""Fill-in-the-middle training texts: each text is cut twice and its middle moved to the end.

Cuts fall between tokens, a token being a word with the white space before it, or white space at the
end of the text. Where they fall is looked up in a wavelet matrix over the classes of characters:
counts of word ends give the tokens before any place, and bisection on them finds both cuts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .wavelet import WaveletMatrix

# Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
# Classes of characters: those that end a token have the lowest bit set.
IN_WORD, WORD_END, SPACE, LAST_SPACE = range(4)
# Texts are cut together up to this many characters; a longer text stands alone.
TOGETHER = 4_000_000


def character_classes(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Class of each character of several texts in a row; ``ends`` are the places after each text."""
    space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    last = np.zeros(len(codes), dtype=bool)
    last[ends[ends > 0] - 1] = True
    word_ends = last.copy()
    word_ends[:-1] |= space[1:]
    return np.where(space, SPACE + last, IN_WORD + word_ends).astype(np.uint8)


class TokenCuts:
    """Places of token boundaries in several texts."""

    def __init__(self, texts: list[str]):
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4")
        self.ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.matrix = WaveletMatrix(character_classes(codes, self.ends), 2)
        self.earlier = self._before(self.starts)
        self.n_tokens = self._before(self.ends) - self.earlier

    def _before(self, places: np.ndarray) -> np.ndarray:
        return self.matrix.rank(WORD_END, places) + self.matrix.rank(LAST_SPACE, places)

    def after(self, tokens: np.ndarray) -> np.ndarray:
        """Characters in each text's first ``tokens`` tokens."""
        low, high = self.starts.copy(), self.ends.copy()
        while (low < high).any():
            half = (low + high) // 2
            enough = self._before(half) - self.earlier >= tokens
            low, high = np.where(enough | (low == high), low, half + 1), np.where(enough, half, high)
        return low - self.starts


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2^32 that only the seed and the id decide."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def rearrange(ids: list, texts: list[str], seed: int, percent: int, suffix_percent: int) -> Iterator[tuple]:
    """(id, output, form, n_tokens, prefix_chars, middle_chars) of each text."""
    cuts = TokenCuts(texts)
    draws = np.array([_draws(seed, doc_id) for doc_id in ids], dtype=np.int64)
    picks = np.sort(draws[:, :2] % (cuts.n_tokens[:, None] + 1), axis=1)
    first, second = cuts.after(picks[:, 0]), cuts.after(picks[:, 1])
    for i, text in enumerate(texts):
        n_tokens = int(cuts.n_tokens[i])
        if not text or draws[i, 2] % 100 >= percent or any(mark in text for mark in MARKS):
            yield ids[i], text, PLAIN, n_tokens, None, None
            continue
        a, b = int(first[i]), int(second[i])
        prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
        if draws[i, 3] % 100 < suffix_percent:
            yield ids[i], suffix + prefix + middle, SUFFIX_FIRST, n_tokens, a, b - a
        else:
            yield ids[i], prefix + suffix + middle, PREFIX_FIRST, n_tokens, a, b - a


def _together(ids: list, texts: list[str]) -> Iterator[tuple[list, list[str]]]:
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > TOGETHER:
            yield ids[first:i], texts[first:i]
            first, size = i, 0
        size += len(text)
    if texts:
        yield ids[first:], texts[first:]


def fill_in_middle(
    docs: DataFrame, seed: int = 42, percent: int = 50, suffix_percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """doc_id, output, form, n_tokens, prefix_chars and middle_chars of every text.

    ``percent`` of the texts are rearranged, and ``suffix_percent`` of these begin with the suffix
    (form ``spm``), the others with the prefix (``psm``). The rest is ``plain`` and stays as it is, as
    do empty texts and those that hold one of the marks; a null text counts as empty. Id and seed
    alone decide what happens to a text, so rows that repeat an id are cut at like places, and all
    rows without an id draw the same numbers. An empty table gives no rows.
    """
    names = ["doc_id", "output", "form", "n_tokens", "prefix_chars", "middle_chars"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
    schema = pa.schema(list(zip(names, types)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [value or "" for value in batch["text"].to_pylist()]
            for part in _together(batch["doc_id"].to_pylist(), texts):
                rows = rearrange(*part, seed, percent, suffix_percent)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(
        cut, "doc_id long, output string, form string, n_tokens long, prefix_chars long, middle_chars long"
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    # No rearranged text holds a mark, so the marks alone part it.
    part = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == PREFIX_FIRST, F.concat(part[1], part[3], part[2]))
        .when(form == SUFFIX_FIRST, F.concat(part[2], part[3], part[1]))
        .otherwise(output)
    )
