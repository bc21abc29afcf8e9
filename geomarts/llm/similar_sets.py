"""Exact similarity join of documents as sets of word shingles, by partitioned signatures.

Two sets with a Jaccard similarity of at least 0.75 differ in at most a seventh of their summed
sizes. If the universe of shingles is dealt into more segments than that, some segments hold equal
subsets of both. Sets are therefore compared only when they have an equal subset in the same
segment; see ``signatures`` for which subsets are enough, and how very small sets are treated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from .components import linked_groups
from .hashing import FACTORS, Substrings, mix, sorted_within
from .scratch import BROADCAST_ROWS, small_side

SHINGLE_WORDS = 5
# Similarity at which two documents are linked, as a fraction of whole numbers.
SIMILAR = (3, 4)
# Sizes at which a new band begins. In the first, two similar sets differ in one shingle at most.
BAND_STARTS = np.array([1, 6, *(12 << i for i in range(40))], dtype=np.int64)
# Documents in which set phrases are looked for, about, and in how many of them one must occur.
PHRASE_SAMPLE = 10_000
PHRASE_DOCS = 3
# Shingles are told to be set phrases by this many of their hash's bits.
PHRASE_BITS = 22
# Near copies of one text that a task compares with as many others.
FAMILY_BLOCK = 1_000
# Keys are listed in so many parts, one after the other, so that only one part at a time takes room on disk.
KEY_PARTS = 3
# Bytes of text whose shingles are worked out at once.
BLOCK_BYTES = 2_000_000


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: (index of the text, 64-bit hash), ascending.

    A-Z count as a-z, and words end at ASCII white space. A text of fewer than five words has one
    shingle of all its words; one without words has none.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8).copy()
    data[(data >= 65) & (data <= 90)] += 32
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    words = Substrings(data).hash(starts, ends)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    text = np.searchsorted(text_ends, starts, side="left")
    n_words = np.bincount(text, minlength=len(texts))
    first = np.cumsum(n_words) - n_words

    full = np.flatnonzero(text[: -SHINGLE_WORDS + 1] == text[SHINGLE_WORDS - 1 :])
    found = sum(words[full + i] * FACTORS[i] for i in range(SHINGLE_WORDS))
    few = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
    whole = n_words[few].astype(np.uint64)
    for i in range(SHINGLE_WORDS - 1):
        has = n_words[few] > i
        whole[has] += words[first[few[has]] + i] * FACTORS[i]
    owner = np.concatenate([text[full], few])
    value = mix(np.concatenate([found, whole]).astype(np.uint64))
    order = sorted_within(owner, value)
    owner, value = owner[order], value[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return owner[new], value[new]


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal rows in sorted columns."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def signatures(
    owner: np.ndarray, value: np.ndarray, n_texts: int, phrases: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keys (index of the text, 64-bit key) such that any two similar sets have one in common.

    Each size band deals the universe into its own number of segments. A set is listed in its own
    band, and also in the next if that can hold a similar set. Similar sets differ in at most H
    shingles, hence in at most H segments. If both list their subsets in one common order, they
    have an equal one among the first H + 1 of each. Any order will do; the cheapest lists first
    the subsets that the fewest other sets have. These are the ones with the most shingles that are
    no set phrases (``phrases`` flags those by their last bits); empty subsets come last.

    In the first band H is at most 1. There it costs less to treat the whole set as one segment,
    listed together with every subset that lacks one shingle.
    """
    size = np.bincount(owner, minlength=n_texts)
    native = np.searchsorted(BAND_STARTS, size, side="right") - 1
    texts, keys = [], []
    for step in (0, 1):
        band = native + step
        top = BAND_STARTS[band + 1] - 1
        here = (size > 0) & ((step == 0) | (SIMILAR[1] * size >= SIMILAR[0] * BAND_STARTS[band]))

        tiny = here & (band == 0)
        if tiny.any():
            at = tiny[owner]
            of, v = owner[at], value[at]
            whole = np.zeros(n_texts, dtype=np.uint64)
            np.add.at(whole, of, v)
            one_less = whole[of] - v
            texts += [np.flatnonzero(tiny), of[size[of] > 1]]
            keys += [mix(whole[tiny]), mix(one_less[size[of] > 1])]

        large = here & (band > 0)
        at = large[owner]
        of, v = owner[at], value[at]
        segments = np.where(top >= 192, top * 2 // 5, top * 2)
        segment = (v % segments[of].astype(np.uint64)).astype(np.int64)
        order = sorted_within(of, segment)
        of, v, segment = of[order], v[order], segment[order]
        if not len(of):
            continue
        start = _runs(of, segment)
        rare = np.add.reduceat(~phrases[v & np.uint64(len(phrases) - 1)], start, dtype=np.int64)
        of, segment = of[start], segment[start]
        place = (band[of] * (1 << 40) + segment).astype(np.uint64)
        key = mix(np.add.reduceat(v, start) ^ mix(place))
        order = sorted_within(of * (rare.max() + 1) + rare.max() - rare, key)
        of, key = of[order], key[order]
        start = _runs(of)
        rank = np.arange(len(of)) - np.repeat(start, np.diff(np.append(start, len(of))))
        partner = np.minimum(size * SIMILAR[1] // SIMILAR[0], top)
        needed = (size + partner) // (SIMILAR[0] + SIMILAR[1]) + 1
        texts.append(of[rank < needed[of]])
        keys.append(key[rank < needed[of]])
        # Hardly ever are so many segments empty that some of those are among the first.
        filled = np.bincount(of, minlength=n_texts)
        for i in np.flatnonzero(large & (filled < needed)):
            used = np.unique((value[owner == i] % np.uint64(segments[i])).astype(np.int64))
            empty = np.setdiff1d(np.arange(segments[i]), used)[: needed[i] - filled[i]]
            texts.append(np.full(len(empty), i))
            keys.append(mix(mix((band[i] * (1 << 40) + empty).astype(np.uint64)) + np.uint64(1)))
    if not texts:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    return np.concatenate(texts), np.concatenate(keys)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Ids and UTF-8 texts in blocks of about BLOCK_BYTES."""
    for batch in batches:
        ids, texts, start, size = batch["id"].to_numpy(), [], 0, 0
        for text in batch["text"].cast(pa.binary()):
            texts.append(text.as_py() or b"")
            size += len(texts[-1])
            if size >= BLOCK_BYTES:
                yield ids[start : start + len(texts)], texts
                start, texts, size = start + len(texts), [], 0
        if texts:
            yield ids[start:], texts


def _fingerprints(owner: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """128 bits that tell each text's set from others: two sums over its shingles."""
    one, two = np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=np.uint64)
    start = _runs(owner) if len(owner) else np.empty(0, dtype=np.int64)
    if len(start):
        one[owner[start]] = np.add.reduceat(value, start)
        two[owner[start]] = np.add.reduceat(mix(value ^ FACTORS[2]), start)
    return one, two


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in _blocks(batches):
        owner, value = shingles(texts)
        one, two = _fingerprints(owner, value, len(texts))
        yield pa.RecordBatch.from_pydict(
            {"id": ids, "n_shingles": np.bincount(owner, minlength=len(texts)), "one": one.view(np.int64), "two": two.view(np.int64)}
        )


def _key_rows(phrases: np.ndarray, part: int):
    """Task that lists those keys of each text that belong to one of the KEY_PARTS."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _blocks(batches):
            owner, value = shingles(texts)
            # Of equal sets in the block, one stands for all.
            first = np.unique(np.stack(_fingerprints(owner, value, len(texts))), axis=1, return_index=True)[1]
            chosen = np.zeros(len(texts), dtype=bool)
            chosen[first] = True
            text, key = signatures(owner[chosen[owner]], value[chosen[owner]], len(texts), phrases)
            here = key % np.uint64(KEY_PARTS) == part
            yield pa.RecordBatch.from_pydict({"id": ids[text[here]], "key": key[here].view(np.int64)})

    return rows


def _phrase_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in _blocks(batches):
        yield pa.RecordBatch.from_pydict({"shingle": shingles(texts)[1].view(np.int64)})


def set_phrases(rows: DataFrame, n: int) -> np.ndarray:
    """Flag for each value of a shingle's last bits: do several documents of a sample have it?

    The sample is drawn by a hash of the id. It only serves to guess which subsets are rare, so it
    changes the cost of the join and not its result.
    """
    drawn = F.pmod(F.xxhash64("id", F.lit("phrases")), F.lit(1_000_000)) < 1e6 * PHRASE_SAMPLE / max(n, 1)
    counts = rows.filter(drawn).mapInArrow(_phrase_rows, "shingle long").groupBy("shingle").count()
    last_bits = F.col("shingle").bitwiseAND(F.lit((1 << PHRASE_BITS) - 1)).alias("bits")
    frequent = counts.filter(F.col("count") >= PHRASE_DOCS).select(last_bits).toPandas()
    phrases = np.zeros(1 << PHRASE_BITS, dtype=bool)
    phrases[frequent["bits"].to_numpy(dtype=np.int64)] = True
    return phrases


def _shingle_set(text: str | None) -> frozenset:
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return frozenset(zip(*(words[i:] for i in range(SHINGLE_WORDS)))) or frozenset([tuple(words)] if words else [])


@F.arrow_udf(T.BooleanType())
def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether the texts' shingle sets, compared word by word, are similar."""
    out, last, one = [], None, frozenset()
    for left, right in zip(a.to_pylist(), b.to_pylist()):
        if left != last:
            last, one = left, _shingle_set(left)
        two = _shingle_set(right)
        common = len(one & two)
        out.append(SIMILAR[1] * common >= SIMILAR[0] * (len(one) + len(two) - common) > 0)
    return pa.array(out, pa.bool_())


def _links_in_block(table: pa.Table) -> pa.Table:
    """Links that join all similar texts of two blocks, or of one with itself.

    Shared shingles are counted text by text from the list of texts that each shingle has.
    """
    ids, side = table["id"].to_numpy(), table["side"].to_numpy()
    owner, value = shingles([t.as_py() or b"" for t in table["text"].cast(pa.binary())])
    size = np.bincount(owner, minlength=len(ids))
    order = np.argsort(value, kind="stable")
    start = _runs(value[order]) if len(order) else np.empty(0, dtype=np.int64)
    length = np.diff(np.append(start, len(order)))
    run = np.empty(len(order), dtype=np.int64)
    run[order] = np.repeat(np.arange(len(start)), length)
    having = owner[order]
    first = np.cumsum(size) - size
    group = np.arange(len(ids))
    links = []
    for i in np.flatnonzero(side == 0):
        own = run[first[i] : first[i] + size[i]]
        n = length[own]
        places = np.repeat(start[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(having[places], minlength=len(ids))
        alike = SIMILAR[1] * common >= SIMILAR[0] * (size[i] + size - common)
        for j in np.flatnonzero(alike & (common > 0) & (group != group[i])):
            if group[j] != group[i]:
                links.append((min(ids[i], ids[j]), max(ids[i], ids[j])))
                group[group == group[j]] = group[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def links_in_families(families: DataFrame, texts: DataFrame, block: int = FAMILY_BLOCK) -> DataFrame:
    """Links (a, b) that join all similar texts of each family (family, id).

    A large family is cut into blocks, and each task compares one block with another.
    """
    sizes = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = families.join(sizes, "family").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    # Block 2 of 4 meets blocks 0 and 1 as their partner, and 2 (itself) and 3 as the first.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = dealt.withColumn("other", other).select(
        "id",
        "family",
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
        F.when(F.col("own") <= F.col("other"), 0).otherwise(1).alias("side"),
    )
    return met.join(texts, "id").groupBy("family", "low", "high").applyInArrow(_links_in_block, "a long, b long")


def similar_groups(docs: DataFrame, scratch, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of at
    least 0.75; component_id is the smallest id that a document reaches by links. Links are exact.

    A null text and one without words have no shingles and no links. Rows that repeat an id are one
    document; rows without an id are left out. An empty table gives an empty result.
    """
    rows = docs.filter(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")
    )
    sets = scratch.save(rows.mapInArrow(_set_rows, "id long, n_shingles long, one long, two long"), "sets")
    # Equal sets are one node: copies never meet as pairs.
    same = sets.filter("n_shingles > 0").groupBy("one", "two").agg(F.min("id").alias("node"))
    nodes = scratch.save(sets.join(same, ["one", "two"], "left").select("id", "n_shingles", F.coalesce("node", "id").alias("node")), "nodes")

    phrases = set_phrases(rows, sets.count())
    scratch.drop(sets)
    # Copies of another document have the same keys as that one, which lists them for all.
    copies = nodes.groupBy("id").agg(F.min("node").alias("node"), F.max("node").alias("last")).filter("node = last and node <> id")
    copies = scratch.save(copies.select("id"), "copies")
    originals = rows.join(F.broadcast(copies), "id", "left_anti") if copies.count() <= BROADCAST_ROWS else rows

    at_key = Window.partitionBy("key").orderBy("id")
    moved = nodes.filter("id <> node").select("id", "node")
    parts = []
    for part in range(KEY_PARTS):
        listed = originals.mapInArrow(_key_rows(phrases, part), "id long, key long")
        beside = listed.withColumn("before", F.lag("id").over(at_key)).withColumn("after", F.lead("id").over(at_key))
        shared = scratch.save(beside.filter("before is not null or after is not null").select("key", "id"), "shared")
        keys = shared.join(moved, "id", "left").select("key", F.coalesce("node", "id").alias("id")).distinct()
        parts.append(scratch.save(keys, "keys"))
        scratch.drop(shared)
    keys = reduce(DataFrame.unionByName, parts)

    wanted = scratch.save(keys.select("id").distinct(), "wanted")
    texts = scratch.save(rows.join(small_side(wanted), "id", "left_semi").dropDuplicates(["id"]), "texts")
    scratch.drop(wanted)

    def verify(pairs: DataFrame) -> DataFrame:
        sizes = nodes.select("id", "n_shingles")
        for side in "a", "b":
            pairs = pairs.join(sizes.withColumnsRenamed({"id": side, "n_shingles": f"n_{side}"}), side)
        near = pairs.filter(f"{SIMILAR[1]} * least(n_a, n_b) >= {SIMILAR[0]} * greatest(n_a, n_b)").select("a", "b")
        for side in "b", "a":
            near = near.join(texts.withColumnsRenamed({"id": side, "text": f"text_{side}"}), side)
        return near.filter(_similar("text_a", "text_b")).select("a", "b")

    within = lambda families: links_in_families(families, texts)
    groups = linked_groups(keys, verify, scratch, within).withColumnRenamed("id", "node")
    return (
        nodes.join(groups, "node", "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "node").alias("component_id"))
    )
