"""Nearest vectors by learned partitions.

The index divides a sample's neighbour graph into equal parts that cut few of its edges, and
trains a classifier to tell a vector's part. Every vector is stored under its likeliest part; a
query looks into its likeliest ones and ranks what it finds there by exact distance. How many those
are is measured on vectors held out: a query the classifier is sure about looks into few.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .scratch import small_side

# Vectors on which the index is fitted, at most; every vector is indexed.
SAMPLE = 10_000
# Vectors to a part, about, and the bounds of the number of parts.
PART_ROWS = 1_000
PARTS = (16, 128)
# Share of the nearest neighbours of held-out vectors that the searched parts must hold.
RECALL = 0.95
# Of so many vectors of the sample, one is held out.
HELD_OUT = 5
GRAPH_DEGREE = 10
# Vectors or queries that one task holds at once.
BLOCK = 20_000


def neighbour_graph(x: np.ndarray, degree: int = GRAPH_DEGREE) -> np.ndarray:
    """Indices of each row's ``degree`` nearest other rows."""
    norms = (x**2).sum(1)
    out = np.empty((len(x), min(degree, len(x) - 1)), dtype=np.int64)
    for at in range(0, len(x), 1_000):
        block = x[at : at + 1_000]
        d = norms - 2 * block @ x.T
        d[np.arange(len(block)), np.arange(at, at + len(block))] = np.inf
        out[at : at + 1_000] = np.argpartition(d, out.shape[1] - 1, axis=1)[:, : out.shape[1]]
    return out


def _bisect(x: np.ndarray, members: np.ndarray, graph: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Two equal halves of ``members`` between which few graph edges run.

    It starts from the order along the direction of most spread, then swaps equally many vectors
    that have more neighbours on the other side, those that gain most first.
    """
    centred = x[members] - x[members].mean(0)
    direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
    side = np.zeros(len(members), dtype=bool)
    side[np.argsort(centred @ direction, kind="stable")[len(members) // 2 :]] = True
    place = np.full(len(x), -1)
    place[members] = np.arange(len(members))
    near = place[graph[members]]
    source, target = np.nonzero(near >= 0)[0], near[near >= 0]
    for _ in range(rounds):
        differ = np.where(side[source] != side[target], 1, -1)
        gain = np.bincount(source, differ, len(members)) + np.bincount(target, differ, len(members))
        left, right = np.flatnonzero(~side), np.flatnonzero(side)
        left = left[np.argsort(-gain[left], kind="stable")]
        right = right[np.argsort(-gain[right], kind="stable")]
        n = min(len(left), len(right))
        swaps = int(np.argmin(gain[left[:n]] + gain[right[:n]] > 0)) if (gain[left[:n]] + gain[right[:n]] <= 0).any() else n
        if not swaps:
            break
        swaps = -(-swaps // 2)  # neighbours that both change sides gain nothing
        side[left[:swaps]], side[right[:swaps]] = True, False
    return members[~side], members[side]


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Part number of each row; the parts' sizes differ by a few rows at most."""
    groups = [np.arange(len(x))]
    while len(groups) < parts:
        groups.sort(key=len)
        groups.extend(_bisect(x, groups.pop(), graph))
    part = np.empty(len(x), dtype=np.int64)
    for i, group in enumerate(groups):
        part[group] = i
    return part


@dataclass
class Router:
    """Softmax classifier from a vector to the parts where its neighbours lie."""

    centre: np.ndarray
    scale: float
    weights: np.ndarray
    # A query looks into its likeliest parts until their probabilities sum up to more than this.
    mass: float = 1.0

    @classmethod
    def fit(cls, x: np.ndarray, wanted: np.ndarray, steps: int = 300, rate: float = 0.5) -> "Router":
        """``wanted`` holds, for each row, the share of its neighbours in each part."""
        centre = x.mean(0)
        scale = float(np.sqrt(((x - centre) ** 2).sum(1).mean())) or 1.0
        router = cls(centre, scale, np.zeros((x.shape[1] + 1, wanted.shape[1])))
        inputs = router._inputs(x)
        first, second = np.zeros_like(router.weights), np.zeros_like(router.weights)
        for step in range(1, steps + 1):
            slope = inputs.T @ (router.probabilities(x) - wanted) / len(x) + 1e-5 * router.weights
            first = 0.9 * first + 0.1 * slope
            second = 0.99 * second + 0.01 * slope**2
            router.weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        return router

    def _inputs(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([(x - self.centre) / self.scale, np.ones((len(x), 1))])

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        logits = self._inputs(x) @ self.weights
        e = np.exp(logits - logits.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def ranked(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Parts of each vector, likeliest first, and the summed probability of those before each."""
        p = self.probabilities(x)
        order = np.argsort(-p, axis=1, kind="stable")
        p = np.take_along_axis(p, order, 1)
        return order, np.cumsum(p, axis=1) - p

    def searched(self, x: np.ndarray) -> list[np.ndarray]:
        """Parts that each query looks into, likeliest first; at least one."""
        order, before = self.ranked(x)
        return [o[b <= self.mass].astype(np.int32) for o, b in zip(order, before)]


def fit_router(x: np.ndarray, parts: int = PARTS[0], recall: float = RECALL) -> Router:
    """Index of a sample of vectors, at least two.

    With fewer than ten vectors held out there is nothing to measure, and queries look everywhere.
    """
    held = np.arange(len(x)) % HELD_OUT == HELD_OUT - 1
    known = x[~held]
    parts = max(1, min(parts, len(known) // 2))
    graph = neighbour_graph(known)
    part = balanced_parts(known, graph, parts)
    wanted = np.eye(parts)[part] + np.eye(parts)[part[graph]].sum(1)
    router = Router.fit(known, wanted / wanted.sum(1, keepdims=True))
    if held.sum() >= 10:
        stored = router.ranked(x)[0][:, 0]
        order, before = router.ranked(x[held])
        place = np.argsort(order, axis=1)
        neighbours = neighbour_graph(x)[held]
        needed = np.take_along_axis(before, np.take_along_axis(place, stored[neighbours], 1), 1)
        router.mass = float(np.quantile(needed, recall, method="higher"))
    return router


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """vec_id and v (doubles) of the vectors that take part.

    Left out are rows without an id, and vectors that are null, empty, all zero or hold a null or
    non-finite component.
    """
    v = F.transform(F.col(embedding), lambda c: c.cast("double"))
    finite = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.select(F.col(vec_id).cast("long").alias("vec_id"), v.alias("v")).filter(
        F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("v", lambda c: c != 0)
    )


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    scratch,
    k: int = 10,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    recall: float = RECALL,
    sample: int = SAMPLE,
) -> DataFrame:
    """The ``k`` nearest found of ``vectors`` to each query, by Euclidean distance.

    Both tables have an id and an array of numbers; vectors that ``usable`` rejects take no part.
    A query isn't its own neighbour: the row of the same id is passed over. Returns query_id, rank
    from 1, vec_id and score (the distance, in double precision), nearest first, ties by smaller
    id. Only vectors of one length have a distance. The most frequent length is indexed; for any
    other, all its vectors are one part. ``recall`` is the share of neighbours to find, as measured
    on a sample. Without two usable vectors of one length the result is empty.
    """
    rows = scratch.save(usable(vectors, vec_id, embedding), "vectors")
    size = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if size is None or size["count"] < 2:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = size["n"]
    chosen = rows.filter(F.size("v") == width).orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()
    router = fit_router(np.stack(chosen["v"]), int(np.clip(size["count"] // PART_ROWS, *PARTS)), recall)
    asked = usable(queries, vec_id, embedding)

    @F.pandas_udf("array<int>")
    def likeliest(v: pd.Series) -> pd.Series:
        lengths = v.map(len).to_numpy()
        # Negative numbers are the parts of other lengths.
        found = [[-n] for n in lengths.tolist()]
        known = np.flatnonzero(lengths == width)
        if len(known):
            for i, parts in zip(known, router.searched(np.stack(v.iloc[known]))):
                found[i] = parts
        return pd.Series(found)

    # Equal vectors are one candidate. Only the k + 1 smallest ids of a group can be among any
    # query's k nearest; they are found in bounded lists first, so that a group may have any size.
    n = rows.count()
    smallest = lambda ids: F.slice(F.sort_array(ids), 1, k + 1)
    lists = rows.groupBy("v", F.pmod(F.xxhash64("vec_id"), F.lit(-(-n // 100_000))).alias("salt")).agg(
        smallest(F.collect_list("vec_id")).alias("ids")
    )
    distinct = lists.groupBy("v").agg(smallest(F.flatten(F.collect_list("ids"))).alias("ids"))
    stored = scratch.save(distinct.withColumn("part", F.get(likeliest("v"), F.lit(0))), "stored")
    probing = scratch.save(asked.withColumn("part", F.explode(likeliest("v"))), "queries")

    # Blocks of bounded size on both sides: a part's candidates meet all of its queries.
    blocks = lambda df, name: df.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))
    numbers = blocks(stored, "c_blocks").join(blocks(probing, "q_blocks"), "part")
    numbers = small_side(scratch.save(numbers, "blocks"))

    def dealt(df: DataFrame, key: str, mine: str, theirs: str) -> DataFrame:
        own = F.pmod(F.xxhash64(key), f"{mine}_blocks").cast("int").alias(mine)
        other = F.explode(F.sequence(F.lit(0), F.col(f"{theirs}_blocks") - 1)).alias(theirs)
        return df.join(numbers, "part").select(*df.columns, own, other)

    left = dealt(probing, "vec_id", "q", "c").groupBy("part", "q", "c")
    right = dealt(stored, "v", "c", "q").groupBy("part", "q", "c")

    def rank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            candidates = np.stack(held["v"])
            norms, ids = (candidates**2).sum(1), held["ids"].to_numpy()
            for at in range(0, len(asked), 256):
                block = np.stack(asked["v"].iloc[at : at + 256])
                rough = norms - 2 * block @ candidates.T
                # A few more than needed, as the rough order suffers from rounding.
                short = min(k + 20, len(candidates))
                near = np.argpartition(rough, short - 1, axis=1)[:, :short]
                exact = np.sqrt(((candidates[near] - block[:, None]) ** 2).sum(2))
                for query, columns, scores in zip(asked["vec_id"].iloc[at : at + 256], near, exact):
                    pairs = sorted((s, i) for c, s in zip(columns, scores) for i in ids[c] if i != query)[:k]
                    found += [(query, i, s) for s, i in pairs]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = left.cogroup(right).applyInPandas(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.distinct()
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
