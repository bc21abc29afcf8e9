"""Regions with the most similar mix of categories.

Similarity is the cosine of two regions' event counts by category. Regions with the same mix, such as
all that have caves only, are compared as one. Mixes are put into groups around a few of them, the
pivots. As directions, they obey the triangle inequality: what is known about a mix's distance to the
pivots rules most groups out, so only mixes that may be among the nearest are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.functions.coords import GRID_STEP, cell_label
from geomarts.operators.events import place_events

# There are as many pivots as the square root of the number of mixes, up to this limit.
MOST_PIVOTS = 1000
# Mixes of one slice of a group; two slices are compared at a time.
SLICE = 2000
# Room for rounding in distances.
SLACK = 1e-7


@F.pandas_udf(T.LongType())
def _common_divisor(counts: pd.Series) -> pd.Series:
    return counts.map(np.gcd.reduce)


def region_mixes(places: DataFrame, min_events: int, step: float = GRID_STEP) -> DataFrame:
    """region and mix (category and share, in the smallest whole numbers) of every busy cell."""
    counts = places.groupBy("cell_i", "cell_j", "category").agg(F.count("*").alias("n"))
    listed = counts.groupBy("cell_i", "cell_j").agg(
        F.sum("n").alias("total"), F.sort_array(F.collect_list(F.struct("category", "n"))).alias("mix")
    )
    busy = listed.where(F.col("total") >= min_events).withColumn("divisor", _common_divisor("mix.n"))
    share = F.transform("mix", lambda part: F.struct(part["category"], F.call_function("div", part["n"], F.col("divisor")).alias("n")))
    return busy.select(cell_label("cell_i", "cell_j", step).alias("region"), share.alias("mix"))


class _Mixes:
    """Mixes as rows of a matrix, with a column for each category of theirs."""

    def __init__(self, mixes: pa.ListArray, categories: dict[str, int] | None = None):
        parts, ends = mixes.flatten(), np.cumsum(mixes.value_lengths().to_numpy())
        names, n = parts.field("category").to_pylist(), parts.field("n").to_numpy().astype(float)
        self.categories = {name: i for i, name in enumerate(dict.fromkeys(names))} if categories is None else categories
        rows = np.searchsorted(ends, np.arange(len(n)), side="right")
        # What the other side doesn't have counts for the length only.
        columns = np.array([self.categories.get(name, -1) for name in names], dtype=np.int64)
        self.counts = np.zeros((len(mixes), len(self.categories)))
        self.counts[rows[columns >= 0], columns[columns >= 0]] = n[columns >= 0]
        self.square = np.bincount(rows, n * n, minlength=len(mixes))

    def squared_cosines(self, other: _Mixes) -> np.ndarray:
        """One division of whole numbers for each pair, so that equal similarities are equal numbers."""
        products = self.counts @ other.counts.T
        return products * products / np.multiply.outer(self.square, other.square)


def _distances(squared_cosines: np.ndarray) -> np.ndarray:
    """Straight-line distances of the directions."""
    return np.sqrt(np.maximum(0, 2 - 2 * np.sqrt(squared_cosines)))


def _in_groups(mixes: DataFrame) -> tuple[DataFrame, _Mixes]:
    """The mixes, each with its nearest pivot (group) and the distance to it, and the pivots."""
    n_pivots = min(MOST_PIVOTS, math.ceil(math.sqrt(mixes.count())))
    # The only mixes that reach the driver.
    pivots = mixes.select("mix").orderBy(F.xxhash64("id")).limit(n_pivots).toArrow()["mix"].combine_chunks()
    centres = _Mixes(pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = _distances(_Mixes(batch["mix"], centres.categories).squared_cosines(centres))
            group = distances.argmin(axis=1)
            columns = [*batch.columns, pa.array(group), pa.array(distances[np.arange(len(group)), group])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "group", "distance"])

    schema = T.StructType([*mixes.schema, T.StructField("group", T.LongType()), T.StructField("distance", T.DoubleType())])
    return mixes.mapInArrow(assign, schema).checkpoint(), centres


def _with_candidates(grouped: DataFrame, centres: _Mixes, wanted: int) -> DataFrame:
    """Each mix with every group that may hold one of the ``wanted`` mixes nearest to it."""
    near = Window.partitionBy("group").orderBy("distance")
    closest = grouped.select("group", "distance", F.row_number().over(near).alias("place")).where(F.col("place") <= wanted)
    sizes = grouped.groupBy("group").agg(F.min("distance").alias("low"), F.max("distance").alias("high"))
    # A few numbers for each pivot.
    n = len(centres.square)
    known, low, high = np.full((n, wanted), np.inf), np.full(n, np.inf), np.full(n, -np.inf)
    for row in closest.collect():
        known[row.group, row.place - 1] = row.distance
    for row in sizes.collect():
        low[row.group], high[row.group] = row.low, row.high

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                distances = _distances(_Mixes(part["mix"], centres.categories).squared_cosines(centres))
                # By way of a pivot, so many mixes are known to be within this reach.
                ways = (distances[:, :, None] + known).reshape(len(distances), -1)
                reach = np.partition(ways, wanted - 1, axis=1)[:, wanted - 1]
                least = np.maximum(distances - high, low - distances)
                row, group = np.nonzero((least <= reach[:, None] + SLACK) & np.isfinite(low))
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(row)), part["mix"].take(pa.array(row)), pa.array(group)], names=["id", "mix", "group"]
                )

    schema = T.StructType([*grouped.select("id", "mix").schema, T.StructField("group", T.LongType())])
    return grouped.select("id", "mix").mapInArrow(choose, schema)


def _slices(rows: DataFrame) -> DataFrame:
    """Lists of at most about SLICE mixes of one group, in order of their ids."""
    sizes = rows.groupBy("group").agg(F.ceil(F.count("*") / SLICE).alias("slices"))
    cut = rows.join(sizes, "group").withColumn("slice", F.pmod(F.xxhash64("id"), "slices"))
    return cut.groupBy("group", "slice").agg(F.sort_array(F.collect_list(F.struct("id", "mix"))).alias("mixes"))


def nearest_mixes(mixes: DataFrame, wanted: int) -> DataFrame:
    """For each mix (id), the ``wanted`` most similar ones (other), itself included, with their squared cosine.

    Ties go to the smaller id.
    """
    grouped, centres = _in_groups(mixes)
    asking = _slices(_with_candidates(grouped, centres, wanted).checkpoint())
    pairs = asking.select("group", F.col("mixes").alias("asking")).join(_slices(grouped.select("id", "mix", "group")), "group")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ours, theirs = (batch[name].slice(i, 1).flatten() for name in ("asking", "mixes"))
                held = _Mixes(theirs.field("mix"))
                cosines = _Mixes(ours.field("mix"), held.categories).squared_cosines(held)
                # Ids are in order, so a stable sort settles ties.
                best = np.argsort(-cosines, axis=1, kind="stable")[:, :wanted]
                rows = np.repeat(np.arange(len(best)), best.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [ours.field("id").take(pa.array(rows)), theirs.field("id").take(pa.array(best.ravel())), pa.array(cosines[rows, best.ravel()])],
                    names=["id", "other", "squared_cosine"],
                )

    found = pairs.select("asking", "mixes").mapInArrow(compare, "id string, other string, squared_cosine double")
    order = Window.partitionBy("id").orderBy(F.desc("squared_cosine"), "other")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= wanted).drop("place")


def similar_regions(raw: DataFrame, taxonomy: DataFrame, k: int = 5, min_events: int = 10) -> DataFrame:
    """region, similar_region, rank and similarity: for each busy region the ``k`` most similar other ones.

    Busy regions have ``min_events`` or more. Ties go to the smaller label.
    """
    regions = region_mixes(place_events(raw, taxonomy), min_events).checkpoint()
    # A region's k nearest others are among the k + 1 first regions of the k + 1 nearest mixes.
    wanted = k + 1
    by_label = Window.partitionBy("mix").orderBy("region")
    first = regions.withColumn("place", F.row_number().over(by_label)).where(F.col("place") <= wanted)
    mixes = first.groupBy("mix").agg(F.min("region").alias("id"), F.collect_list("region").alias("regions")).checkpoint()
    near = nearest_mixes(mixes.select("id", "mix"), wanted)
    named = near.join(mixes.select(F.col("id").alias("other"), F.explode("regions").alias("similar_region")), "other")
    order = Window.partitionBy("id").orderBy(F.desc("squared_cosine"), "similar_region")
    best = named.withColumn("place", F.row_number().over(order)).where(F.col("place") <= wanted).select("id", "similar_region", "squared_cosine")
    pairs = regions.join(mixes.select("mix", "id"), "mix").join(best, "id").where("region <> similar_region")
    rank = F.row_number().over(Window.partitionBy("region").orderBy(F.desc("squared_cosine"), "similar_region"))
    return pairs.select("region", "similar_region", rank.alias("rank"), F.sqrt("squared_cosine").alias("similarity")).where(F.col("rank") <= k)
