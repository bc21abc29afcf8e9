"""Connected components, and links among rows that share keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import small_side


def _are_stars(edges: DataFrame) -> bool:
    """Whether each id on the left has one edge (u, v) and none on the right."""
    ends = edges.select(F.col("u").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        edges.select(F.col("v").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    roles = ends.groupBy("id").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return roles.filter("out + into > 1 and out > 0").agg(F.count(F.lit(1))).first()[0] == 0


def components(links: DataFrame, scratch) -> DataFrame:
    """id and component (its smallest id) of every id in ``links`` (a, b).

    A distributed union-find by alternating stars: each id sends its larger neighbours, then its
    smaller ones, to the smallest it knows. Links only ever point to smaller ids, and after about
    log(n) rounds every id points to its component's smallest.
    """
    edges = scratch.save(
        links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    while not _are_stars(edges):
        # Large star: all larger neighbours of u point to the smallest of u and its neighbours.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = scratch.save(large, "large")
        scratch.drop(edges)
        # Small star: u and its smaller neighbours point to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v")
        edges = scratch.save(small.unionByName(least.withColumnRenamed("m", "v")).distinct(), "edges")
        scratch.drop(large)
    leaves = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return leaves.unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def _open_keys(keys: DataFrame, groups: DataFrame, scratch) -> DataFrame:
    """key, id and component of the keys whose ids are in several components."""
    named = keys.join(small_side(groups), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = scratch.save(mixed.filter("low < high").select("key"), "mixed")
    still_open = scratch.save(named.join(small_side(mixed), "key"), "open")
    scratch.drop(mixed)
    return still_open


def linked_groups(
    keys: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    scratch,
    within: Callable[[DataFrame], DataFrame] | None = None,
    across: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """id and component under all verified links between ids that share a key.

    ``keys`` has key and id, for keys that several ids share; ``verify`` takes pairs (a, b) and
    returns those that are links. First each id is compared with one other: of the smallest ids of its
    keys, the one that it shares the most keys with. This settles most groups of near copies, as
    their original shares more with each copy than the copies do with each other. Then, for keys
    whose ids are still in several components, all pairs across components are compared. So no link
    that could join two components is missed, and the pairs within a group of near copies are never
    listed.

    Copies that are just too different to be linked would still give all pairs of their group. If
    given, ``within`` takes families (family, id), the ids that were compared with the same one, and
    returns enough links (a, b) to join all that are linked within a family. Then only pairs of
    different families are listed.

    Where the rows to compare are small, ``across`` can take over the last step: it gets (key, id,
    component) of the keys whose ids are still apart, and returns the links (a, b) between components.
    """
    first = keys.groupBy("key").agg(F.min("id").alias("a"))
    shared = keys.join(first, "key").filter("a < id").groupBy("id", "a").count()
    stars = shared.groupBy(F.col("id").alias("b")).agg(F.max(F.struct("count", -F.col("a"))).alias("most"))
    stars = scratch.save(stars.select((-F.col("most.col2")).alias("a"), "b"), "stars")
    links = scratch.save(verify(stars), "links")
    family = stars.select(F.col("a").alias("family"), F.col("b").alias("id"))
    if within:
        family = scratch.save(family.join(family.select(F.col("family").alias("id")).distinct(), "id", "left_anti"), "family")
        family = scratch.save(family.union(family.select("family", F.col("family").alias("id")).distinct()), "families")
        links = links.unionByName(scratch.save(within(family), "within"))
    if across:
        # Each id meets one more, the first that was not compared with the same id as itself. This
        # joins most groups that are still apart.
        named = links.select(F.col("b").alias("id"), F.col("a").alias("component"))
        open_keys = _open_keys(keys, named, scratch)
        hubs = open_keys.groupBy("key").agg(F.min(F.struct("component", "id")).alias("hub"))
        met = open_keys.join(hubs, "key").filter("component <> hub.component and id <> hub.id")
        again = met.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct()
        links = links.unionByName(scratch.save(verify(again), "again"))
    open_keys = _open_keys(keys, scratch.save(components(links, scratch), "groups"), scratch)
    if across:
        return components(links.unionByName(scratch.save(across(open_keys), "more")), scratch)
    apart = "a < b and of_a <> of_b"
    if within:
        open_keys = open_keys.join(family, "id", "left").withColumn("family", F.coalesce("family", "id"))
        apart += " and kin_a <> kin_b"
    else:
        open_keys = open_keys.withColumn("family", F.col("id"))
    left = open_keys.select("key", F.col("id").alias("a"), F.col("component").alias("of_a"), F.col("family").alias("kin_a"))
    right = open_keys.select("key", F.col("id").alias("b"), F.col("component").alias("of_b"), F.col("family").alias("kin_b"))
    across = left.join(right, "key").filter(apart).select("a", "b").distinct()
    more = scratch.save(verify(across.join(stars, ["a", "b"], "left_anti")), "more")
    return components(links.unionByName(more), scratch)
