"""Length buckets with the least padding, and batches of a fixed token budget inside them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Longest sequence a model takes; longer documents are cut into pieces of this length.
MAX_LENGTH = 4096
BUCKETS = 12
BATCH_TOKENS = 65_536
# Rows that one task numbers.
ROWS_PER_SHARD = 100_000


def word_count(text: str = "text") -> Column:
    """Length of a text in words that end at ASCII white space."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that minimise total padding.

    ``lengths`` are distinct and ascending. A sequence is padded to the bound of its bucket. The
    dynamic program extends the best division of the shorter lengths by one bucket at a time; its
    cost is (distinct lengths)^2 * buckets, whatever the number of documents.
    """
    if not lengths:
        return []
    length = np.asarray(lengths, dtype=np.float64)
    n = np.concatenate([[0.0], np.cumsum(np.asarray(counts, dtype=np.float64))])
    m = len(length)
    # padded tokens when the first j lengths are divided among the buckets so far
    best = np.concatenate([[0.0], np.full(m, np.inf)])
    choice = np.zeros((buckets + 1, m + 1), dtype=np.int64)
    for k in range(1, buckets + 1):
        step = best.copy()
        choice[k] = -1  # keep what fewer buckets reach
        for j in range(1, m + 1):
            cost = best[:j] + length[j - 1] * (n[j] - n[:j])
            i = int(np.argmin(cost))
            if cost[i] < step[j]:
                step[j], choice[k, j] = cost[i], i
        best = step
    bounds, j = [], m
    for k in range(buckets, 0, -1):
        if j and choice[k, j] >= 0:
            bounds.append(int(lengths[j - 1]))
            j = int(choice[k, j])
    return bounds[::-1]


def pieces(docs: DataFrame, length: Column, doc_id: str, max_length: int) -> DataFrame:
    """Consecutive pieces of at most ``max_length`` tokens; an empty document is one empty piece."""
    n = F.greatest(F.lit(1), F.ceil(F.col("tokens") / max_length)).cast("int")
    cut = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(length, F.lit(0)).cast("long").alias("tokens"))
    return cut.select("doc_id", "tokens", F.explode(F.sequence(F.lit(0), n - 1)).alias("piece")).select(
        "doc_id",
        "piece",
        (F.col("piece") * F.lit(max_length)).cast("long").alias("start"),
        F.least(F.lit(max_length), F.col("tokens") - F.col("piece") * F.lit(max_length)).cast("int").alias("length"),
    )


def pack(
    docs: DataFrame,
    scratch,
    length: Column | None = None,
    doc_id: str = "doc_id",
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Assign every piece of every document to a batch of like lengths.

    ``length`` gives each document's length; by default it is the number of words in ``text``.
    Returns doc_id, piece, start and length (the span in the document), bucket (the length to pad
    to), batch (number within the bucket) and slot (place in the batch). A full batch holds as
    many sequences of the bucket's length as ``batch_tokens`` allows, at least one; only the last
    batch of a bucket is smaller. A null length counts as 0. Repeated rows and rows without an id
    each take a place. An empty table gives an empty result.
    """
    rows = scratch.save(pieces(docs, word_count() if length is None else length, doc_id, max_length), "pieces")
    # At most max_length + 1 rows reach the driver.
    histogram = rows.groupBy("length").count().orderBy("length").collect()
    lengths, counts = [r["length"] for r in histogram], [r["count"] for r in histogram]
    bounds = best_boundaries(lengths, counts, buckets)
    bucket, shards = F.lit(None).cast("int"), F.lit(1)
    for bound in reversed(bounds):
        fits = F.col("length") <= bound
        below = max((b for b in bounds if b < bound), default=-1)
        size = sum(c for n, c in zip(lengths, counts) if below < n <= bound)
        bucket = F.when(fits, F.lit(bound)).otherwise(bucket)
        shards = F.when(fits, F.lit(-(-size // ROWS_PER_SHARD))).otherwise(shards)
    # Large buckets are numbered shard by shard: the place in the shard plus all earlier shards.
    mixed = F.xxhash64("doc_id", "piece")
    dealt = rows.withColumn("bucket", bucket).withColumn("shard", F.pmod(mixed, shards).cast("int"))
    earlier = Window.partitionBy("bucket").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        dealt.groupBy("bucket", "shard")
        .count()
        .select("bucket", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    )
    within = Window.partitionBy("bucket", "shard").orderBy(mixed, "doc_id", "piece")
    place = F.col("base") + F.row_number().over(within) - 1
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest("bucket", F.lit(1))))
    return (
        dealt.join(bases, ["bucket", "shard"])
        .withColumn("place", place)
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "bucket",
            F.floor(F.col("place") / per_batch).cast("long").alias("batch"),
            (F.col("place") % per_batch).cast("int").alias("slot"),
        )
    )
