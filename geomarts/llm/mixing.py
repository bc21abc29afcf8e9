"""Mixing documents so that each domain supplies a target share of the tokens.

A document need not belong to one domain: a classifier trained on a labelled table gives each
document a probability for every domain, and a document counts for a domain by that probability.
Least squares then finds how often to take each document.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .packing import word_count
from .scratch import small_side

# Most labelled rows that the classifier is fitted on.
MAX_LABELLED = 20_000
FEATURES = 1 << 16
MAX_STEPS = 60
# The fit ends when no total is off, or moves in a step, by more than this part of all tokens.
TOLERANCE = 1e-3


def fit_domains(docs: DataFrame, labels: DataFrame, domains: list[str], max_labelled: int = MAX_LABELLED):
    """Classifier of ``text`` into ``domains``, from labels (doc_id, domain).

    It is fitted on at most ``max_labelled`` labelled documents, chosen by a hash of their ids.
    Labels that are null or name another domain are not used.
    """
    # Only labels of documents that are there count towards the limit.
    known = labels.filter(F.col("domain").isin(domains)).join(docs, "doc_id", "left_semi").select("doc_id", "domain")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    number = sum((F.when(F.col("domain") == d, float(i)).otherwise(0.0) for i, d in enumerate(domains)), F.lit(0.0))
    rows = docs.select("doc_id", "text").join(small_side(chosen, max_labelled), "doc_id").select(_text(), number.alias("label"))
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\x20\x09-\x0D]+", minTokenLength=1)
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    # The regression reads its rows twice before it keeps them itself.
    learnt = hashed.transform(words.transform(rows)).select("features", "label").persist()
    regression = LogisticRegression(maxIter=30, regParam=1e-3, family="multinomial").fit(learnt)
    learnt.unpersist()
    return PipelineModel(stages=[words, hashed, regression])


def _text() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def posteriors(docs: DataFrame, model, n_domains: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, tokens, an array p with the probability of each domain, and kept.

    The struct kept has _chance, a draw from [0, 1), and the columns ``keep`` of ``docs``.
    """
    p = vector_to_array("probability")
    # A domain that no labelled row has gets no probability.
    full = F.transform(F.sequence(F.lit(0), F.lit(n_domains - 1)), lambda i: F.coalesce(F.get(p, i), F.lit(0.0)))
    # A row without an id is drawn by its text.
    drawn = F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")), F.lit("copies"))
    chance = F.pmod(drawn, F.lit(1 << 20)) / float(1 << 20)
    rows = docs.select("doc_id", _text(), F.struct(chance.alias("_chance"), *keep).alias("kept"))
    # The words that the classifier looks at are also the tokens that count, so each text is split once.
    return model.transform(rows).select("doc_id", F.size("words").cast("long").alias("tokens"), full.alias("p"), "kept")


def fit_rates(rows: DataFrame, targets: np.ndarray, max_steps: int = MAX_STEPS) -> tuple[Column, np.ndarray]:
    """Nonnegative rates whose expected token totals per domain are nearest to ``targets``.

    ``rows`` has tokens and p. Projected gradient descent from rate 1: every step sums the totals
    over all documents, and moves each rate against the gradient, but never below 0. The error is
    weighed by the inverse of the domains' overlap, for which a step of 1 is right at any size.
    The steps so far are a short list of vectors, from which each task works out its documents'
    rates anew; no rates are stored between steps. Returns the rate and the totals it reaches.
    """
    k = len(targets)
    p = [F.get("p", F.lit(i)) for i in range(k)]
    overlap = rows.agg(*(F.sum(F.col("tokens") * p[i] * p[j]) for i in range(k) for j in range(i, k))).first()
    m = np.zeros((k, k))
    for value, (i, j) in zip(overlap, [(i, j) for i in range(k) for j in range(i, k)]):
        m[i, j] = m[j, i] = value or 0.0
    metric = np.linalg.pinv(m, rcond=1e-9)
    steps: list[np.ndarray] = []
    before = np.full(k, np.inf)
    while True:
        rate = F.lit(1.0)
        if steps:
            moves = F.array(*(F.array(*(F.lit(float(x)) for x in step)) for step in steps))
            rate = F.aggregate(
                moves,
                rate,
                lambda r, step: F.greatest(F.lit(0.0), r - sum((F.get(step, F.lit(i)) * p[i] for i in range(k)), F.lit(0.0))),
            )
        sums = rows.withColumn("rate", rate).agg(*(F.sum(F.col("rate") * F.col("tokens") * x) for x in p)).first()
        totals = np.array([x or 0.0 for x in sums])
        error = totals - targets
        near = TOLERANCE * max(targets.sum(), 1.0)
        if len(steps) >= max_steps or min(np.abs(error).max(), np.abs(totals - before).max()) <= near:
            return rate, totals
        before = totals
        steps.append(metric @ error)


def mix(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    scratch,
    total_tokens: float | None = None,
    max_labelled: int = MAX_LABELLED,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Rate at which to take each document, so that the domains' tokens match ``weights``.

    ``docs`` has doc_id and text, ``labels`` has doc_id and domain, ``weights`` gives each domain
    its share. The tokens wanted in all are ``total_tokens``; by default as many as use up the domain
    with the largest share. A domain that has too little text for that total is then taken whole and
    stays below its share: nothing is repeated for it, and no text of the others is given up. Returns doc_id, tokens (words), domain (the likeliest),
    p (probability per domain, in the order of ``weights``), rate (expected number of copies) and
    copies (the rate rounded up or down by a hash of the id, so that it is right on average).
    ``keep`` names columns of ``docs`` to hand through.

    A null or empty text has no tokens and a rate of its own probabilities. Without labels for at
    least one domain, or with an empty table, every document has rate 1. Repeated rows each get a
    rate.
    """
    domains = list(weights)
    share = np.array([weights[d] for d in domains], dtype=float)
    share /= share.sum()
    columns = "doc_id", "tokens", "domain", "p", "rate", "copies"
    if docs.isEmpty() or labels.filter(F.col("domain").isin(domains)).join(docs, "doc_id", "left_semi").isEmpty():
        none = F.lit(None).cast("string").alias("domain"), F.lit(None).cast("array<double>").alias("p")
        return docs.select("doc_id", word_count().alias("tokens"), *none, F.lit(1.0).alias("rate"), F.lit(1).alias("copies"), *keep)
    model = fit_domains(docs, labels, domains, max_labelled)
    rows = scratch.save(posteriors(docs, model, len(domains), keep), "posteriors")
    if total_tokens is None:
        now = rows.agg(*(F.sum(F.col("tokens") * F.get("p", F.lit(i))) for i in range(len(domains)))).first()
        now = np.array([x or 0.0 for x in now])
        _, supply, largest = max(zip(share, now, share))
        targets = np.minimum(share * supply / largest, now)
    else:
        targets = share * total_tokens
    rate, _ = fit_rates(rows, targets)
    names = F.array(*(F.lit(d) for d in domains))
    return (
        rows.withColumn("rate", rate)
        .withColumn("domain", F.get(names, F.array_position("p", F.array_max("p")).cast("int") - 1))
        .withColumn("copies", F.floor(F.col("rate") + F.col("kept._chance")).cast("int"))
        .select(*columns, *(F.col(f"kept.{c}").alias(c) for c in keep))
    )
