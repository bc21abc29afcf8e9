"""Quality rules on documents and on the hosts they come from."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# A host whose shrunk failure rate is above this has more bad pages than good ones.
MAX_HOST_RATE = 0.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more in the list."""
    grams = list(zip(*(words[i:] for i in range(window))))
    if len(set(grams)) == len(grams):
        return 0
    counts = Counter(grams)
    covered = reach = 0
    for i, gram in enumerate(grams):
        if counts[gram] > 1:
            covered += i + window - max(i, reach)
            reach = i + window
    return covered


def measure(text: str | None) -> tuple[int, ...]:
    """The values of MEASURES for one text; words end at ASCII white space only."""
    if not text:
        return (0,) * len(MEASURES)
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(text.count(c) for c in SPACES),
        sum(text.count(c) for c in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


@F.arrow_udf(T.StructType([T.StructField(m, T.LongType()) for m in MEASURES]))
def _measures(texts: pa.Array) -> pa.Array:
    columns = list(zip(*(measure(t.as_py()) for t in texts))) or [()] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures`` and a boolean ``base_failed``."""
    m = docs.withColumn("measures", _measures(F.col(text)))
    failed = (F.col("measures.n_words") < MIN_WORDS) | (
        100 * F.col("measures.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("measures.n_words")
    )
    return m.withColumn("base_failed", failed)


def host_verdicts(judged: DataFrame, host: str = "source", max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and verdict.

    The beta prior is fitted to the hosts' own rates by the method of moments, so a host with few
    documents is judged mostly by what is usual and one with many by its own record.
    """
    hosts = (
        judged.filter(F.col(host).isNotNull())
        .groupBy(host)
        .agg(F.count(F.lit(1)).alias("host_docs"), F.count_if("base_failed").alias("host_failures"))
    )
    rate = F.col("host_failures") / F.col("host_docs")
    mean, spread = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    a, b = beta_prior(mean, spread)
    shrunk = (F.col("host_failures") + a) / (F.col("host_docs") + a + b)
    return hosts.withColumn("host_rate", shrunk).withColumn("host_ok", shrunk <= max_rate)


def beta_prior(mean: float | None, spread: float | None) -> tuple[float, float]:
    """Parameters of the beta distribution with this mean and variance.

    Without hosts, or with hosts that all agree, there is no spread to fit: the prior then weighs
    as much as 100 documents.
    """
    if mean is None:
        return 1.0, 1.0
    mean = min(max(mean, 1e-3), 1 - 1e-3)
    strength = mean * (1 - mean) / spread - 1 if spread else 100.0
    strength = min(max(strength, 2.0), 100.0)
    return mean * strength, (1 - mean) * strength


def judge(docs: DataFrame, scratch, host: str = "source", text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Measures and verdict of each document: doc_id, MEASURES, base_failed, host columns, kept.

    A null or empty text has no words and fails. A document without a host is judged by its own
    rules alone. Repeated rows each get a row. An empty table gives an empty result.
    """
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), F.col(text).alias("text"))
    rows = scratch.save(
        with_measures(narrow).select("doc_id", "host", "measures.*", "base_failed"), "measures"
    )
    verdicts = host_verdicts(rows, "host")
    return rows.join(verdicts, "host", "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce("host_ok", F.lit(True))
    )


def keep_good(docs: DataFrame, scratch, host: str = "source", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the base rules and whose host passes, with their columns."""
    parts = (F.col(host).alias("host"), F.col(text).alias("text"))
    rows = scratch.save(with_measures(docs.select(*parts)).select("host", "base_failed"), "failures")
    bad = host_verdicts(rows, "host").filter(~F.col("host_ok")).select("host")
    good = with_measures(docs.select(F.struct("*").alias("row"), *parts)).filter(~F.col("base_failed"))
    return good.join(bad, "host", "left_anti").select("row.*")
