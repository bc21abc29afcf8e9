"""The package's jobs over the tables of one folder, each ``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.sources.tables import read_table

from . import (
    chunks,
    credentials,
    infill,
    lines,
    mixing,
    neighbours,
    packing,
    quality,
    repeats,
    similar_sets,
    token_files,
    warc,
)
from .scratch import Scratch

# Share of the tokens that each kind of text is to have.
MIX = {"good": 0.95, "poor": 0.05, "toxic": 0.0}
CAPTURED_AT = "2024-01-01T00:00:00Z"
TOKENIZER = "byte_bpe_50k.json"


def text_kinds(labels: DataFrame) -> DataFrame:
    """doc_id and domain (a key of MIX) from the columns quality and toxic."""
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", kind.alias("domain"))


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often to take each document, so that good text makes up 95 % and toxic text nothing."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    return mixing.mix(docs, text_kinds(labels), MIX, Scratch(spark))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page and read the archive back: payload size and digest, and what it revisits."""
    path = Scratch(spark).path("archive")
    warc.write_archive(read_table(spark, source_dir, "pages"), path, CAPTURED_AT)
    return warc.read_archive(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"
    )


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch of every piece of every document, with sequences of like length together."""
    return packing.pack(read_table(spark, source_dir, "documents"), Scratch(spark))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten nearest vectors to every hundredth one."""
    vectors = read_table(spark, source_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0), Scratch(spark))


def judge_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures of every document, and whether its own rules and its host's record keep it."""
    judged = quality.judge(read_table(spark, source_dir, "documents"), Scratch(spark))
    return judged.select("doc_id", *quality.MEASURES, "base_failed", "kept", "host", "host_rate")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near copies that each document belongs to."""
    return similar_sets.similar_groups(read_table(spark, source_dir, "documents"), Scratch(spark))


def tokenize_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to flat files, and read places and checksums back.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = Scratch(spark).path("tokens")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    token_files.write_store(read_table(spark, source_dir, "documents"), path, tokenizer)
    return token_files.read_store(spark, path, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "ids_crc32 long")


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur twice."""
    cut = repeats.remove_repeats(read_table(spark, source_dir, "documents"), Scratch(spark))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def remove_repeated_chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return chunks.remove_repeats(read_table(spark, source_dir, "documents"), Scratch(spark))


def remove_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line."""
    return lines.drop_similar_lines(read_table(spark, source_dir, "documents"), Scratch(spark))


def rearrange_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form, cuts and digest of every document's fill-in-the-middle text, and of the text restored from it."""
    cut = infill.fill_in_middle(read_table(spark, source_dir, "documents"))
    return cut.select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def find_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of each kind in every document, and where all of them stand."""
    found = credentials.find_secrets(read_table(spark, source_dir, "documents"), Scratch(spark))
    count = lambda kind: F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in (credentials.ASSIGN, credentials.ACCESS, credentials.HEX)],
        F.sha2(credentials.span_list(F.col("base")), 256).alias("base_sha256"),
        credentials.span_list(F.col("spans")).alias("spans"),
    )
