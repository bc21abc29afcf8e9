"""Content-addressed web archive: each payload once, record headers apart, joined on reading.

An archive is two tables below one path. ``payloads`` holds each distinct payload's bytes under
their SHA-256; ``headers`` holds the exact header block of every record. A record that repeats an
earlier payload is a *revisit* and names the record it repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100
CRLF = "\r\n"


def _header(url: Column, captured_at: str) -> Column:
    """Header block of one record, with the blank line that ends it."""
    revisit = F.col("refers_to").isNotNull()
    fields = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.col("record_id"), F.lit(">")),
        F.lit(f"WARC-Date: {captured_at}"),
        # A line break inside an address would end the field.
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(url, r"[\r\n]+", "%0A")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))),
    ]
    return F.concat(F.concat_ws(CRLF, *fields), F.lit(CRLF + CRLF))


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: str,
    record_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Archive one record per row of ``pages`` below ``path``, which must not exist yet.

    A null payload is an empty one; a null address leaves the field out; a row without an id can't
    be named by a record and is left out. Rows that repeat an id give equal records. Of the
    records with one payload of at least ``min_revisit_bytes``, that with the smallest id is the
    response and the others revisit it. An empty table gives an empty archive. Other columns
    are ignored, whatever their names.
    """
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    records = pages.filter(F.col(record_id).isNotNull()).select(
        F.col(record_id).cast("long").alias("record_id"),
        F.col(url).cast("string").alias("url"),
        content.alias("payload"),
        F.sha2(content, 256).alias("payload_digest"),
        F.octet_length(content).cast("long").alias("payload_bytes"),
    )
    # Copies meet before the shuffle, so a payload that many pages share travels once per task.
    records.groupBy("payload_digest").agg(F.first("payload").alias("payload")).write.option(
        "compression", "zstd"
    ).parquet(f"{path}/payloads")
    narrow = records.drop("payload")
    first = (
        narrow.filter(F.col("payload_bytes") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min("record_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    joined = narrow.join(first, "payload_digest", "left").withColumn(
        "refers_to", F.when(F.col("first_id") != F.col("record_id"), F.col("first_id"))
    )
    joined.select("record_id", "payload_digest", _header(F.col("url"), captured_at).alias("header")).write.option(
        "compression", "zstd"
    ).parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive, each joined with its full payload.

    Columns: record_id, record_type, refers_to, payload_digest and payload_bytes (both taken from
    the stored bytes), header, payload, and intact: whether the bytes have the digest that the
    header states.
    """
    headers = spark.read.parquet(f"{path}/headers")
    payloads = spark.read.parquet(f"{path}/payloads").select(
        F.col("payload_digest").alias("address"),
        F.sha2("payload", 256).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload",
    )

    def field(name: str, pattern: str) -> Column:
        found = F.regexp_extract("header", rf"\r\n{name}: {pattern}\r\n", 1)
        return F.when(found != "", found)

    return headers.withColumnRenamed("payload_digest", "address").join(payloads, "address").select(
        field("WARC-Record-ID", r"<urn:page:(-?\d+)>").cast("long").alias("record_id"),
        field("WARC-Type", r"(\w+)").alias("record_type"),
        field("WARC-Refers-To", r"<urn:page:(-?\d+)>").cast("long").alias("refers_to"),
        "payload_digest",
        "payload_bytes",
        "header",
        "payload",
        (field("WARC-Payload-Digest", r"sha256:([0-9a-f]{64})") == F.col("payload_digest")).alias("intact"),
    )


def export_files(records: DataFrame, path: str) -> None:
    """Write records that ``read_archive`` returned as standard WARC text files below ``path``.

    A revisit has an empty block there, as its header says. Spark's text writer puts the two line
    breaks that end a record.
    """
    block = F.when(F.col("record_type") == "response", F.col("payload").cast("string")).otherwise("")
    records.select(F.concat("header", block)).write.option("lineSep", CRLF + CRLF).text(path)
