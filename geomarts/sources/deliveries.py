"""Delivered export files: decoding payloads and choosing the current delivery per file.

A delivery is one (file_name, delivered_at); repeated log rows are the same delivery. It is
good when its payload is exactly one JSON array whose elements are all objects (the
non-standard tokens NaN, Infinity and -Infinity are accepted as numbers). The current
delivery of a file is its latest good one.

Payloads are decoded by a vectorised Arrow UDF around the standard ``json`` module,
because the raw layer keeps every value's text exactly as delivered (``47.750`` stays
``47.750``, ``NaN`` stays ``NaN``), which Spark's JSON reader does not preserve for numbers.
Everything around the decoding (deduplication, choosing deliveries, exploding records)
is plain DataFrame code.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.sources.tables import RAW_COLUMNS

# Characters of payloads that a task decodes at once; decoded records take many times their room.
BLOCK_CHARS = 1_000_000

RECORD_TYPE = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS]
    + [T.StructField("keys", T.ArrayType(T.StringType(), False), True)]
)

DECODED_TYPE = T.StructType(
    [
        T.StructField("good", T.BooleanType(), False),
        T.StructField("records", T.ArrayType(RECORD_TYPE, False), True),
    ]
)

ARROW_RECORDS = pa.list_(pa.struct([(c, pa.string()) for c in RAW_COLUMNS] + [("keys", pa.list_(pa.string()))]))


class _Number(str):
    """A JSON number kept as the text it was written with."""


def _render(value) -> str:
    """Compact JSON text of a decoded value, numbers as written."""
    if value is None:
        return "null"
    if type(value) is _Number:
        return str(value)
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return json.dumps(value, ensure_ascii=False)
    if isinstance(value, list):
        return "[" + ",".join(_render(v) for v in value) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _render(v) for k, v in value.items()) + "}"


def _field_text(value):
    if value is None:
        return None
    if type(value) is _Number:
        return str(value)
    if isinstance(value, str):
        return value
    return _render(value)


def parse_json(text: str):
    """Decoded JSON with all numbers kept as text; the tokens NaN and Infinity count as numbers."""
    return json.loads(text, parse_float=_Number, parse_int=_Number, parse_constant=_Number)


def record_texts(obj: dict) -> dict:
    """The six texts of a decoded record object."""
    record = {c: _field_text(obj.get(c)) for c in RAW_COLUMNS}
    # Half of a surrogate pair is valid JSON but no text.
    "".join(value or "" for value in record.values()).encode("utf-8")
    return record


def decode_payload(text):
    """(good, records) for one payload; records are dicts of the six texts plus ``keys``."""
    if text is None:
        return False, None
    try:
        value = parse_json(text)
        if not isinstance(value, list) or not all(isinstance(v, dict) for v in value):
            return False, None
        records = [record_texts(obj) | {"keys": list(obj)} for obj in value]
        "".join(key for record in records for key in record["keys"]).encode("utf-8")
        return True, records
    except (ValueError, RecursionError):
        return False, None


def decoded_blocks(batches: Iterable[Iterable[str | None]]) -> Iterator[pd.DataFrame]:
    """Decoded payloads in order, in blocks that are handed on one by one, so that memory does not follow the batch."""
    for payloads in batches:
        decoded, size = [], 0
        for payload in payloads:
            decoded.append(decode_payload(payload))
            size += len(payload or "")
            if size >= BLOCK_CHARS:
                yield pd.DataFrame(decoded, columns=["good", "records"])
                decoded, size = [], 0
        if decoded:
            yield pd.DataFrame(decoded, columns=["good", "records"])


@F.arrow_udf(DECODED_TYPE)
def decode_payloads(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    # Payloads leave the batch one by one: as Python texts, all at once take up to four times its room.
    for block in decoded_blocks((payload.as_py() for payload in batch) for batch in batches):
        good, records = pa.array(block["good"], pa.bool_()), pa.array(block["records"], ARROW_RECORDS, from_pandas=True)
        yield pa.StructArray.from_arrays([good, records], DECODED_TYPE.names)


def decode_deliveries(files: DataFrame) -> DataFrame:
    """One row per log row: file_name, delivered_at, good, records (NULL when bad).

    Narrow: no shuffle. Repeated log rows stay repeated here.
    """
    return files.select(
        "file_name", "delivered_at", decode_payloads(F.col("payload")).alias("_d")
    ).select("file_name", "delivered_at", F.col("_d.good").alias("good"), F.col("_d.records").alias("records"))


def delivery_log(decoded: DataFrame) -> DataFrame:
    """One row per delivery: file_name, delivered_at, good, n_records (NULL when bad)."""
    return (
        decoded.select(
            "file_name",
            "delivered_at",
            "good",
            F.when(F.col("good"), F.size("records")).cast("long").alias("n_records"),
        )
        .dropDuplicates(["file_name", "delivered_at"])
    )


def current_deliveries(decoded: DataFrame) -> DataFrame:
    """The latest good delivery of every file that has one: file_name, delivered_at, records.

    One shuffle keyed by file_name; each file has only a handful of deliveries, so no
    group is large. Repeated log rows of the chosen delivery are identical, so keeping
    the first is exact.
    """
    w = Window.partitionBy("file_name").orderBy(F.col("delivered_at").desc())
    return (
        decoded.where(F.col("good"))
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("file_name", "delivered_at", "records")
    )


def explode_records(deliveries: DataFrame, keep_keys: bool = False) -> DataFrame:
    """One row per record object: file_name, the six texts, applied_at (its delivered_at)."""
    rows = deliveries.select(
        "file_name", F.col("delivered_at").alias("applied_at"), F.explode("records").alias("_r")
    )
    cols = ["file_name"] + [F.col(f"_r.{c}").alias(c) for c in RAW_COLUMNS] + ["applied_at"]
    if keep_keys:
        cols.append(F.col("_r.keys").alias("keys"))
    return rows.select(*cols)


def current_records(files: DataFrame) -> DataFrame:
    """Records of the current delivery of every file (file_name, six texts, applied_at)."""
    return explode_records(current_deliveries(decode_deliveries(files)))
