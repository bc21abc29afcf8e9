"""Token ids of documents in flat binary files with 64-bit offsets, read by memory mapping.

A store is a folder of shards in document order. A shard has three files: ``.ids``, the unsigned
little-endian ids of its documents one after another; ``.offsets``, one signed 64-bit number more
than it has documents, the place of each document's first id; and ``.docs``, their 64-bit ids.
The table ``manifest`` lists the shards that count, with the ids in each; files of tasks that
failed are in no manifest.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

END_ID = 0
# Distinct words whose ids one Python worker remembers.
REMEMBERED = 400_000
# Texts that are encoded together.
BLOCK_TEXTS = 100
# New words that are encoded as one text.
LINE_WORDS = 50
# A space after which no new word begins: there the split below would part white space.
_LOOSE_SPACE = re.compile(r" (?:\s|$)")


class Encoder:
    """Ids of texts, equal to those of the tokenizer file; made once in each Python worker.

    The tokenizer never joins what comes before a space with the word after it, so a text can be
    encoded word by word, and most words have been seen before. Texts with loose spaces or with
    a special token's name go to the tokenizer whole.
    """

    _loaded: dict[str, "Encoder"] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Whether a token begins with a space, which byte-level vocabularies write as this letter.
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True
        # Words of late, and those from before them.
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> "Encoder":
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype=self.dtype).tobytes() for e in found]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of words that begin with a space.

        Many words are encoded as one text, which takes half the time. Only the first token of each begins with a space.
        """
        lines = ["".join(words[at : at + LINE_WORDS]) for at in range(0, len(words), LINE_WORDS)]
        found = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.array([*chain.from_iterable(e.ids for e in found)], dtype=self.dtype)
        starts = np.flatnonzero(self.spaced[ids])
        if len(starts) != len(words):
            return self._ids(words)
        data, size = ids.tobytes(), self.dtype.itemsize
        return [data[start:end] for start, end in pairwise([*(starts * size).tolist(), len(data)])]

    def _split(self, text: str) -> list[str] | None:
        """Words with the space before them, or None if the text must stay whole."""
        if _LOOSE_SPACE.search(text) or any(s in text for s in self.special):
            return None
        first, *rest = text.split(" ")
        return [first, *(" " + word for word in rest)]

    def _learn(self, needed: set[str]) -> None:
        """Have the ids of all ``needed`` words at hand."""
        new = [word for word in needed if word not in self.words]
        if len(self.words) + len(new) > REMEMBERED // 2:
            # Words that occur again and again are taken over from the older ones; rare ones are forgotten.
            self.older, self.words, new = self.words, {}, list(needed)
        self.words.update((word, self.older[word]) for word in new if word in self.older)
        new = [word for word in new if word not in self.older]
        spaced = [word for word in new if word[:1] == " "]
        self.words.update(zip(spaced, self._word_ids(spaced)))
        others = [word for word in new if word[:1] != " "]
        self.words.update(zip(others, self._ids(others)))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self._split(text) for text in texts]
        self._learn(set().union(*(words for words in split if words)))
        known = self.words.__getitem__
        return [b"".join(map(known, words)) if words else self._ids([text])[0] for text, words in zip(texts, split)]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it of a shared folder's address."""
    if path.startswith("file:"):
        path = "file://" + path.removeprefix("file:").replace("//", "", 1) if path.startswith("file://") else path[5:]
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def write_store(
    docs: DataFrame, path: str, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID
) -> None:
    """Encode every text and write the store below ``path``, a new folder that all tasks can write.

    Documents stand in ascending order of id, each followed by ``end_id``. A null text is empty
    and has only that. Rows that repeat an id stand side by side; rows without an id can't be
    found in the files and are left out. An empty table gives an empty store.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.load(tokenizer_path)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        shard = TaskContext.get().partitionId()
        name = f"{shard:06d}-{uuid.uuid4().hex}"
        system, folder = _open(path)
        system.create_dir(folder, recursive=True)
        n_docs, n_tokens = 0, 0
        with (
            system.open_output_stream(f"{folder}/{name}.ids") as ids,
            system.open_output_stream(f"{folder}/{name}.offsets") as offsets,
            system.open_output_stream(f"{folder}/{name}.docs") as keys,
        ):
            offsets.write(np.array([0], dtype="<i8").tobytes())
            for batch in batches:
                places = []
                for at in range(0, len(batch), BLOCK_TEXTS):
                    texts = [text or "" for text in batch["text"].slice(at, BLOCK_TEXTS).to_pylist()]
                    for data in encoder.encode(texts):
                        ids.write(data + end)
                        n_tokens += len(data) // encoder.dtype.itemsize + 1
                        places.append(n_tokens)
                offsets.write(np.array(places, dtype="<i8").tobytes())
                keys.write(batch["doc_id"].to_numpy().astype("<i8").tobytes())
                n_docs += len(places)
        yield pa.RecordBatch.from_pydict(
            {
                "shard": pa.array([shard], pa.int32()),
                "name": [name],
                "id_bytes": pa.array([encoder.dtype.itemsize], pa.int32()),
                "n_docs": pa.array([n_docs], pa.int64()),
                "n_tokens": pa.array([n_tokens], pa.int64()),
            }
        )

    ordered = (
        docs.filter(F.col(doc_id).isNotNull())
        .select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(write, "shard int, name string, id_bytes int, n_docs long, n_tokens long").write.parquet(
        f"{path}/manifest"
    )


def _mapped(system: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file as an array: mapped into memory on a local file system, else read."""
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r") if os.path.getsize(path) else np.empty(0, dtype)
    with system.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype=dtype)


def read_store(spark: SparkSession, path: str, summarise, schema: str) -> DataFrame:
    """One row per document: doc_id, start (all ids before it), n_tokens, and summarise(ids).

    ``summarise`` takes the document's ids as an array and returns the value of one more column,
    which ``schema`` names and types (for example ``"ids array<int>"``).
    """
    column = schema.split(" ", 1)[0]
    manifest = spark.read.parquet(f"{path}/manifest")
    # A shard's base is the sum of the ids in all earlier shards; there is one row for each.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    based = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = _open(path)
        for batch in batches:
            for shard in batch.to_pylist():
                file = f"{folder}/{shard['name']}"
                ids = _mapped(system, file + ".ids", f"<u{shard['id_bytes']}")
                offsets, keys = _mapped(system, file + ".offsets", "<i8"), _mapped(system, file + ".docs", "<i8")
                for at in range(0, len(keys), 10_000):
                    bounds = offsets[at : at + 10_001]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": pa.array(keys[at : at + 10_000]),
                            "start": pa.array(bounds[:-1] + shard["base"]),
                            "n_tokens": pa.array(np.diff(bounds)),
                            column: [summarise(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])],
                        }
                    )

    return based.repartition("shard").mapInArrow(read, f"doc_id long, start long, n_tokens long, {schema}")
