"""Tables whose parts are written and replaced one by one.

Each part is a folder of its own. A commit names the folder of every part, so readers see one state of
the whole table, parts that a change does not touch keep their files, and an older commit can still be
read. One writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.sources.store import TableStore

# Rows that are sent whole to every executor; a larger table is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def small_side(df: DataFrame) -> DataFrame:
    """``df``, a stored table of a few narrow columns, with a broadcast hint if it is small."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


class PartedTable:
    """A table in a store; every row has the name of its part in the column ``part``."""

    def __init__(self, store: TableStore, layer: str, name: str):
        self.store, self.layer, self.name = store, layer, name
        self.root = store.table_dir(layer, name)

    def state(self, number: int | None = None) -> dict:
        """A commit, by default the last: its number, the parts with their versions, and what was noted."""
        names = self.store._commit_names(self.layer, self.name)
        if number is not None:
            names = [f"{number:08d}.json"] if number else []
        if not names:
            return {"number": 0, "parts": {}}
        return json.loads(self.store._read_text(f"{self.root}/_commits/{names[-1]}"))

    def read(self, parts: Iterable[str] | None = None, number: int | None = None) -> DataFrame | None:
        """Rows of the given parts (default: all), those that don't exist left out; None before the first commit."""
        state = self.state(number)
        if not state["number"]:
            return None
        schema = T.StructType.fromJson(state["schema"])
        chosen = state["parts"].keys() & set(state["parts"] if parts is None else parts)
        if not chosen:
            return self.store.spark.createDataFrame([], schema)
        folders = [f"{self.root}/version={state['parts'][part]}/part={part}" for part in sorted(chosen)]
        rows = self.store.spark.read.schema(schema.add("version", T.StringType())).option("basePath", self.root)
        return rows.parquet(*folders).drop("version")

    def _commit(self, parts: dict[str, str], schema: T.StructType, **notes) -> dict:
        number = self.state()["number"] + 1
        state = {"number": number, "parts": parts, "schema": schema.jsonValue(), **notes}
        self.store._write_new_file(f"{self.root}/_commits/{number:08d}.json", json.dumps(state))
        return state

    def replace(self, rows: DataFrame, parts: Iterable[str], **notes) -> dict:
        """Make ``rows`` the whole content of ``parts``; a part without rows is gone afterwards."""
        version = uuid.uuid4().hex
        target = f"{self.root}/version={version}"
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(target)
        fs, path = self.store._fs(target)
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        written = {name.removeprefix("part="): version for name in names if name.startswith("part=")}
        left = {part: v for part, v in self.state()["parts"].items() if part not in set(parts)}
        return self._commit(left | written, _with_part_last(rows.schema), **notes)

    def append(self, rows: DataFrame, part: str, instead_of: Iterable[str] = (), **notes) -> dict:
        """Add a part of any size, or put it in the place of others."""
        version = uuid.uuid4().hex
        rows.drop("part").write.parquet(f"{self.root}/version={version}/part={part}")
        left = {name: v for name, v in self.state()["parts"].items() if name not in set(instead_of)}
        return self._commit(left | {part: version}, _with_part_last(rows.schema), **notes)

    def note(self, **notes) -> dict:
        """Commit new notes on unchanged parts."""
        state = self.state()
        return self._commit(state["parts"], T.StructType.fromJson(state["schema"]), **notes)


def _with_part_last(schema: T.StructType) -> T.StructType:
    """Order in which a reader gets the columns."""
    return T.StructType([field for field in schema if field.name != "part"] + [T.StructField("part", T.StringType())])
