"""Table store with atomic publication.

Each table lives in ``<root>/<layer>/<name>/``. A write goes to a new version folder; only
when it is complete is a small commit file added to ``_commits/``. Readers always open the
version named by the newest commit file, so they never see a partly written table, and the
previous version stays readable until its replacement is committed. One writer per table
is assumed. Old versions are kept until ``plans.retention`` removes them.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hconf = spark.sparkContext._jsc.hadoopConfiguration()
        # Version folders that this object has written: (layer, name, version).
        self._written: set[tuple[str, str, str]] = set()

    # -- paths -------------------------------------------------------------------------
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._hconf), p

    def _commit_names(self, layer: str, name: str) -> list[str]:
        fs, p = self._fs(self.table_dir(layer, name) + "/_commits")
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        return sorted(n for n in names if n.endswith(".json") and not n.startswith("."))

    def _read_text(self, path: str) -> str:
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _write_new_file(self, path: str, text: str) -> None:
        """Write a file that must not exist yet: write beside it, then rename into place."""
        fs, target = self._fs(path)
        tmp = self._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp, target):
            fs.delete(tmp, False)
            raise RuntimeError(f"another writer committed {path} first")

    # -- API ---------------------------------------------------------------------------
    def current(self, layer: str, name: str) -> dict | None:
        """Commit record of the table's current version, or None if never published."""
        names = self._commit_names(layer, name)
        if not names:
            return None
        return json.loads(self._read_text(self.table_dir(layer, name) + "/_commits/" + names[-1]))

    def exists(self, layer: str, name: str) -> bool:
        return self.current(layer, name) is not None

    def path(self, layer: str, name: str) -> str:
        info = self.current(layer, name)
        if info is None:
            raise FileNotFoundError(f"table {layer}.{name} has not been published under {self.root}")
        return self.table_dir(layer, name) + "/" + info["version"]

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def publish(self, df: DataFrame, layer: str, name: str, fingerprint: str | None = None, **extra) -> dict:
        """Write ``df`` as the table's new version and commit it; returns the commit record."""
        names = self._commit_names(layer, name)
        seq = int(names[-1].split(".")[0]) + 1 if names else 1
        version = f"v{seq:08d}-{uuid.uuid4().hex[:12]}"
        target = self.table_dir(layer, name) + "/" + version
        self._written.add((layer, name, version))
        obs = Observation(f"publish_{layer}_{name}_{seq}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(target)
        info = {
            "table": f"{layer}.{name}",
            "version": version,
            "rows": int(obs.get["rows"]),
            "fingerprint": fingerprint,
            "committed_at": datetime.now(timezone.utc).isoformat(),
        }
        info.update(extra)
        self._write_new_file(self.table_dir(layer, name) + f"/_commits/{seq:08d}.json", json.dumps(info))
        return info

    def keep_only(self, kept: set[tuple[str, str, str]]) -> list[str]:
        """Remove all versions that this object has written, but for ``kept``; returns their folders.

        A table whose newest version goes is set back to its newest one that stays.
        """
        removed = []
        for layer, name, version in sorted(self._written - kept):
            if (self.current(layer, name) or {}).get("version") == version:
                self._set_back(layer, name, kept)
            folder = f"{self.table_dir(layer, name)}/{version}"
            fs, path = self._fs(folder)
            fs.delete(path, True)
            self._written.discard((layer, name, version))
            removed.append(folder)
        return removed

    def _set_back(self, layer: str, name: str, kept: set[tuple[str, str, str]]) -> None:
        names = self._commit_names(layer, name)
        records = (json.loads(self._read_text(f"{self.table_dir(layer, name)}/_commits/{n}")) for n in reversed(names))
        # Without a version that stays, the table counts as built from nothing, and the next build replaces it.
        info = next((r for r in records if (layer, name, r["version"]) in kept), {"version": None, "rows": 0, "fingerprint": None})
        self._write_new_file(f"{self.table_dir(layer, name)}/_commits/{int(names[-1].split('.')[0]) + 1:08d}.json", json.dumps(info))
