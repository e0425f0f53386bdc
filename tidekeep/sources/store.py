"""A versioned store of named Parquet tables, for writes that must be safe.

Plain Parquet has no ``DELETE`` and a path cannot be overwritten while it is
read, so every write goes to a fresh folder named by a tag (run id and step),
and a table's current content is published by appending a small manifest entry
that lists the folders making up the table.  This gives:

* appends without rewriting: an archive is the list of folders appended so far;
* idempotent retries: a tag whose output folder is complete is reused, and a
  tag that is already published is skipped, so a job restarted with the same
  run id neither loses nor repeats rows;
* cleanup last: folders no longer listed by any current entry are removed only
  after everything is published, and only if the store wrote them.

There must be one writer per table at a time.
"""

from __future__ import annotations

import json
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from . import fs


def normalized(path: str) -> str:
    """A path without the ``file:`` scheme, so local URIs and plain paths compare equal."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return path.rstrip("/")


def canonical(name: str) -> str:
    """Table names compare ignoring case; spaces count."""
    return name.lower()


class TableStore:
    """Named tables under ``root``, seeded with read-only source folders.

    ``sources`` maps a table name to the folders or files holding its initial
    rows; they are read, never written or removed.  ``known`` names tables that
    exist but have no readable location.
    """

    def __init__(self, spark: SparkSession, root: str, sources: dict[str, list[str]] | None = None,
                 known: set[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.sources = {canonical(k): list(v) for k, v in (sources or {}).items()}
        self.known = {canonical(k) for k in (known or set())}
        # Manifest entries read so far, per table; this store is the tables' only writer.
        self._entries: dict[str, list[dict]] = {}

    # -- layout -------------------------------------------------------------
    def _key(self, name: str) -> str:
        return quote(canonical(name), safe="")

    def _manifest_dir(self, name: str) -> str:
        return f"{self.root}/_manifest/{self._key(name)}"

    def output_path(self, name: str, tag: str) -> str:
        return f"{self.root}/data/{self._key(name)}/{quote(tag, safe='')}"

    # -- reading ------------------------------------------------------------
    def entries(self, name: str) -> list[dict]:
        key = canonical(name)
        if key not in self._entries:
            folder = self._manifest_dir(name)
            names = [n for n in fs.list_names(self.spark, folder) if n.endswith(".json") and not n.startswith(".")]
            self._entries[key] = [json.loads(fs.read_text(self.spark, f"{folder}/{n}")) for n in sorted(names)]
        return list(self._entries[key])

    def current(self, name: str) -> dict | None:
        """The latest manifest entry, the source entry, or None when absent."""
        entries = self.entries(name)
        if entries:
            return entries[-1]
        key = canonical(name)
        if key in self.sources:
            return {"tag": "source", "paths": self.sources[key]}
        return None

    def paths(self, name: str) -> list[str] | None:
        entry = self.current(name)
        if entry is None or entry.get("dropped") or "view" in entry:
            return None
        return entry.get("paths")

    def define_view(self, name: str, live: str, archive: str, tag: str) -> bool:
        """Register the unified view of a live table and its archive; False if it exists."""
        if self.exists(name):
            return False
        return self.publish(name, [], tag, view={"live": live, "archive": archive})

    def is_view(self, name: str) -> bool:
        entry = self.current(name)
        return entry is not None and "view" in entry

    def exists(self, name: str) -> bool:
        entry = self.current(name)
        if entry is not None:
            return not entry.get("dropped")
        return canonical(name) in self.known

    def readable(self, name: str) -> bool:
        return self.paths(name) is not None or self.is_view(name)

    def read(self, name: str) -> DataFrame:
        entry = self.current(name)
        if entry is not None and "view" in entry:
            from ..operators.retention import unified_view
            return unified_view(self.read(entry["view"]["live"]), self.read(entry["view"]["archive"]))
        paths = self.paths(name)
        if paths is None:
            raise KeyError(f"table {name} has no readable location")
        return self.spark.read.parquet(*paths)

    def schema(self, name: str) -> StructType:
        return self.read(name).schema

    def count(self, name: str) -> int:
        """Row count of the current content (answered from Parquet footers)."""
        return self.read(name).count()

    def published(self, name: str, tag: str) -> bool:
        return any(e.get("tag") == tag for e in self.entries(name))

    # -- writing ------------------------------------------------------------
    def complete(self, path: str) -> bool:
        return fs.exists(self.spark, f"{path}/_SUCCESS")

    def write(self, df: DataFrame, name: str, tag: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to the tag's own folder, or reuse it if already complete."""
        out = self.output_path(name, tag)
        if not self.complete(out):
            writer = df.write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(out)
        return out

    def publish(self, name: str, paths: list[str], tag: str, **extra) -> bool:
        """Make ``paths`` the table's content; False when the tag was published."""
        entries = self.entries(name)
        if any(e.get("tag") == tag for e in entries):
            return False
        entry = {"tag": tag, "paths": list(paths), **extra}
        fs.mkdirs(self.spark, self._manifest_dir(name))
        fs.write_text(self.spark, f"{self._manifest_dir(name)}/{len(entries) + 1:08d}.json", json.dumps(entry))
        self._entries[canonical(name)] = entries + [entry]
        return True

    def replace(self, name: str, df: DataFrame, tag: str) -> str:
        """Write ``df`` and publish it as the whole table."""
        out = self.write(df, name, tag)
        self.publish(name, [out], tag)
        return out

    def append(self, name: str, df: DataFrame, tag: str) -> str:
        """Write ``df`` and publish it as an extra folder of the table."""
        out = self.write(df, name, tag)
        if not self.published(name, tag):
            self.publish(name, (self.paths(name) or []) + [out], tag)
        return out

    def create(self, name: str, schema: StructType, tag: str) -> bool:
        """Create an empty table with the schema; False when it already exists."""
        if self.exists(name):
            return False
        empty = self.spark.createDataFrame([], schema)
        self.replace(name, empty, tag)
        return True

    def drop(self, name: str, tag: str) -> None:
        self.publish(name, [], tag, dropped=True)

    # -- cleanup ------------------------------------------------------------
    def owned(self, path: str) -> bool:
        return path.startswith(f"{self.root}/data/")

    def remove_superseded(self) -> list[str]:
        """Delete what the store wrote and no current table lists any more, file by file.

        Of a folder that is listed in part, only the listed files and folders stay.
        """
        live = set()
        for key in fs.list_names(self.spark, f"{self.root}/_manifest"):
            entries = self.entries_by_key(key)
            if entries:
                live.update(normalized(p) for p in entries[-1].get("paths", []))
        parents = {p[:i] for p in live for i, c in enumerate(p) if c == "/"}
        removed = []

        def prune(path: str) -> None:
            norm = normalized(path)
            if norm in live:
                return
            if norm in parents:
                for name in fs.list_names(self.spark, path):
                    prune(f"{path}/{name}")
            elif self.owned(path):
                fs.delete_tree(self.spark, path)
                removed.append(path)

        for key in fs.list_names(self.spark, f"{self.root}/data"):
            for tag in fs.list_names(self.spark, f"{self.root}/data/{key}"):
                prune(f"{self.root}/data/{key}/{tag}")
        return removed

    def entries_by_key(self, key: str) -> list[dict]:
        folder = f"{self.root}/_manifest/{key}"
        names = [n for n in fs.list_names(self.spark, folder) if n.endswith(".json") and not n.startswith(".")]
        return [json.loads(fs.read_text(self.spark, f"{folder}/{n}")) for n in sorted(names)]


class StagedStore(TableStore):
    """Changes of several tables that are published together, after all are written.

    Reads see the staged changes.  If anything fails before :meth:`commit`, the
    tables stay as they were.
    """

    def __init__(self, store: TableStore):
        super().__init__(store.spark, store.root, store.sources, store.known)
        self.store = store
        self.staged: list[tuple[str, dict]] = []

    def entries(self, name: str) -> list[dict]:
        return self.store.entries(name) + [e for n, e in self.staged if canonical(n) == canonical(name)]

    def publish(self, name: str, paths: list[str], tag: str, **extra) -> bool:
        if self.published(name, tag):
            return False
        self.staged.append((name, {"paths": list(paths), "tag": tag, **extra}))
        return True

    def commit(self) -> None:
        """Publishes the changes in the order in which they were made."""
        for name, entry in self.staged:
            self.store.publish(name, **entry)
