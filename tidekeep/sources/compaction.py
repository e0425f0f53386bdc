"""Merging the small files of a stored table into files of a target size.

Daily archive appends and file-granular rewrites leave many small files, and
every later scan pays per file.  Compaction reads only the small files, merges
them without a shuffle (``coalesce``) into about ``total / target`` files, and
publishes a new table version that keeps the large files as they are.  Rows do
not change.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from . import fs
from .store import TableStore

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class CompactionResult:
    files_before: int
    files_after: int
    files_merged: int


def compact(store: TableStore, name: str, tag: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> CompactionResult:
    """Merge the files of ``name`` smaller than half the target size."""
    spark = store.spark
    table = store.read(name)
    files = list(map(fs.plain_path, table.inputFiles()))
    sizes = fs.file_sizes(spark, files)
    small = [f for f in files if sizes[f] < target_bytes // 2]
    if len(small) < 2 or store.published(name, tag):
        return CompactionResult(len(files), len(files), 0)
    large = [f for f in files if f not in set(small)]
    pieces = max(1, math.ceil(sum(sizes[f] for f in small) / target_bytes))
    merged = spark.read.schema(table.schema).parquet(*small).coalesce(pieces)
    out = store.write(merged, name, tag)
    store.publish(name, large + [out], tag)
    after = len(store.read(name).inputFiles())
    return CompactionResult(len(files), after, len(small))
