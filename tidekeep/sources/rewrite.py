"""Deleting and moving rows of stored Parquet tables, one file set at a time.

Only the files that hold at least one matching row are read and rewritten; all
other files of the table stay as they are and are carried over to the new table
version by reference.  A purge of old rows therefore rewrites the old files, not
the whole table.  Each step writes under its own tag and publishes through the
:class:`TableStore`, so a retry with the same tag reuses finished outputs and
skips finished publishes; row counts are kept in the manifest entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.retention import ARCHIVED_AT, absent_rows, conform, is_true, wrongly_archived
from . import fs
from .store import TableStore

MOVED_FLAG = "tk_moved"
#: how many tasks may share the rows that hold one value to look up
VALUE_PIECES = 16


def matching_files(df: DataFrame, predicate: Column) -> list[str]:
    """Files of ``df`` holding a row for which the predicate is TRUE.

    Only the predicate's columns are read; the result has one entry per file.
    """
    rows = df.where(is_true(predicate)).select(F.input_file_name().alias("f")).distinct().collect()
    return sorted(fs.plain_path(r["f"]) for r in rows)


def _rest(df: DataFrame, hit: list[str]) -> list[str]:
    """Files of the table other than ``hit``."""
    hit_set = set(hit)
    return [f for f in map(fs.plain_path, df.inputFiles()) if f not in hit_set]


def _publish_content(store: TableStore, name: str, paths: list[str], schema, tag: str, **extra) -> None:
    if not paths:
        empty = store.spark.createDataFrame([], schema)
        paths = [store.write(empty, name, f"{tag}-empty")]
    store.publish(name, paths, tag, **extra)


def delete_rows(store: TableStore, name: str, predicate_of, tag: str, spared=None, within: list[str] | None = None) -> int:
    """Remove the rows for which the predicate is TRUE; returns how many.

    ``predicate_of`` builds the predicate for a DataFrame of the table, so that
    filters naming the table's columns resolve against it.  ``spared`` may pick
    from the rows to remove those that stay nevertheless.  With ``within``, only
    the rows in these files and folders of the table are looked at.
    """
    for entry in store.entries(name):
        if entry.get("tag") == tag:
            return int(entry.get("rows", 0))
    df = store.spark.read.parquet(*within) if within else store.read(name)
    hit = matching_files(df, predicate_of(df))
    if not hit:
        return 0
    part = store.spark.read.schema(df.schema).parquet(*hit)
    kept = part.where(~is_true(predicate_of(part)))
    if spared:
        kept = kept.unionByName(spared(part.where(predicate_of(part))))
    out = store.write(kept, name, tag)
    # both counts are answered from Parquet footers
    removed = part.count() - store.spark.read.schema(df.schema).parquet(out).count()
    others = [p for p in store.paths(name) or [] if p not in within] if within else []
    _publish_content(store, name, others + _rest(df, hit) + [out], df.schema, tag, rows=removed)
    return removed


def move_rows(store: TableStore, live: str, archive: str, predicate_of, stamp: Column, tag: str) -> int:
    """Move the live rows for which the predicate is TRUE to the archive.

    The verdict is evaluated once per row: the affected live files are written
    once, split by verdict; the kept part becomes part of the live table and the
    moved part, stamped and laid out as the archive, is appended to it.  The
    archive is published before the live table, so an interruption between the
    two leaves rows in both tiers, never in neither, and the retry completes it.
    """
    archive_tag, live_tag = f"{tag}-archive", f"{tag}-live"
    done = {e.get("tag"): e for e in store.entries(live)}
    if live_tag in done:
        return int(done[live_tag].get("rows", 0))
    spark = store.spark
    live_df = store.read(live)
    hit = matching_files(live_df, predicate_of(live_df))
    if not hit:
        return 0
    part = spark.read.schema(live_df.schema).parquet(*hit)
    routed = part.withColumn(MOVED_FLAG, is_true(predicate_of(part)))
    out = store.write(routed, live, f"{tag}-route", partition_by=[MOVED_FLAG])
    moved_dir, kept_dir = f"{out}/{MOVED_FLAG}=true", f"{out}/{MOVED_FLAG}=false"
    moved = 0
    if fs.exists(spark, moved_dir):
        archive_df = store.read(archive)
        moved_rows = spark.read.schema(live_df.schema).parquet(moved_dir).withColumn(ARCHIVED_AT, stamp)
        archive_out = store.write(conform(moved_rows, archive_df), archive, archive_tag)
        moved = spark.read.parquet(archive_out).count()
        if not store.published(archive, archive_tag):
            store.publish(archive, (store.paths(archive) or []) + [archive_out], archive_tag, rows=moved)
    kept = [kept_dir] if fs.exists(spark, kept_dir) else []
    _publish_content(store, live, _rest(live_df, hit) + kept, live_df.schema, live_tag, rows=moved)
    return moved


def restore_rows(store: TableStore, live: str, archive: str, since, tag: str) -> int:
    """Return the rows archived at or after ``since`` to the live table; returns how many it gained.

    The live table is published first.  After a stop between the two writes the
    rows are in both tiers; the next start, under any tag, finds their copies in
    the live table, adds nothing and completes the archive.
    """
    live_tag = f"{tag}-live"
    if not store.published(live, live_tag):
        live_df, archive_df = store.read(live), store.read(archive)
        back = absent_rows(conform(archive_df.where(wrongly_archived(since)), live_df), live_df)
        store.append(live, back, live_tag)
    delete_rows(store, archive, lambda df: wrongly_archived(since), f"{tag}-archive")
    return store.spark.read.parquet(store.output_path(live, live_tag)).count()


def replace_values(store: TableStore, name: str, columns: list[str], listed: DataFrame, value, tag: str) -> None:
    """Set ``columns`` to ``value`` wherever they hold a value that ``listed`` has in its only column.

    Only the files that hold such a value are read again and rewritten.  Their
    rows meet the list in several pieces per value, so that a value held by many
    rows is not left to one task; rows that already hold ``value`` go anywhere.
    """
    if store.published(name, tag):
        return
    df = store.read(name)
    wanted = listed.toDF("_listed")
    held = df.select(F.input_file_name().alias("f"), F.explode(F.array_distinct(F.array(*columns))).alias("_held"))
    rows = held.distinct().join(wanted, F.col("_held") == F.col("_listed"), "left_semi").select("f").distinct().collect()
    hit = sorted(fs.plain_path(r["f"]) for r in rows)
    if not hit:
        return
    # numbered right after reading, so that a repeated task gives its rows the same numbers
    part = store.spark.read.schema(df.schema).parquet(*hit).withColumn("_row", F.monotonically_increasing_id())
    pieces = wanted.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(VALUE_PIECES - 1).cast("long"))))
    for column in columns:
        settled = F.col(column).isNull() | (F.col(column) == F.lit(value))
        part = part.withColumn("_at", F.when(settled, F.col("_row")).otherwise(F.col("_row") % VALUE_PIECES))
        match = (part[column] == F.col("_listed")) & (F.col("_at") == F.col("_piece"))
        new = F.when(F.col("_listed").isNotNull(), F.lit(value)).otherwise(F.col(column)).cast(df.schema[column].dataType)
        part = part.join(pieces, match, "left").withColumn(column, new).drop("_listed", "_piece", "_at")
    out = store.write(part.select(*df.columns), name, tag)
    _publish_content(store, name, _rest(df, hit) + [out], df.schema, tag)
