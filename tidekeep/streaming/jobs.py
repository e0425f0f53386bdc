"""Streaming retention and change-feed jobs.

* :func:`route_to_tiers` - route arriving log rows to live and archive tables.
* :func:`rolling_purge` - keep only rows within a window of the newest event time.
* :func:`drop_repeated_changes` - one row per change sequence number.
* :func:`screen_policy_changes` - quarantine policy images that break constraints.
* :func:`maintain_history` - keep a type-2 history current from a change feed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import parse_ts, ts
from ..operators import constraints as C
from ..operators.history import SEQ, current_from_history
from ..operators.retention import ARCHIVED_AT, Rule, conform, is_true, stamp
from ..sources import fs
from ..sources.store import TableStore
from .feeds import run_available

TIER_FLAG = "_to_archive"


def run_and_clean(stream: DataFrame, write_batch: Callable[[DataFrame, int], None], store: TableStore, checkpoint: str,
                  state_session: SparkSession | None = None):
    """Run the batches and delete what each one supersedes.

    A batch's old files go when the next batch starts, so a query that began
    before has a whole batch's time to end; those of the last one go at the end.
    """
    def write_and_clean(batch: DataFrame, batch_id: int) -> None:
        store.remove_superseded()
        write_batch(batch, batch_id)

    query = run_available(stream.writeStream.foreachBatch(write_and_clean), checkpoint, state_session)
    store.remove_superseded()
    return query


def route_to_tiers(stream: DataFrame, rule: Rule, as_of, store: TableStore, live: str, archive: str,
                   checkpoint: str):
    """Append each batch's rows to the live or the archive table by the rule.

    Archived rows get the run's stamp.  Each batch is written under its batch
    id, so a replayed batch replaces its own output instead of being appended
    twice.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        moved = is_true(rule.predicate(as_of))
        parts = {
            live: batch.where(~moved),
            archive: conform(batch.where(moved).withColumn(ARCHIVED_AT, stamp(as_of)), store.read(archive)),
        }
        for name, rows in parts.items():
            path = store.write(rows, name, tag)
            if not store.published(name, tag):
                store.publish(name, (store.paths(name) or []) + [path], tag)

    return run_available(stream.writeStream.foreachBatch(write_batch), checkpoint)


def _time_range(df: DataFrame, time_col: str) -> list:
    """[min, max, NULL count] of a time column, times as ISO text."""
    r = df.agg(F.min(time_col).cast("string"), F.max(time_col).cast("string"),
               F.count_if(F.col(time_col).isNull())).first()
    return [r[0], r[1], int(r[2])]


def rolling_purge(stream: DataFrame, time_col: str, days: int, store: TableStore, kept: str, checkpoint: str):
    """Keep the rows no older than ``days`` before the newest time seen so far.

    Each batch is appended as one file set whose time range (least, greatest,
    NULL count) is kept in the table's manifest.  The window only moves
    forward, to the newest time seen.  File sets wholly behind it are dropped
    without being read, file sets straddling its edge are rewritten without the
    old rows (so late rows of the batch itself are purged on arrival), and the
    rest are left alone - a batch never scans the whole table.  Files that held
    purged rows are deleted.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        spark = batch.sparkSession
        entries = store.entries(kept)
        last = entries[-1] if entries else {"paths": [], "ranges": {}, "newest": None}
        if not any(e.get("tag") == f"{tag}-append" for e in entries):
            out = store.write(batch, kept, f"{tag}-append")
            span = _time_range(spark.read.parquet(out), time_col)
            newest = max(filter(None, [last.get("newest"), span[1]]), key=parse_ts, default=None)
            ranges = {**last.get("ranges", {}), out: span}
            store.publish(kept, last["paths"] + [out], f"{tag}-append", ranges=ranges, newest=newest)
            last = store.entries(kept)[-1]
        if last.get("newest") is None or any(e.get("tag") == f"{tag}-purge" for e in entries):
            return
        edge = parse_ts(last["newest"]) - dt.timedelta(days=days)
        ranges = last["ranges"]

        def behind(p):
            lo, hi, nulls = ranges[p]
            return hi is not None and parse_ts(hi) < edge and nulls == 0

        def straddles(p):
            lo, hi, nulls = ranges[p]
            return lo is not None and parse_ts(lo) < edge and not behind(p)

        dropped = [p for p in last["paths"] if behind(p)]
        rewrite = [p for p in last["paths"] if straddles(p)]
        if not dropped and not rewrite:
            return
        keep = [p for p in last["paths"] if p not in set(dropped) | set(rewrite)]
        new_ranges = {p: ranges[p] for p in keep}
        if rewrite:
            schema = spark.read.parquet(rewrite[0]).schema
            rows = spark.read.schema(schema).parquet(*rewrite).where(
                ~is_true(F.col(time_col) < ts(edge.isoformat(sep=" "))))
            out = store.write(rows, kept, f"{tag}-purge")
            keep.append(out)
            new_ranges[out] = _time_range(spark.read.parquet(out), time_col)
        store.publish(kept, keep, f"{tag}-purge", ranges=new_ranges, newest=last["newest"])

    return run_and_clean(stream, write_batch, store, checkpoint)


def drop_repeated_changes(stream: DataFrame, out_dir: str, checkpoint: str, seq: str = SEQ):
    """Write each change once: streaming de-duplication on the sequence number.

    The seen sequence numbers live in the query's state store; the file sink
    commits each batch exactly once.
    """
    deduped = stream.dropDuplicates([seq])
    return run_available(deduped.writeStream.format("parquet").outputMode("append").option("path", out_dir),
                         checkpoint, stream.sparkSession)


def screen_policy_changes(stream: DataFrame, store: TableStore, quarantine: str, passed: str, checkpoint: str):
    """Quarantine policy images (I and U) that fail a row constraint; pass the rest on.

    Changes are de-duplicated on ``change_seq`` in the state store first.
    """
    checked = stream.dropDuplicates([SEQ]).withColumn(
        "checks", F.when(F.col("op").isin("I", "U"), C.row_checks()).otherwise(F.array().cast("array<string>")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        bad = batch.where(F.size("checks") > 0).select(SEQ, "policy_id", "effective_at", "checks")
        good = batch.where(F.size("checks") == 0).drop("checks")
        for name, rows in ((quarantine, bad), (passed, good)):
            if not store.published(name, tag):
                path = store.write(rows, name, tag)
                store.publish(name, (store.paths(name) or []) + [path], tag)

    return run_available(checked.writeStream.foreachBatch(write_batch), checkpoint, stream.sparkSession)


def maintain_history(stream: DataFrame, store: TableStore, base_history: str, changes_log: str, history: str,
                     current: str, key: str, rebuild: Callable[[DataFrame, DataFrame], DataFrame],
                     checkpoint: str):
    """Keep a history and its current table up to date from a change feed.

    Each change is kept once (state-store de-duplication on ``change_seq``) in
    an applied-changes table.  For the keys a batch touches, the history is
    rebuilt from the starting history and all of those keys' changes, none
    repeated, with ``rebuild(base, changes)``, so a late change lands in sequence order and
    splits the version it falls into.  Only files holding touched keys are
    rewritten.
    """
    deduped = stream.dropDuplicates([SEQ])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        # a session of stateful streams plans without adapting to sizes: a file for every shuffle partition, however small
        spark = store.spark
        path = store.write(batch, changes_log, tag)
        if not store.published(changes_log, tag):
            store.publish(changes_log, (store.paths(changes_log) or []) + [path], tag)
        touched = spark.read.parquet(path).select(key).distinct()
        base = store.read(base_history).join(touched, key, "left_semi")
        changes = store.read(changes_log).join(touched, key, "left_semi")

        def replace_keys(name: str, rows: DataFrame) -> str:
            """Rewrite the files of ``name`` holding touched keys with ``rows`` in their place."""
            if store.published(name, tag):
                return store.output_path(name, tag)
            table = store.read(name)
            hit = sorted(fs.plain_path(r[0]) for r in table.select(key, F.input_file_name().alias("_f"))
                         .join(touched, key, "left_semi").select("_f").distinct().collect())
            content = rows.select(*table.columns)
            if hit:
                kept = spark.read.schema(table.schema).parquet(*hit).join(touched, key, "left_anti")
                content = kept.unionByName(content)
            out = store.write(content, name, tag)
            store.publish(name, [f for f in map(fs.plain_path, table.inputFiles()) if f not in set(hit)] + [out], tag)
            return out

        written = replace_keys(history, rebuild(base, changes))
        rebuilt = spark.read.parquet(written).join(touched, key, "left_semi")
        replace_keys(current, current_from_history(rebuilt))

    return run_and_clean(deduped, write_batch, store, checkpoint, stream.sparkSession)
