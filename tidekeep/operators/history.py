"""Type-2 (SCD2) history of a keyed table.

A history holds every version of every key with ``valid_from`` and ``valid_to``
forming a half-open interval ``[valid_from, valid_to)``; an open version has
``valid_to`` = 9999-12-31 00:00:00.  A change feed has one row per change: the
key, ``op`` (``I`` insert, ``U`` update, ``D`` delete), a ``change_seq`` giving
the order of changes, an ``effective_at`` time and the row image after the
change.

Applying changes one statement at a time (close the open version, open the
new image) gives the same rows as the one-pass form used here: each I or U
image is valid from its own time to the time of the same key's next change by
``change_seq``, and a key's previously open version ends at its first change.
The one-pass form is a join and a per-key neighbour lookup, so a whole feed,
or a late change that splits an existing version, costs one plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.compare import comparable_columns
from ..functions.time import OPEN_END, open_end, ts
from .sequence import seq_bucket, with_neighbor

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
OP = "op"
SEQ = "change_seq"
EFFECTIVE_AT = "effective_at"
UPSERTS = ("I", "U")


def is_open(valid_to: str = VALID_TO) -> Column:
    return F.col(valid_to) == open_end()


def distinct_changes(changes: DataFrame, seq: str = SEQ) -> DataFrame:
    """One row per change sequence number (repeated deliveries are identical)."""
    return changes.dropDuplicates([seq])


def close_versions(history: DataFrame, keys: DataFrame, key: str, at) -> DataFrame:
    """End, at ``at``, the open version of every key listed in ``keys``."""
    hit = keys.select(key).distinct().withColumn("_hit", F.lit(True))
    joined = history.join(hit, key, "left")
    closed = F.when(F.col("_hit") & is_open(), ts(at)).otherwise(F.col(VALID_TO))
    return joined.withColumn(VALID_TO, closed).select(*history.columns)


def open_versions(history: DataFrame, rows: DataFrame, at) -> DataFrame:
    """Append each row image as a version valid from ``at`` to the open end."""
    attrs = [c for c in history.columns if c not in (VALID_FROM, VALID_TO)]
    new = rows.select(*attrs).withColumn(VALID_FROM, ts(at)).withColumn(VALID_TO, open_end())
    return history.unionByName(new)


def apply_statement(current: DataFrame, history: DataFrame, changes: DataFrame, key: str, at,
                    op: str = OP) -> tuple[DataFrame, DataFrame]:
    """Apply one statement (at most one change per key) at one time ``at``.

    I and U close the key's open version and open the image, even when no value
    changed; D closes it with no new version.  Returns the new current table
    and the whole history.
    """
    attrs = [c for c in current.columns]
    touched = changes.select(key)
    history = close_versions(history, touched, key, at)
    upserts = changes.where(F.col(op).isin(*UPSERTS))
    history = open_versions(history, upserts, at)
    current = current.join(touched, key, "left_anti").unionByName(upserts.select(*attrs))
    return current, history


def apply_changes(current: DataFrame, history: DataFrame, changes: DataFrame, key: str, at,
                  op: str = OP) -> tuple[DataFrame, DataFrame]:
    """One statement's changes applied to a keyed table and its history (see :func:`apply_statement`)."""
    return apply_statement(current, history, changes, key, at, op)


def history_from_changes(changes: DataFrame, key: str, attrs: list[str], seq: str = SEQ,
                         time: str = EFFECTIVE_AT) -> DataFrame:
    """The history a whole change log implies, in one pass (see :func:`versions_from_changes`)."""
    return versions_from_changes(changes, key, attrs, seq, time)


def latest_change_per_key(changes: DataFrame, key: str, seq: str = SEQ) -> DataFrame:
    """Each key's change with the greatest sequence number (as one statement)."""
    best = changes.groupBy(key).agg(F.max(seq).alias("_best"))
    return changes.join(best, key).where(F.col(seq) == F.col("_best")).drop("_best").dropDuplicates([seq])


def versions_from_changes(changes: DataFrame, key: str, attrs: list[str], seq: str = SEQ,
                          time: str = EFFECTIVE_AT, op: str = OP, bucket_width: int | None = 1 << 20,
                          keep_seq: bool = True, repeated: bool = True) -> DataFrame:
    """The versions a change feed implies, in one pass.

    One row per distinct I or U change: its image, valid from its time to the
    time of the key's next change by sequence (of any op), or open.  A feed
    known to hold each change once (``repeated=False``) is not de-duplicated.
    """
    ch = distinct_changes(changes, seq) if repeated else changes
    bucket = seq_bucket(seq, bucket_width) if bucket_width else None
    ch = with_neighbor(ch, key, [seq], F.col(time), "_next_at", following=True, bucket=bucket)
    out = ch.where(F.col(op).isin(*UPSERTS)).select(
        *attrs,
        F.col(time).cast("timestamp_ntz").alias(VALID_FROM),
        F.coalesce(F.col("_next_at").cast("timestamp_ntz"), open_end()).alias(VALID_TO),
        *([F.col(seq)] if keep_seq else []),
    )
    return out


def first_closing_change(changes: DataFrame, key: str, closing_ops: tuple[str, ...], seq: str = SEQ,
                         time: str = EFFECTIVE_AT, op: str = OP) -> DataFrame:
    """Per key, the time of its first change (by sequence) that closes a version."""
    ch = changes.where(F.col(op).isin(*closing_ops))
    return ch.groupBy(key).agg(F.min_by(F.col(time), F.col(seq)).cast("timestamp_ntz").alias("_close_at"))


def close_at_first_change(history: DataFrame, changes: DataFrame, key: str, closing_ops: tuple[str, ...],
                          seq: str = SEQ, time: str = EFFECTIVE_AT, op: str = OP) -> DataFrame:
    """End each key's open versions at the time of its first closing change; repeated deliveries do not alter it."""
    first = first_closing_change(changes, key, closing_ops, seq, time, op)
    joined = history.join(first, key, "left")
    closed = F.when(F.col("_close_at").isNotNull() & is_open(), F.col("_close_at")).otherwise(F.col(VALID_TO))
    return joined.withColumn(VALID_TO, closed).select(*history.columns)


def merge_changes(history: DataFrame, changes: DataFrame, key: str, closing_ops: tuple[str, ...] = ("I", "U", "D"),
                  seq: str = SEQ, time: str = EFFECTIVE_AT, op: str = OP,
                  bucket_width: int | None = 1 << 20, repeated: bool = True) -> DataFrame:
    """A history with a whole change feed applied in sequence order.

    Existing open versions end at the key's first closing change; every I or U
    change opens a version that lasts until the key's next change.  ``repeated``
    tells whether the feed may hold a change more than once.
    """
    attrs = [c for c in history.columns if c not in (VALID_FROM, VALID_TO)]
    old = close_at_first_change(history, changes, key, closing_ops, seq, time, op)
    new = versions_from_changes(changes, key, attrs, seq, time, op, bucket_width, keep_seq=False, repeated=repeated)
    return old.unionByName(new)


def merge_snapshot(history: DataFrame, snapshot: DataFrame, key: str, at) -> DataFrame:
    """A history brought up to date from a full copy of the table, loaded at ``at``.

    An open version ends at ``at`` when the copy has no row equal to it in every
    column but the two times (NULLs equal, lists in order).  A row of the copy
    that equals no open version opens a new one.  Loading the same copy again
    changes nothing.  Closed versions are passed on without a shuffle.
    """
    attrs = [c for c in history.columns if c not in (VALID_FROM, VALID_TO)]
    image = F.struct(*comparable_columns(snapshot.select(attrs).schema))
    held = snapshot.select(F.col(key).alias("_key"), image.alias("_row"))
    open_now = history.where(is_open()).withColumn("_image", image)
    meet = F.col(key).eqNullSafe(F.col("_key")) & F.col("_image").eqNullSafe(F.col("_row"))
    kept = open_now.join(held, meet, "left_semi")
    ended = open_now.join(held, meet, "left_anti").withColumn(VALID_TO, ts(at))
    opened = snapshot.select(attrs).withColumn("_image", image).join(
        open_now.select(F.col(key).alias("_key"), F.col("_image").alias("_row")), meet, "left_anti")
    parts = [history.where(~F.coalesce(is_open(), F.lit(False))), kept, ended]
    return open_versions(reduce(DataFrame.unionByName, [p.select(*history.columns) for p in parts]), opened, at)


def current_from_history(history: DataFrame) -> DataFrame:
    """The open versions, without their validity columns."""
    return history.where(is_open()).drop(VALID_FROM, VALID_TO)


def as_of(history: DataFrame, instant) -> DataFrame:
    """Every key as it was at an instant (zero-length versions never match)."""
    t = ts(instant)
    return history.where((F.col(VALID_FROM) <= t) & (t < F.col(VALID_TO))).drop(VALID_FROM, VALID_TO)


__all__ = [
    "OPEN_END", "VALID_FROM", "VALID_TO", "is_open", "distinct_changes", "close_versions", "open_versions",
    "apply_statement", "apply_changes", "history_from_changes", "latest_change_per_key", "versions_from_changes", "first_closing_change",
    "close_at_first_change", "merge_changes", "merge_snapshot", "current_from_history", "as_of",
]


def _without_seams(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Joins the intervals of equal ``keys`` that touch or overlap."""
    in_order = Window.partitionBy(*keys).orderBy(VALID_FROM)
    covered_to = F.max(VALID_TO).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(covered_to < F.col(VALID_FROM), F.lit(True))
    begun = versions.withColumn("_begins", begins).withColumn(
        "_begun", F.max(F.when(F.col("_begins"), F.col(VALID_FROM))).over(in_order))
    return begun.groupBy(*keys, "_begun").agg(F.min(VALID_FROM).alias(VALID_FROM), F.max(VALID_TO).alias(VALID_TO)).drop("_begun")


def merged_versions(history: DataFrame, ignored: list[str]) -> DataFrame:
    """The history without the ``ignored`` columns, in the fewest versions that say the same at every instant.

    Versions that are equal in all other columns, NULLs comparing equal, become
    one if their intervals touch or overlap.  Versions that were never in force
    disappear.  The versions of each month are joined first, so that a key with
    very many versions is not left to one task.
    """
    columns = [c for c in history.columns if c not in {*ignored, VALID_FROM, VALID_TO}]
    in_force = history.where(F.col(VALID_FROM) < F.col(VALID_TO)).withColumn("_month", F.last_day(VALID_FROM))
    starts = in_force.groupBy(*columns, "_month", VALID_FROM).agg(F.max(VALID_TO).alias(VALID_TO))
    months = _without_seams(starts, [*columns, "_month"]).drop("_month")
    return _without_seams(months, columns)
