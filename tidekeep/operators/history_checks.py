"""Audits of type-2 histories and change feeds.

Integrity checks find inverted intervals, overlapping versions and keys with
several open versions without pairing rows: after sorting a key's versions by
start, a version overlaps another exactly when an earlier one ends after it
starts or the next one starts before it ends.  Change audits compare each
version or change with its predecessor, found by a per-key neighbour lookup.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .history import OP, SEQ, UPSERTS, VALID_FROM, VALID_TO, distinct_changes, is_open
from .sequence import seq_bucket, time_bucket, with_neighbor, with_running_max_before


def integrity_problems(history: DataFrame, key: str, bucket_days: int | None = 30) -> DataFrame:
    """One row per version and problem: ``inverted``, ``overlap``, ``many_open``.

    Zero-length versions are valid and overlap nothing; repeated identical rows
    count as separate versions.
    """
    bucket = time_bucket(VALID_FROM, bucket_days) if bucket_days else None
    h = history.select(key, VALID_FROM, VALID_TO)
    positive = h.where(F.col(VALID_FROM) < F.col(VALID_TO))
    order = [VALID_FROM, VALID_TO]
    positive = with_running_max_before(positive, key, order, F.col(VALID_TO), "_max_end_before", bucket=bucket)
    positive = with_neighbor(positive, key, order, F.col(VALID_FROM), "_next_start", following=True, bucket=bucket)
    overlaps = positive.where(
        F.coalesce(F.col("_max_end_before") > F.col(VALID_FROM), F.lit(False))
        | F.coalesce(F.col("_next_start") < F.col(VALID_TO), F.lit(False))
    ).select(key, VALID_FROM, VALID_TO, F.lit("overlap").alias("problem"))
    inverted = h.where(F.col(VALID_TO) < F.col(VALID_FROM)).withColumn("problem", F.lit("inverted"))
    many = h.groupBy(key).agg(F.count_if(is_open()).alias("_opens")).where("_opens >= 2").select(key)
    many_open = h.where(is_open()).join(many, key, "left_semi").withColumn("problem", F.lit("many_open"))
    return inverted.unionByName(overlaps).unionByName(many_open)


def _value_text(c: Column) -> Column:
    return c.cast("string")


def changed_columns(df: DataFrame, prev: str, columns: list[str], keep: list[str]) -> DataFrame:
    """One row per column whose value differs from the struct ``prev``.

    NULL equals NULL; values are compared exactly and reported as text.
    """
    items = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            _value_text(F.col(prev)[c]).alias("old_value"),
            _value_text(F.col(c)).alias("new_value"),
            (~F.col(prev)[c].eqNullSafe(F.col(c))).alias("_changed"),
        )
        for c in columns
    ])
    return (
        df.select(*keep, F.explode(items).alias("_d"))
        .where("_d._changed")
        .select(*keep, "_d.column", "_d.old_value", "_d.new_value")
    )


def version_changes(history: DataFrame, key: str, columns: list[str], bucket_days: int | None = 30) -> DataFrame:
    """For each version after a key's first, the columns that changed."""
    bucket = time_bucket(VALID_FROM, bucket_days) if bucket_days else None
    prev = F.struct(*[F.col(c) for c in columns])
    h = with_neighbor(history, key, [VALID_FROM, VALID_TO], prev, "_prev", following=False, bucket=bucket)
    h = h.where(F.col("_prev").isNotNull())
    return changed_columns(h, "_prev", columns, [key, VALID_FROM, VALID_TO])


def update_changes(changes: DataFrame, snapshot: DataFrame, key: str, columns: list[str],
                   seq: str = SEQ, op: str = OP, bucket_width: int | None = 1 << 20) -> DataFrame:
    """For every update, the attributes it changed against the previous image.

    The previous image is the key's previous change when that is an I or U, none
    when it is a D, and the snapshot row when the key has no earlier change.
    """
    ch = distinct_changes(changes, seq)
    bucket = seq_bucket(seq, bucket_width) if bucket_width else None
    payload = F.struct(F.col(op).alias("op"), F.struct(*[F.col(c) for c in columns]).alias("img"))
    ch = with_neighbor(ch, key, [seq], payload, "_before", following=False, bucket=bucket)
    upd = ch.where(F.col(op) == "U")
    snap = snapshot.select(key, F.struct(*[F.col(c) for c in columns]).alias("_snap"))
    upd = upd.join(snap, key, "left")
    prev = (
        F.when(F.col("_before").isNull(), F.col("_snap"))
        .when(F.col("_before.op").isin(*UPSERTS), F.col("_before.img"))
    )
    upd = upd.withColumn("_prev", prev).where(F.col("_prev").isNotNull())
    return changed_columns(upd, "_prev", columns, [seq, key])


def late_changes(changes: DataFrame, key: str, seq: str = SEQ, arrived: str = "ingested_at",
                 bucket_width: int = 1 << 16) -> DataFrame:
    """Changes that arrived after a later-numbered change of the same key.

    ``superseded_by`` is the least such later change and ``delay`` the whole
    seconds by which this change arrived after it.

    Only (key, sequence, arrival) triples are shuffled, and no task holds more
    than one sequence bucket of one key:

    1. inside each (key, bucket), one sorted pass with a monotonic stack finds
       the first later change that arrived earlier;
    2. a change with no such change in its own bucket is late only if a later
       bucket of its key holds an earlier arrival, which the per-bucket
       minimum arrival times (one row per key and bucket) tell;
    3. for those few, the first such bucket is found from the same small
       table, and the answer is the first change in that bucket arriving
       before them.
    """
    def first_earlier_arrival(batches):
        def solve(pdf):
            keys = pdf["g"].to_numpy()
            ing = pdf["ing"].to_numpy()
            seqs = pdf["seq"].to_numpy()
            nxt = np.full(len(pdf), -1)
            stack: list[int] = []
            for i in range(len(pdf) - 1, -1, -1):
                if stack and keys[stack[-1]] != keys[i]:
                    stack = []
                while stack and ing[stack[-1]] >= ing[i]:
                    stack.pop()
                nxt[i] = stack[-1] if stack else -1
                stack.append(i)
            hit = nxt >= 0
            return pd.DataFrame({"seq": seqs, "by_seq": np.where(hit, seqs[np.maximum(nxt, 0)], -1),
                                 "by_ing": np.where(hit, ing[np.maximum(nxt, 0)], -1)})

        carry = None
        for pdf in batches:
            pdf = pdf if carry is None else pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            last = pdf["g"].iloc[-1]
            done = pdf["g"].to_numpy() != last
            carry = pdf[~done].reset_index(drop=True)
            if done.any():
                yield solve(pdf[done].reset_index(drop=True))
        if carry is not None and not carry.empty:
            yield solve(carry)

    ch = distinct_changes(changes, seq)
    spark = ch.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    triples = ch.select(
        F.col(key).alias("k"), F.col(seq).alias("seq"),
        F.floor(F.col(seq) / F.lit(bucket_width)).alias("b"),
        F.unix_micros(F.col(arrived).cast("timestamp")).alias("ing"),
    ).withColumn("g", F.xxhash64("k", "b"))
    local = (
        triples.repartition(parts, "k", "b").sortWithinPartitions("g", "k", "b", "seq")
        .mapInPandas(first_earlier_arrival, "seq long, by_seq long, by_ing long")
    )
    found_local = local.where("by_seq >= 0")
    open_rows = local.where("by_seq < 0").select("seq").join(triples, "seq")
    per_bucket = triples.groupBy("k", "b").agg(F.min("ing").alias("b_min"))
    w_after = Window.partitionBy("k").orderBy(F.col("b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("min_after", F.min("b_min").over(w_after))
    late_open = open_rows.join(per_bucket.select("k", "b", "min_after"), ["k", "b"]).where(
        F.col("min_after") < F.col("ing"))
    target = (
        late_open.alias("u").join(per_bucket.alias("t"), F.col("u.k") == F.col("t.k"))
        .where((F.col("t.b") > F.col("u.b")) & (F.col("t.b_min") < F.col("u.ing")))
        .groupBy(F.col("u.seq").alias("seq"), F.col("u.k").alias("k"), F.col("u.ing").alias("ing"))
        .agg(F.min("t.b").alias("tb"))
    )
    found_far = (
        target.alias("u").join(triples.alias("c"), (F.col("u.k") == F.col("c.k")) & (F.col("u.tb") == F.col("c.b")))
        .where(F.col("c.ing") < F.col("u.ing"))
        .groupBy(F.col("u.seq").alias("seq"))
        .agg(F.min_by(F.struct(F.col("c.seq").alias("by_seq"), F.col("c.ing").alias("by_ing")), F.col("c.seq")).alias("x"))
        .select("seq", "x.by_seq", "x.by_ing")
    )
    found = found_local.unionByName(found_far)
    joined = ch.join(found.withColumnRenamed("seq", seq), seq)
    delay = F.floor((F.unix_micros(F.col(arrived).cast("timestamp")) - F.col("by_ing")) / F.lit(1_000_000))
    return joined.select(seq, key, "effective_at", arrived, F.col("by_seq").alias("superseded_by"),
                         delay.cast("bigint").alias("delay"))
