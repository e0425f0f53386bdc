"""Neighbours and running values within a key, safe for very hot keys.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a
key holding a third of the data becomes one huge task.  These helpers split
each key's rows into buckets of its ordering (for example ranges of a change
sequence or of time), compute the result inside each (key, bucket), and fix up
the bucket edges from a second, much smaller per-bucket table.  Without a
bucket expression they fall back to a plain per-key window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources import fs

def seq_bucket(column: str, width: int = 1 << 20) -> Column:
    """Bucket of an integer sequence column: ranges of ``width`` values."""
    return F.floor(F.col(column) / F.lit(width))


def time_bucket(column: str, days: int = 7) -> Column:
    """Bucket of a timestamp column: ranges of ``days`` days."""
    return F.floor(F.unix_micros(F.col(column).cast("timestamp")) / F.lit(days * 86_400_000_000))


def with_neighbor(df: DataFrame, key: str | list[str], order: list[str], payload: Column, name: str,
                  following: bool = True, bucket: Column | None = None) -> DataFrame:
    """Adds ``name``: the payload of the next (or previous) row of the same key.

    Rows are ordered by ``order``; the first (last) row of a key gets NULL.
    ``bucket`` must be non-decreasing along ``order`` within a key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    shift = F.lead if following else F.lag
    x = df.withColumn("_nb_p", F.struct(payload.alias("v")))
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return x.withColumn(name, shift("_nb_p").over(w)["v"]).drop("_nb_p")
    x = x.withColumn("_nb_b", bucket)
    inside = shift("_nb_p").over(Window.partitionBy(*keys, "_nb_b").orderBy(*order))
    x = x.withColumn("_nb_in", inside)
    order_struct = F.struct(*[F.col(c) for c in order])
    pick = F.min_by if following else F.max_by
    edges = x.groupBy(*keys, "_nb_b").agg(pick("_nb_p", order_struct).alias("_nb_edge"))
    edges = edges.withColumn("_nb_out", shift("_nb_edge").over(Window.partitionBy(*keys).orderBy("_nb_b")))
    x = x.join(edges.select(*keys, "_nb_b", "_nb_out"), [*keys, "_nb_b"], "left")
    return x.withColumn(name, F.coalesce("_nb_in", "_nb_out")["v"]).drop("_nb_p", "_nb_b", "_nb_in", "_nb_out")


def with_running_max_before(df: DataFrame, key: str | list[str], order: list[str], value: Column, name: str,
                            bucket: Column | None = None) -> DataFrame:
    """Adds ``name``: the greatest ``value`` over the earlier rows of the key."""
    keys = [key] if isinstance(key, str) else list(key)
    x = df.withColumn("_rm_v", value)
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return x.withColumn(name, F.max("_rm_v").over(w)).drop("_rm_v")
    x = x.withColumn("_rm_b", bucket)
    w_in = Window.partitionBy(*keys, "_rm_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("_rm_in", F.max("_rm_v").over(w_in))
    per_b = x.groupBy(*keys, "_rm_b").agg(F.max("_rm_v").alias("_rm_bmax"))
    w_b = Window.partitionBy(*keys).orderBy("_rm_b").rowsBetween(Window.unboundedPreceding, -1)
    per_b = per_b.withColumn("_rm_out", F.max("_rm_bmax").over(w_b))
    x = x.join(per_b.select(*keys, "_rm_b", "_rm_out"), [*keys, "_rm_b"], "left")
    return x.withColumn(name, F.greatest("_rm_in", "_rm_out")).drop("_rm_v", "_rm_b", "_rm_in", "_rm_out")


def with_positions(df: DataFrame, order: list[str], name: str, offset: Column | int = 0) -> DataFrame:
    """Adds ``name``: consecutive positions 1, 2, ... in ``order`` over all rows.

    Rows are range-partitioned on the order, numbered inside each partition,
    and shifted by the sizes of the earlier partitions, so no single task sees
    all rows.  The partitioned rows are written to the checkpoint folder first:
    Spark samples the ranges anew for each plan, and the numbers and the sizes
    must come from the same ones.
    """
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    x = df.repartitionByRange(parts, *order).withColumn("_pos_part", F.spark_partition_id())
    fs.shared_work_dir(spark)
    x = x.checkpoint()
    x = x.withColumn("_pos_in", F.row_number().over(Window.partitionBy("_pos_part").orderBy(*order)))
    sizes = x.groupBy("_pos_part").agg(F.count(F.lit(1)).alias("_pos_n"))
    before = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_pos_before", F.coalesce(F.sum("_pos_n").over(before), F.lit(0)))
    off = offset if isinstance(offset, Column) else F.lit(offset)
    x = x.join(sizes.select("_pos_part", "_pos_before"), "_pos_part")
    return x.withColumn(name, (off + F.col("_pos_before") + F.col("_pos_in")).cast("long")).drop(
        "_pos_part", "_pos_in", "_pos_before")
