"""Legal holds: rows close in time to an inquiry may be archived but are not purged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import days_before


def with_held(rows: DataFrame, holds: DataFrame, key: str, time: str, days: int = 1, name: str = "held") -> DataFrame:
    """Adds ``name``: whether a hold on the row's key lies at most ``days`` times 24 hours from the row's time.

    ``holds`` has the columns ``key`` and ``time``.  Time is cut into spans of
    ``days`` days.  A hold in a row's own span always covers the row; of the span
    before only the latest hold matters, of the span after only the earliest.  So
    all holds of a key shrink to one row per span, each row meets at most one of
    them, and a key with very many rows is spread over its spans.  Rows without
    a key or a time are not held.
    """

    def span(column: str) -> Column:
        return F.floor(F.date_diff(F.col(column).cast("date"), F.lit("1970-01-01").cast("date")) / days)

    spans = (holds.where(F.col(key).isNotNull() & F.col(time).isNotNull())
             .groupBy(F.col(key).alias("_hold_key"), span(time).alias("_own"))
             .agg(F.min(time).alias("_first"), F.max(time).alias("_last")))
    near = spans.select("*", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("_step"))
    near = near.groupBy("_hold_key", (F.col("_own") + F.col("_step")).alias("_hold_span")).agg(
        F.max(F.col("_step") == 0).alias("_same"),
        F.max(F.when(F.col("_step") == 1, F.col("_last"))).alias("_before"),
        F.min(F.when(F.col("_step") == -1, F.col("_first"))).alias("_after"))
    met = rows.withColumn("_span", span(time)).join(
        near, (F.col(key) == F.col("_hold_key")) & (F.col("_span") == F.col("_hold_span")), "left")
    held = (F.coalesce("_same", F.lit(False))
            | F.coalesce(F.col("_before") >= days_before(F.col(time), days), F.lit(False))
            | F.coalesce(F.col("_after") <= days_before(F.col(time), -days), F.lit(False)))
    return met.withColumn(name, held).select(*rows.columns, name)
