"""Profiles and reconciliations of a live log and its archive.

Everything is a grouped aggregation or a semi-join that Spark runs with
partial (map-side) aggregation, so a job that holds a large share of the rows
costs one pre-aggregated row per task, not a hot partition.  Row-level
comparisons over all columns are restricted first to the ids that can match,
by a semi-join on the id alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.compare import comparable_columns
from ..functions.time import days_before, ts
from .retention import ARCHIVED_AT, Rule, is_true, stamp


def _tiers(live: DataFrame, archive: DataFrame, cols: list[str]) -> DataFrame:
    live_part = live.select(*cols, F.lit(None).cast("timestamp_ntz").alias(ARCHIVED_AT), F.lit("live").alias("tier"))
    arch_part = archive.select(*cols, F.col(ARCHIVED_AT).cast("timestamp_ntz"), F.lit("archive").alias("tier"))
    return live_part.unionByName(arch_part)


def job_tier_profile(live: DataFrame, archive: DataFrame, job: str = "JOB_NM", date: str = "CHG_DTM") -> DataFrame:
    """Per job: rows in each tier, oldest live time, newest archived time, last stamp."""
    both = _tiers(live, archive, [job, date])
    is_live = F.col("tier") == "live"
    return both.groupBy(job).agg(
        F.count_if(is_live).alias("live_rows"),
        F.count_if(~is_live).alias("archive_rows"),
        F.min(F.when(is_live, F.col(date))).alias("oldest_live"),
        F.max(F.when(~is_live, F.col(date))).alias("newest_archived"),
        F.max(ARCHIVED_AT).alias("last_archived_at"),
    )


def stuck_rows(live: DataFrame, archive_rule: Rule, purge_days: int, as_of, job: str = "JOB_NM") -> DataFrame:
    """Per job, live rows past the purge age that the archive filter never moves.

    With archiving on, purges touch only the archive, so such rows stay forever.
    """
    old = F.expr(archive_rule.date_expr) < days_before(as_of, purge_days)
    never_moved = ~is_true(F.expr(archive_rule.column_filter)) if archive_rule.column_filter else F.lit(False)
    return (
        live.where(old & never_moved)
        .groupBy(job)
        .agg(F.count(F.lit(1)).alias("rows"), F.min(F.expr(archive_rule.date_expr)).alias("oldest"))
    )


def _null_safe_equal(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def dual_tier_rows(live: DataFrame, archive: DataFrame, key: str = "id") -> DataFrame:
    """Ids with a live row that also sits, with equal values, in the archive.

    Rows are copies when every live column is equal (NULLs equal), ignoring
    ``archived_at``.  Only rows whose id is in both tables are compared.
    """
    cols = live.columns
    live_ids = live.select(key).distinct()
    arch_ids = archive.select(key).distinct()
    row = comparable_columns(live.schema)
    live_c = live.join(arch_ids, key, "left_semi").groupBy(*row).agg(F.count(F.lit(1)).alias("n_live"))
    arch_c = (
        archive.join(live_ids, key, "left_semi")
        .groupBy(*row)
        .agg(F.count(F.lit(1)).alias("n_arch"), F.min(ARCHIVED_AT).alias("first_at"))
    )
    l, a = live_c.alias("l"), arch_c.alias("a")
    pairs = l.join(a, _null_safe_equal(l, a, cols), "inner")
    return pairs.groupBy(F.col(f"l.{key}").alias(key)).agg(
        F.sum("n_live").alias("live_copies"),
        F.sum("n_arch").alias("archive_copies"),
        F.min("first_at").alias("first_archived_at"),
    )


def duplicate_ids(df: DataFrame, key: str = "id") -> DataFrame:
    """Ids held by two or more rows: how many, and how many distinct rows."""
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key)
    rows = df.join(dup, key, "left_semi").groupBy(*comparable_columns(df.schema)).agg(F.count(F.lit(1)).alias("n"))
    return rows.groupBy(key).agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))


def calendar(spark, start_day: str, days: int, name: str = "day") -> DataFrame:
    """``days`` consecutive dates from ``start_day``."""
    return spark.range(days).select(F.date_add(F.lit(start_day).cast("date"), F.col("id").cast("int")).alias(name))


def expiry_forecast(live: DataFrame, rule: Rule, start_day: str, days: int) -> DataFrame:
    """Per coming day D, rows a run at the end of D newly covers versus its start.

    A row passing the filter becomes due on the day of ``date + rule.days``.
    """
    due = F.to_date(F.timestamp_add("DAY", F.lit(rule.days), F.expr(rule.date_expr)))
    filt = F.expr(rule.column_filter) if rule.column_filter else F.lit(True)
    counts = live.where(is_true(filt)).groupBy(due.alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    cal = calendar(live.sparkSession, start_day, days)
    return cal.join(counts, "day", "left").select("day", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def retention_reconcile(live: DataFrame, archive: DataFrame, archive_rule: Rule, purge_rule: Rule, as_of,
                        job: str = "JOB_NM") -> DataFrame:
    """Per job: rows before and after a run in each tier, moved and purged."""
    moved = is_true(archive_rule.predicate(as_of))
    live_x = live.withColumn("_moved", moved).withColumn(ARCHIVED_AT, F.when(F.col("_moved"), stamp(as_of)))
    live_x = live_x.withColumn("_purged", F.col("_moved") & is_true(purge_rule.predicate(as_of)))
    arch_x = archive.withColumn("_moved", F.lit(False)).withColumn("_purged", is_true(purge_rule.predicate(as_of)))
    both = (
        live_x.select(job, "_moved", "_purged", F.lit(True).alias("_live"))
        .unionByName(arch_x.select(job, "_moved", "_purged", F.lit(False).alias("_live")))
    )
    g = both.groupBy(job).agg(
        F.count_if("_live").alias("live_before"),
        F.count_if(~F.col("_live")).alias("archive_before"),
        F.count_if("_moved").alias("moved"),
        F.count_if("_purged").alias("purged"),
    )
    return g.select(
        job, "live_before", "archive_before",
        (F.col("live_before") - F.col("moved")).alias("live_after"),
        (F.col("archive_before") + F.col("moved") - F.col("purged")).alias("archive_after"),
        "moved", "purged",
    )


def _first_run(x: Column, first_run_at: str, runs: int) -> Column:
    """Index of the first daily run whose time is after ``x``; NULL if none."""
    a0 = ts(first_run_at)
    k = F.when(x < a0, F.lit(0)).otherwise(
        F.floor(F.timestamp_diff("MICROSECOND", a0, x) / F.lit(86_400_000_000)).cast("int") + 1
    )
    return F.when(x.isNotNull() & (k < runs), k)


def daily_replay(live: DataFrame, archive: DataFrame, archive_rule: Rule, purge_rule: Rule,
                 first_run_at: str, runs: int) -> DataFrame:
    """Counts of a daily run repeated ``runs`` times, each on the previous result.

    Both rules must bound age on a row column.  As the cutoffs only move
    forward, a row is moved by the first run whose archive cutoff passes it and
    purged by the first run, not before its move, whose purge cutoff passes it.
    So one pass over each table assigns every row the run that moves or purges
    it; cumulative sums over the runs give the table sizes after each run.
    """
    for rule in (archive_rule, purge_rule):
        if rule.days is None or rule.error or rule.date_expr.strip().lower() == ARCHIVED_AT:
            raise ValueError("daily replay needs age rules on a row column")

    def due(rule: Rule) -> Column:
        passes = is_true(F.expr(rule.column_filter)) if rule.column_filter else F.lit(True)
        return F.when(passes, _first_run(F.timestamp_add("DAY", F.lit(rule.days), F.expr(rule.date_expr)),
                                         first_run_at, runs))

    move_k = due(archive_rule)
    purge_due = due(purge_rule)
    purge_k = F.when(move_k.isNotNull() & purge_due.isNotNull(), F.greatest(move_k, purge_due))
    live_ev = live.select(F.explode(F.array(
        F.struct(F.lit(-1).alias("k"), F.lit("live").alias("kind")),
        F.struct(move_k.alias("k"), F.lit("moved").alias("kind")),
        F.struct(purge_k.alias("k"), F.lit("purged").alias("kind")),
    )).alias("e"))
    arch_ev = archive.select(F.explode(F.array(
        F.struct(F.lit(-1).alias("k"), F.lit("archive").alias("kind")),
        F.struct(due(purge_rule).alias("k"), F.lit("purged").alias("kind")),
    )).alias("e"))
    events = live_ev.unionByName(arch_ev).select("e.k", "e.kind").where(F.col("k").isNotNull())
    per_k = events.groupBy("k").agg(
        F.count_if(F.col("kind") == "live").alias("live0"),
        F.count_if(F.col("kind") == "archive").alias("arch0"),
        F.count_if(F.col("kind") == "moved").alias("moved"),
        F.count_if(F.col("kind") == "purged").alias("purged"),
    )
    steps = live.sparkSession.range(-1, runs).select(F.col("id").cast("int").alias("k"))
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = steps.join(per_k, "k", "left").na.fill(0, ["live0", "arch0", "moved", "purged"])
    cum = filled.select(
        "k", "moved", "purged",
        F.sum("live0").over(w).alias("live0"), F.sum("arch0").over(w).alias("arch0"),
        F.sum("moved").over(w).alias("cum_moved"), F.sum("purged").over(w).alias("cum_purged"),
    )
    return cum.where("k >= 0").select(
        F.timestamp_add("DAY", F.col("k"), ts(first_run_at)).alias("run_at"),
        F.col("moved").cast("bigint"),
        F.col("purged").cast("bigint"),
        (F.col("live0") - F.col("cum_moved")).cast("bigint").alias("live_after"),
        (F.col("arch0") + F.col("cum_moved") - F.col("cum_purged")).cast("bigint").alias("archive_after"),
    )


def distinct_by_group(df: DataFrame, groups: list[str], column: str, rsd: float | None = None) -> DataFrame:
    """Distinct non-NULL values per group.

    By default the count is exact: Spark aggregates by (group, value) first,
    shuffling on the value too, so a group holding most rows is still spread
    over many tasks.  With ``rsd`` a HyperLogLog++ sketch is used instead; it
    shuffles less but its error on small groups can exceed a few percent.
    """
    agg = F.count_distinct(column) if rsd is None else F.approx_count_distinct(column, rsd)
    return df.groupBy(*groups).agg(agg.cast("double").alias("estimate"))


def age_days(date: Column, as_of) -> Column:
    """Age in fractional days at ``as_of``; negative for future times."""
    return F.timestamp_diff("MICROSECOND", date, ts(as_of)) / F.lit(86_400_000_000.0)


def approx_quantiles(df: DataFrame, group: str, value: Column, qs: list[float], accuracy: int = 20000) -> DataFrame:
    """Approximate quantiles of ``value`` per group, one row per group and q."""
    arr = F.percentile_approx(value, F.array(*[F.lit(q) for q in qs]), accuracy)
    agg = df.where(value.isNotNull()).groupBy(group).agg(arr.alias("v"))
    pairs = F.zip_with(F.array(*[F.lit(float(q)) for q in qs]), F.col("v"),
                       lambda q, x: F.struct(q.alias("q"), x.cast("double").alias("value")))
    return agg.select(group, F.inline(pairs))


def top_counts(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` most frequent keys with their counts (partial aggregation, then top-k)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col(key)).limit(k)

