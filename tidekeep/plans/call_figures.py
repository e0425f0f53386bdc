"""Daily figures of API calls, kept for good while the calls themselves are purged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import days_before, ts
from ..sources.rewrite import delete_rows
from ..sources.store import TableStore
from .dataset import scratch_store
from .load_log import API_LOG, AS_OF

FIGURES = "api_call_figures"
KEPT_DAYS = 60
#: lower bounds in milliseconds of the latency classes after the first
LATENCY_BOUNDS = (50, 100, 250, 500, 1000)
KEYS = ["day", "endpoint", "http_method"]

API_CALL_FIGURES_SQL = """
WITH calls AS (
  SELECT DISTINCT call_id, logged_at, endpoint, http_method, http_status, latency_ms, resp_bytes
  FROM api_call_log WHERE logged_at < TIMESTAMP '2025-05-02 00:00:00')
SELECT CAST(logged_at AS DATE) AS day, endpoint, upper(http_method) AS http_method, count(*) AS calls,
  count(*) FILTER (WHERE http_status >= 500) AS server_errors, CAST(sum(resp_bytes) AS BIGINT) AS resp_bytes,
  [count(*) FILTER (WHERE latency_ms < 50), count(*) FILTER (WHERE latency_ms BETWEEN 50 AND 99),
   count(*) FILTER (WHERE latency_ms BETWEEN 100 AND 249), count(*) FILTER (WHERE latency_ms BETWEEN 250 AND 499),
   count(*) FILTER (WHERE latency_ms BETWEEN 500 AND 999), count(*) FILTER (WHERE latency_ms >= 1000),
   count(*) FILTER (WHERE latency_ms IS NULL)] AS latency_counts
FROM calls GROUP BY 1, 2, 3
"""


def daily_figures(calls: DataFrame) -> DataFrame:
    """Calls by day, endpoint and method; copies of a call, equal in ``call_id``, count once.

    ``latency_counts`` holds the calls of each latency class and, last, those without a latency.
    """
    latency = F.col("latency_ms")
    bounds = [None, *LATENCY_BOUNDS, None]
    classes = [F.count_if((F.lit(True) if low is None else latency >= low) & (latency.isNotNull() if high is None else latency < high))
               for low, high in zip(bounds, bounds[1:])]
    once = calls.select("call_id", "logged_at", "endpoint", "http_method", "http_status", "latency_ms", "resp_bytes")
    return once.dropDuplicates(["call_id"]).groupBy(
        F.col("logged_at").cast("date").alias("day"), "endpoint", F.upper("http_method").alias("http_method"),
    ).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("http_status") >= 500).alias("server_errors"),
        F.sum("resp_bytes").alias("resp_bytes"), F.array(*classes, F.count_if(latency.isNull())).alias("latency_counts"),
    )


def added_up(figures: DataFrame) -> DataFrame:
    """The figures of several sets of calls as those of all together."""
    sums = [F.sum(name).alias(name) for name in ("calls", "server_errors", "resp_bytes")]
    classes = [F.sum(F.col("latency_counts")[i]) for i in range(len(LATENCY_BOUNDS) + 2)]
    return figures.groupBy(*KEYS).agg(*sums, F.array(*classes).alias("latency_counts"))


def summarise_and_purge(store: TableStore, as_of: str, tag: str, log: str = API_LOG, figures: str = FIGURES) -> DataFrame:
    """Add the calls past the purge age to the stored figures, then purge them; returns all figures.

    The figures are published first, with the files that they cover and their
    time bound.  A start after a stop, under any tag, first purges exactly those
    calls.  Calls that came in meanwhile stay in the log until their own run has
    counted them.  A copy of a call that arrives after the call was purged
    counts as a new call.
    """

    def old(before: str) -> Column:
        return F.col("logged_at") < ts(before)

    def finish_purges() -> None:
        for entry in store.entries(figures):
            if not store.published(log, entry["tag"]):
                delete_rows(store, log, lambda df: old(entry["before"]), entry["tag"], within=entry["covered"])
                store.publish(log, store.paths(log), entry["tag"])

    finish_purges()
    if not store.published(figures, tag):
        before = store.spark.range(1).select(days_before(as_of, KEPT_DAYS).cast("string")).first()[0]
        # the folder names the log's version, so figures of an older one are never taken for those of this one
        out = store.write(daily_figures(store.read(log).where(old(before))), figures, f"{tag}-of-{len(store.entries(log))}")
        store.publish(figures, (store.paths(figures) or []) + [out], tag, covered=store.paths(log), before=before)
        finish_purges()
    return added_up(store.read(figures))


def api_call_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise and purge the API calls older than 60 days."""
    store = scratch_store(spark, data_dir, "call-figures", [API_LOG])
    result = summarise_and_purge(store, AS_OF, "summarise")
    store.remove_superseded()
    return result
