"""Reports on the batch load log and its archive, as stored or after a run.

They answer capacity and hygiene questions around the load-log policy (archive
processed rows after 90 days, purge them after 365): where rows sit per job,
which rows the policy can never remove, what the next weeks will move, and
whether a run's counts add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profiles as P
from .dataset import table
from .load_log import ARCHIVE, AS_OF, LIVE, LOAD_LOG_ARCHIVE_RULE, LOAD_LOG_PURGE_RULE


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, LIVE), table(spark, data_dir, ARCHIVE)


def load_log_job_tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load job: rows per tier and age extremes, as stored."""
    return P.job_tier_profile(*_tables(spark, data_dir))


def load_log_stuck_live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rows past the purge age that the archive filter will never move."""
    return P.stuck_rows(table(spark, data_dir, LIVE), LOAD_LOG_ARCHIVE_RULE, LOAD_LOG_PURGE_RULE.days, AS_OF)


def load_log_dual_tier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left in both tiers by an interrupted move."""
    return P.dual_tier_rows(*_tables(spark, data_dir))


def load_log_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids stored more than once in the live load log."""
    return P.duplicate_ids(table(spark, data_dir, LIVE))


def load_log_expiry_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows newly due for archiving on each of the 30 days from the run date."""
    return P.expiry_forecast(table(spark, data_dir, LIVE), LOAD_LOG_ARCHIVE_RULE, "2025-07-01", 30)


def load_log_retention_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, rows before and after a run of the load-log policy."""
    live, archive = _tables(spark, data_dir)
    return P.retention_reconcile(live, archive, LOAD_LOG_ARCHIVE_RULE, LOAD_LOG_PURGE_RULE, AS_OF)


def load_log_daily_retention_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load-log policy run daily at 02:00 from 2025-06-01 to 2025-07-01."""
    live, archive = _tables(spark, data_dir)
    return P.daily_replay(live, archive, LOAD_LOG_ARCHIVE_RULE, LOAD_LOG_PURGE_RULE, "2025-06-01 02:00:00", 31)


def _stored_tiers(spark: SparkSession, data_dir: str, cols: list[str]) -> DataFrame:
    live, archive = _tables(spark, data_dir)
    return live.select(*cols, F.lit("live").alias("tier")).unionByName(
        archive.select(*cols, F.lit("archive").alias("tier")))


def load_log_approx_distinct_files_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct source files per job and tier."""
    both = _stored_tiers(spark, data_dir, ["JOB_NM", "SRC_FILE_NM"])
    est = P.distinct_by_group(both, ["tier", "JOB_NM"], "SRC_FILE_NM")
    return est.select("tier", "JOB_NM", F.col("estimate").alias("files_estimate"))


def load_log_approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile row age per tier."""
    both = _stored_tiers(spark, data_dir, ["CHG_DTM"])
    q = P.approx_quantiles(both, "tier", P.age_days(F.col("CHG_DTM"), AS_OF), [0.5, 0.9, 0.99])
    return q.select("tier", "q", F.col("value").alias("age_days"))


def load_log_approx_top_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 jobs writing the most log rows across both tiers."""
    both = _stored_tiers(spark, data_dir, ["JOB_NM"])
    return P.top_counts(both, "JOB_NM", 20).select("JOB_NM", F.col("n").cast("double").alias("rows_estimate"))


# Reference SQL (DuckDB dialect) for the exact reports above.
LOAD_LOG_JOB_TIER_PROFILE_SQL = """
WITH b AS (
  SELECT JOB_NM, CHG_DTM, CAST(NULL AS TIMESTAMP) AS archived_at, 'live' AS tier FROM batch_load_log
  UNION ALL SELECT JOB_NM, CHG_DTM, archived_at, 'archive' FROM batch_load_log_archv)
SELECT JOB_NM, count(*) FILTER (WHERE tier = 'live') AS live_rows,
       count(*) FILTER (WHERE tier = 'archive') AS archive_rows,
       min(CHG_DTM) FILTER (WHERE tier = 'live') AS oldest_live,
       max(CHG_DTM) FILTER (WHERE tier = 'archive') AS newest_archived,
       max(archived_at) AS last_archived_at
FROM b GROUP BY JOB_NM
"""

LOAD_LOG_STUCK_ROWS_SQL = """
SELECT JOB_NM, count(*) AS rows, min(CHG_DTM) AS oldest FROM batch_load_log
WHERE CHG_DTM < TIMESTAMP '2024-07-01 00:00:00' AND (IS_PRCSSD = 2 AND STS = 'Processed') IS NOT TRUE
GROUP BY JOB_NM
"""

LOAD_LOG_DUAL_TIER_ROWS_SQL = """
WITH l AS (SELECT *, count(*) AS n FROM batch_load_log GROUP BY ALL),
a AS (SELECT id, CHG_DTM, CRE_DTM, IS_PRCSSD, STS, JOB_NM, SRC_FILE_NM, ROW_CNT, LOG_MSG, CHG_EMP_WWID,
             count(*) AS n, min(archived_at) AS first_at
      FROM batch_load_log_archv GROUP BY ALL)
SELECT l.id, sum(l.n)::BIGINT AS live_copies, sum(a.n)::BIGINT AS archive_copies, min(a.first_at) AS first_archived_at
FROM l JOIN a ON l.id IS NOT DISTINCT FROM a.id AND l.CHG_DTM IS NOT DISTINCT FROM a.CHG_DTM
  AND l.CRE_DTM IS NOT DISTINCT FROM a.CRE_DTM AND l.IS_PRCSSD IS NOT DISTINCT FROM a.IS_PRCSSD
  AND l.STS IS NOT DISTINCT FROM a.STS AND l.JOB_NM IS NOT DISTINCT FROM a.JOB_NM
  AND l.SRC_FILE_NM IS NOT DISTINCT FROM a.SRC_FILE_NM AND l.ROW_CNT IS NOT DISTINCT FROM a.ROW_CNT
  AND l.LOG_MSG IS NOT DISTINCT FROM a.LOG_MSG AND l.CHG_EMP_WWID IS NOT DISTINCT FROM a.CHG_EMP_WWID
GROUP BY l.id
"""

LOAD_LOG_DUPLICATE_IDS_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM batch_load_log GROUP BY ALL)
SELECT id, sum(n)::BIGINT AS copies, count(*) AS distinct_rows FROM g GROUP BY id HAVING sum(n) > 1
"""

LOAD_LOG_EXPIRY_FORECAST_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-07-01', DATE '2025-07-31', INTERVAL 1 DAY) t(d)),
due AS (SELECT CAST(CHG_DTM + INTERVAL 90 DAY AS DATE) AS day, count(*) AS n FROM batch_load_log
        WHERE (IS_PRCSSD = 2 AND STS = 'Processed') IS TRUE AND CHG_DTM IS NOT NULL GROUP BY 1)
SELECT days.day, coalesce(n, 0)::BIGINT AS rows FROM days LEFT JOIN due USING (day)
"""

LOAD_LOG_RECONCILE_SQL = """
WITH l AS (SELECT JOB_NM,
             (CHG_DTM < TIMESTAMP '2025-04-02' AND (IS_PRCSSD = 2 AND STS = 'Processed')) IS TRUE AS moved,
             (CHG_DTM < TIMESTAMP '2024-07-01' AND (IS_PRCSSD = 2 AND STS = 'Processed')) IS TRUE AS old
           FROM batch_load_log),
a AS (SELECT JOB_NM, (CHG_DTM < TIMESTAMP '2024-07-01' AND (IS_PRCSSD = 2 AND STS = 'Processed')) IS TRUE AS old
      FROM batch_load_log_archv),
b AS (SELECT JOB_NM, true AS is_live, moved, moved AND old AS purged FROM l
      UNION ALL SELECT JOB_NM, false, false, old FROM a)
SELECT JOB_NM, count(*) FILTER (WHERE is_live) AS live_before, count(*) FILTER (WHERE NOT is_live) AS archive_before,
  count(*) FILTER (WHERE is_live) - count(*) FILTER (WHERE moved) AS live_after,
  count(*) FILTER (WHERE NOT is_live) + count(*) FILTER (WHERE moved) - count(*) FILTER (WHERE purged) AS archive_after,
  count(*) FILTER (WHERE moved) AS moved, count(*) FILTER (WHERE purged) AS purged
FROM b GROUP BY JOB_NM
"""

LOAD_LOG_DAILY_REPLAY_SQL = """
WITH runs AS (SELECT TIMESTAMP '2025-06-01 02:00:00' + INTERVAL (k) DAY AS run_at, k
              FROM range(0, 31) t(k)),
l AS (SELECT CHG_DTM, (IS_PRCSSD = 2 AND STS = 'Processed') IS TRUE AS f FROM batch_load_log),
a AS (SELECT CHG_DTM, (IS_PRCSSD = 2 AND STS = 'Processed') IS TRUE AS f FROM batch_load_log_archv),
per AS (
  SELECT r.run_at, r.k,
    (SELECT count(*) FROM l WHERE f AND CHG_DTM < r.run_at - INTERVAL 90 DAY) AS moved_cum,
    (SELECT count(*) FROM l WHERE f AND CHG_DTM < r.run_at - INTERVAL 365 DAY)
      + (SELECT count(*) FROM a WHERE f AND CHG_DTM < r.run_at - INTERVAL 365 DAY) AS purged_cum
  FROM runs r)
SELECT run_at,
  (moved_cum - coalesce(lag(moved_cum) OVER (ORDER BY k), 0))::BIGINT AS moved,
  (purged_cum - coalesce(lag(purged_cum) OVER (ORDER BY k), 0))::BIGINT AS purged,
  ((SELECT count(*) FROM batch_load_log) - moved_cum)::BIGINT AS live_after,
  ((SELECT count(*) FROM batch_load_log_archv) + moved_cum - purged_cum)::BIGINT AS archive_after
FROM per
"""
