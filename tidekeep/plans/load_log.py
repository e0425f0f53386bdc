"""Retention jobs on the batch load log and the API call log.

The load-log policy archives processed rows after 90 days and purges them from
the archive after 365; the API-log policy purges cheap requests after 60 days
without archiving.  All jobs run at the fixed clock ``AS_OF`` so that their
results are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import retention as R
from ..operators.retention import Rule
from .dataset import scratch_store, table
from .retention import apply_policy_to_store
from ..sources.partitions import purge_partitions, write_partitioned
from ..sources.rewrite import delete_rows, move_rows, restore_rows
from ..sources.store import TableStore

AS_OF = "2025-07-01 00:00:00"
FAULTY_SINCE = "2025-01-01 00:00:00"
LIVE = "batch_load_log"
ARCHIVE = "batch_load_log_archv"
API_LOG = "api_call_log"
VIEW_NAME = "OPSDL.DBO.VW_BATCH_LOAD_LOG"

PROCESSED = "IS_PRCSSD = 2 AND STS = 'Processed'"
LOAD_LOG_ARCHIVE_RULE = Rule(days=90, date_expr="CHG_DTM", column_filter=PROCESSED)
LOAD_LOG_PURGE_RULE = Rule(days=365, date_expr="CHG_DTM", column_filter=PROCESSED)
API_LOG_PURGE_RULE = Rule(days=60, date_expr="logged_at", column_filter="http_status < 500 OR endpoint = '/health'")
ARCHIVE_AGE_PURGE_RULE = Rule(days=400, date_expr="archived_at")
FAILED_OR_EMPTY = "STS = 'Failed' OR ROW_CNT = 0"
SERVER_ERRORS_OF_THROTTLED_CLIENTS = (
    "http_status >= 500 AND client_ref IN (SELECT client_ref FROM api_call_log WHERE http_status = 429)"
)


def load_log_older_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load-log rows older than 90 days."""
    return R.older_than(table(spark, data_dir, LIVE), "CHG_DTM", 90, AS_OF)


def api_log_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server errors of clients that were also throttled (a subquery filter)."""
    api = table(spark, data_dir, API_LOG)
    api.createOrReplaceTempView(API_LOG)
    return R.matching(api, SERVER_ERRORS_OF_THROTTLED_CLIENTS)


def api_log_select_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """API-log rows the purge rule covers: old, and cheap or health checks."""
    return R.select_expired(table(spark, data_dir, API_LOG), API_LOG_PURGE_RULE, AS_OF)


def load_log_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the archive rule moves at a clock with a fraction of a second."""
    return R.archive_rows(table(spark, data_dir, LIVE), LOAD_LOG_ARCHIVE_RULE, "2025-07-01 00:00:00.750000")


def load_log_delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete failed or empty loads from the stored load log."""
    store = scratch_store(spark, data_dir, "delete-where", [LIVE])
    delete_rows(store, LIVE, lambda df: F.expr(FAILED_OR_EMPTY), "delete-failed")
    store.remove_superseded()
    return store.read(LIVE)


def api_log_purge_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the stored API log, a table whose policy does not archive."""
    store = scratch_store(spark, data_dir, "purge-live", [API_LOG])
    apply_policy_to_store(store, API_LOG, None, None, API_LOG_PURGE_RULE, AS_OF, "purge-api")
    store.remove_superseded()
    return store.read(API_LOG)


def load_log_purge_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the stored archive of rows archived more than 400 days ago."""
    store = scratch_store(spark, data_dir, "purge-archive", [ARCHIVE])
    delete_rows(store, ARCHIVE, lambda df: ARCHIVE_AGE_PURGE_RULE.predicate(AS_OF), "purge-archive")
    store.remove_superseded()
    return store.read(ARCHIVE)


def load_log_append_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the expired load-log rows to the stored archive, by column name."""
    store = scratch_store(spark, data_dir, "append-archive", [LIVE, ARCHIVE])
    rows = R.archive_rows(store.read(LIVE), LOAD_LOG_ARCHIVE_RULE, AS_OF)
    archive = store.read(ARCHIVE)
    R.check_append_schema(archive, rows)
    store.append(ARCHIVE, R.conform(rows, archive), "append-expired")
    return store.read(ARCHIVE)


def load_log_archive_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move expired load-log rows to the stored archive; both tiers after."""
    store = scratch_store(spark, data_dir, "archive-move", [LIVE, ARCHIVE])
    move_rows(store, LIVE, ARCHIVE, lambda df: LOAD_LOG_ARCHIVE_RULE.predicate(AS_OF), R.stamp(AS_OF), "move")
    store.remove_superseded()
    return R.with_tiers(store.read(LIVE), store.read(ARCHIVE))


def load_log_restore_archived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that runs under a faulty rule archived in 2025 to the live load log; both tiers."""
    store = scratch_store(spark, data_dir, "restore-archived", [LIVE, ARCHIVE])
    restore_rows(store, LIVE, ARCHIVE, FAULTY_SINCE, "restore")
    store.remove_superseded()
    return R.with_tiers(store.read(LIVE), store.read(ARCHIVE))


def load_log_apply_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the load-log policy to the stored tables; both tiers after."""
    store = scratch_store(spark, data_dir, "apply-policy", [LIVE, ARCHIVE])
    apply_policy_to_store(store, LIVE, ARCHIVE, LOAD_LOG_ARCHIVE_RULE, LOAD_LOG_PURGE_RULE, AS_OF, "policy")
    store.remove_superseded()
    return R.with_tiers(store.read(LIVE), store.read(ARCHIVE))


def load_log_archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the load-log policy, then merge the archive's small files; the archive after."""
    from ..sources.compaction import compact

    store = scratch_store(spark, data_dir, "archive-compaction", [LIVE, ARCHIVE])
    apply_policy_to_store(store, LIVE, ARCHIVE, LOAD_LOG_ARCHIVE_RULE, LOAD_LOG_PURGE_RULE, AS_OF, "policy")
    compact(store, ARCHIVE, "compact")
    store.remove_superseded()
    return store.read(ARCHIVE)


def view_identifier(view_name: str) -> str:
    """A qualified view name as one quoted session identifier."""
    return "`" + view_name.replace("`", "``") + "`"


def load_log_unified_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live and archived load-log rows as one table, registered as a view."""
    view = R.unified_view(table(spark, data_dir, LIVE), table(spark, data_dir, ARCHIVE))
    view.createOrReplaceTempView(view_identifier(VIEW_NAME))
    return spark.table(view_identifier(VIEW_NAME))


def load_log_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified-view rows by tier and processing state after the policy runs."""
    live, archive = R.apply_policy(
        table(spark, data_dir, LIVE), table(spark, data_dir, ARCHIVE),
        LOAD_LOG_ARCHIVE_RULE, LOAD_LOG_PURGE_RULE, AS_OF,
    )
    view = R.unified_view(live, archive)
    tier = F.when(F.col(R.ARCHIVED_AT).isNotNull(), "archive").otherwise("live")
    return view.groupBy(tier.alias("tier"), "IS_PRCSSD").agg(F.count(F.lit(1)).alias("rows"))


def api_log_precedence_change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """API-log rows whose fate changes when the OR filter gets parentheses."""
    return R.precedence_changes(table(spark, data_dir, API_LOG), API_LOG_PURGE_RULE, AS_OF)


# Reference SQL (DuckDB dialect) for the jobs above, over views named as tables.
LOAD_LOG_PROCESSED_SQL = "IS_PRCSSD = 2 AND STS = 'Processed'"

LOAD_LOG_OLDER_THAN_90_DAYS_SQL = """
SELECT * FROM batch_load_log WHERE CHG_DTM < TIMESTAMP '2025-04-02 00:00:00'
"""

API_LOG_THROTTLED_CLIENT_ERRORS_SQL = """
SELECT * FROM api_call_log
WHERE http_status >= 500 AND client_ref IN (SELECT client_ref FROM api_call_log WHERE http_status = 429)
"""

API_LOG_EXPIRED_SQL = """
SELECT * FROM api_call_log
WHERE logged_at < TIMESTAMP '2025-05-02 00:00:00' AND (http_status < 500 OR endpoint = '/health')
"""

LOAD_LOG_ARCHIVED_ROWS_SQL = """
SELECT *, TIMESTAMP '2025-07-01 00:00:00' AS archived_at FROM batch_load_log
WHERE CHG_DTM < TIMESTAMP '2025-04-02 00:00:00.75' AND (IS_PRCSSD = 2 AND STS = 'Processed')
"""

LOAD_LOG_WITHOUT_FAILED_OR_EMPTY_SQL = """
SELECT * FROM batch_load_log WHERE (STS = 'Failed' OR ROW_CNT = 0) IS NOT TRUE
"""

API_LOG_AFTER_PURGE_SQL = """
SELECT * FROM api_call_log
WHERE (logged_at < TIMESTAMP '2025-05-02 00:00:00' AND (http_status < 500 OR endpoint = '/health')) IS NOT TRUE
"""

ARCHIVE_AFTER_STAMP_PURGE_SQL = """
SELECT * FROM batch_load_log_archv WHERE (archived_at < TIMESTAMP '2024-05-27 00:00:00') IS NOT TRUE
"""

ARCHIVE_WITH_EXPIRED_APPENDED_SQL = """
SELECT * FROM batch_load_log_archv
UNION ALL
SELECT *, TIMESTAMP '2025-07-01 00:00:00' FROM batch_load_log
WHERE CHG_DTM < TIMESTAMP '2025-04-02 00:00:00' AND (IS_PRCSSD = 2 AND STS = 'Processed')
"""

TIERS_AFTER_MOVE_SQL = """
WITH v AS (
  SELECT *, (CHG_DTM < TIMESTAMP '2025-04-02 00:00:00' AND (IS_PRCSSD = 2 AND STS = 'Processed')) IS TRUE AS moved
  FROM batch_load_log)
SELECT * EXCLUDE (moved), CAST(NULL AS TIMESTAMP) AS archived_at, 'live' AS tier FROM v WHERE NOT moved
UNION ALL SELECT *, 'archive' FROM batch_load_log_archv
UNION ALL SELECT * EXCLUDE (moved), TIMESTAMP '2025-07-01 00:00:00', 'archive' FROM v WHERE moved
"""

TIERS_AFTER_POLICY_SQL = """
WITH v AS (
  SELECT *, (CHG_DTM < TIMESTAMP '2025-04-02 00:00:00' AND (IS_PRCSSD = 2 AND STS = 'Processed')) IS TRUE AS moved
  FROM batch_load_log),
arch AS (
  SELECT * FROM batch_load_log_archv
  UNION ALL SELECT * EXCLUDE (moved), TIMESTAMP '2025-07-01 00:00:00' FROM v WHERE moved)
SELECT * EXCLUDE (moved), CAST(NULL AS TIMESTAMP) AS archived_at, 'live' AS tier FROM v WHERE NOT moved
UNION ALL
SELECT *, 'archive' FROM arch
WHERE (CHG_DTM < TIMESTAMP '2024-07-01 00:00:00' AND (IS_PRCSSD = 2 AND STS = 'Processed')) IS NOT TRUE
"""

TIERS_AFTER_RESTORE_SQL = """
WITH held AS (
  SELECT *, row(id, CHG_DTM, CRE_DTM, IS_PRCSSD, STS, JOB_NM, SRC_FILE_NM, ROW_CNT, LOG_MSG, CHG_EMP_WWID) AS image
  FROM batch_load_log_archv),
live AS (
  SELECT *, row(id, CHG_DTM, CRE_DTM, IS_PRCSSD, STS, JOB_NM, SRC_FILE_NM, ROW_CNT, LOG_MSG, CHG_EMP_WWID) AS image
  FROM batch_load_log)
SELECT * EXCLUDE (image), CAST(NULL AS TIMESTAMP) AS archived_at, 'live' AS tier FROM (
  SELECT * FROM live UNION ALL
  SELECT * EXCLUDE (archived_at) FROM held
  WHERE archived_at >= TIMESTAMP '2025-01-01 00:00:00'
    AND NOT EXISTS (SELECT 1 FROM live WHERE live.image IS NOT DISTINCT FROM held.image))
UNION ALL
SELECT * EXCLUDE (image), 'archive' FROM held WHERE (archived_at >= TIMESTAMP '2025-01-01 00:00:00') IS NOT TRUE
"""

LOAD_LOG_UNIFIED_VIEW_SQL = """
SELECT *, CAST(NULL AS TIMESTAMP) AS archived_at FROM batch_load_log
UNION
SELECT * FROM batch_load_log_archv
"""

TIER_COUNTS_AFTER_POLICY_SQL = f"""
WITH t AS ({TIERS_AFTER_POLICY_SQL}),
view AS (SELECT DISTINCT * EXCLUDE (tier) FROM t)
SELECT CASE WHEN archived_at IS NOT NULL THEN 'archive' ELSE 'live' END AS tier, IS_PRCSSD, count(*) AS rows
FROM view GROUP BY ALL
"""

API_LOG_PRECEDENCE_CHANGES_SQL = """
WITH r AS (
  SELECT *,
    ((logged_at < TIMESTAMP '2025-05-02 00:00:00' AND http_status < 500) OR endpoint = '/health') IS TRUE AS old_sel,
    (logged_at < TIMESTAMP '2025-05-02 00:00:00' AND (http_status < 500 OR endpoint = '/health')) IS TRUE AS new_sel
  FROM api_call_log)
SELECT * EXCLUDE (old_sel, new_sel), CASE WHEN old_sel THEN 'old_only' ELSE 'new_only' END AS reading
FROM r WHERE old_sel <> new_sel
"""


def api_log_purge_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the API log stored as day partitions; per-day counts before and after."""
    store = scratch_store(spark, data_dir, "purge-partitions", [])
    write_partitioned(store, API_LOG, table(spark, data_dir, API_LOG), "log_date", "layout")
    return purge_api_log_days(store)


def purge_api_log_days(store: TableStore) -> DataFrame:
    """Purge the stored API log's expired days and delete the files that held purged rows."""
    cutoff_day = (dt.datetime.fromisoformat(AS_OF) - dt.timedelta(days=API_LOG_PURGE_RULE.days)).date().isoformat()
    days = purge_partitions(
        store, API_LOG, "log_date", lambda df: API_LOG_PURGE_RULE.predicate(AS_OF), "purge",
        may_match=lambda day: day <= cutoff_day,
    )
    store.remove_superseded()
    return days


API_LOG_PARTITION_PURGE_SQL = """
SELECT log_date, count(*) AS rows_before,
  count(*) FILTER (WHERE (logged_at < TIMESTAMP '2025-05-02 00:00:00'
                          AND (http_status < 500 OR endpoint = '/health')) IS NOT TRUE) AS rows_after,
  rows_after = 0 AS dropped
FROM api_call_log GROUP BY log_date
"""

ARCHIVE_AFTER_POLICY_SQL = """
WITH v AS (
  SELECT *, (CHG_DTM < TIMESTAMP '2025-04-02 00:00:00' AND (IS_PRCSSD = 2 AND STS = 'Processed')) IS TRUE AS moved
  FROM batch_load_log),
arch AS (
  SELECT * FROM batch_load_log_archv
  UNION ALL SELECT * EXCLUDE (moved), TIMESTAMP '2025-07-01 00:00:00' FROM v WHERE moved)
SELECT * FROM arch
WHERE (CHG_DTM < TIMESTAMP '2024-07-01 00:00:00' AND (IS_PRCSSD = 2 AND STS = 'Processed')) IS NOT TRUE
"""
