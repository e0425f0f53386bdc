"""Type-2 history jobs on the deal table.

``deal_hist`` is the history up to a cut, ``deal_snapshot`` the table at the
cut and ``deal_change_log`` the change feed after it (arrival order, with
repeated deliveries and late arrivals).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators import history_checks as HC
from ..sources.store import TableStore
from .dataset import scratch_store, table

KEY = "deal_id"
ATTRS = ["deal_id", "deal_nm", "cust_ref", "region_cd", "amount", "status", "tags", "changed_by"]
DIFF_COLUMNS = ["deal_nm", "cust_ref", "region_cd", "amount", "status", "tags"]
HIST, SNAPSHOT, CHANGES = "deal_hist", "deal_snapshot", "deal_change_log"
CUT = "2025-04-01 00:00:00"
RUN_AT = "2025-07-01 00:00:00"


def deal_close_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close, at the cut, the open version of every deal updated or deleted later."""
    changes = table(spark, data_dir, CHANGES).where(F.col("op").isin("U", "D"))
    return H.close_versions(table(spark, data_dir, HIST), changes, KEY, CUT)


def deal_open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the inserted deal images as versions open from the run time."""
    inserts = H.distinct_changes(table(spark, data_dir, CHANGES)).where(F.col("op") == "I")
    return H.open_versions(table(spark, data_dir, HIST), inserts, RUN_AT)


def deal_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each deal's latest change as one statement; write the current table."""
    store = scratch_store(spark, data_dir, "deal-statement", [SNAPSHOT, HIST])
    statement = H.latest_change_per_key(table(spark, data_dir, CHANGES), KEY)
    current, history = H.apply_statement(store.read(SNAPSHOT), store.read(HIST), statement, KEY, RUN_AT)
    store.replace(SNAPSHOT, current, "statement")
    store.replace(HIST, history, "statement")
    return store.read(HIST)


def load_deal_snapshot(store: TableStore, snapshot: DataFrame, at: str, tag: str) -> DataFrame:
    """Bring the stored deal history up to date from a full copy of the deal table."""
    if not store.published(HIST, tag):
        store.replace(HIST, H.merge_snapshot(store.read(HIST), snapshot, KEY, at), tag)
    store.remove_superseded()
    return store.read(HIST)


def deal_build_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deal versions the change feed alone implies, in one pass."""
    return H.versions_from_changes(table(spark, data_dir, CHANGES), KEY, ATTRS)


def deal_apply_changes_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the whole change feed into the deal history and current table."""
    store = scratch_store(spark, data_dir, "deal-merge", [SNAPSHOT, HIST])
    history = H.merge_changes(store.read(HIST), table(spark, data_dir, CHANGES), KEY)
    out = store.replace(HIST, history, "merge")
    store.replace(SNAPSHOT, H.current_from_history(spark.read.parquet(out)), "merge")
    return store.read(HIST)


def deal_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every deal as it was at 2024-06-30 00:00:00."""
    return H.as_of(table(spark, data_dir, HIST), "2024-06-30 00:00:00")


def deal_change_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attributes each deal update changed, with old and new values."""
    return HC.update_changes(table(spark, data_dir, CHANGES), table(spark, data_dir, SNAPSHOT), KEY, DIFF_COLUMNS)


def deal_history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted, overlapping and multiply open versions in the deal history."""
    return HC.integrity_problems(table(spark, data_dir, HIST), KEY)


def deal_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal changes that arrived after a later-numbered change of the same deal."""
    return HC.late_changes(table(spark, data_dir, CHANGES), KEY)


# Reference SQL (DuckDB dialect) for the jobs above, over views named as tables.
_ATTRS_SQL = "deal_id, deal_nm, cust_ref, region_cd, amount, status, tags, changed_by"
_OPEN = "TIMESTAMP '9999-12-31 00:00:00'"

DEAL_HISTORY_CLOSED_AT_CUT_SQL = f"""
SELECT {_ATTRS_SQL}, valid_from,
  CASE WHEN k.hit AND valid_to = {_OPEN} THEN TIMESTAMP '2025-04-01 00:00:00' ELSE valid_to END AS valid_to
FROM deal_hist LEFT JOIN (SELECT DISTINCT deal_id, true AS hit FROM deal_change_log WHERE op IN ('U', 'D')) k
USING (deal_id)
"""

DEAL_HISTORY_WITH_INSERTS_OPENED_SQL = f"""
SELECT * FROM deal_hist
UNION ALL
SELECT {_ATTRS_SQL}, TIMESTAMP '2025-07-01 00:00:00', {_OPEN}
FROM (SELECT DISTINCT * FROM deal_change_log) WHERE op = 'I'
"""

DEAL_HISTORY_AFTER_STATEMENT_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM deal_change_log),
s AS (SELECT * FROM c WHERE change_seq = (SELECT max(change_seq) FROM c c2 WHERE c2.deal_id = c.deal_id))
SELECT {_ATTRS_SQL}, valid_from,
  CASE WHEN s.deal_id IS NOT NULL AND valid_to = {_OPEN} THEN TIMESTAMP '2025-07-01 00:00:00' ELSE valid_to END
FROM deal_hist h LEFT JOIN (SELECT DISTINCT deal_id FROM s) s USING (deal_id)
UNION ALL
SELECT {_ATTRS_SQL}, TIMESTAMP '2025-07-01 00:00:00', {_OPEN} FROM s WHERE op IN ('I', 'U')
"""

DEAL_VERSIONS_FROM_FEED_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM deal_change_log),
n AS (SELECT *, lead(effective_at) OVER (PARTITION BY deal_id ORDER BY change_seq) AS nx FROM c)
SELECT {_ATTRS_SQL}, effective_at AS valid_from, coalesce(nx, {_OPEN}) AS valid_to, change_seq
FROM n WHERE op IN ('I', 'U')
"""

DEAL_HISTORY_AFTER_FEED_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM deal_change_log),
f AS (SELECT deal_id, arg_min(effective_at, change_seq) AS close_at FROM c GROUP BY deal_id),
n AS (SELECT *, lead(effective_at) OVER (PARTITION BY deal_id ORDER BY change_seq) AS nx FROM c)
SELECT {_ATTRS_SQL}, valid_from,
  CASE WHEN f.close_at IS NOT NULL AND valid_to = {_OPEN} THEN f.close_at ELSE valid_to END
FROM deal_hist LEFT JOIN f USING (deal_id)
UNION ALL
SELECT {_ATTRS_SQL}, effective_at, coalesce(nx, {_OPEN}) FROM n WHERE op IN ('I', 'U')
"""

DEALS_AT_MID_2024_SQL = f"""
SELECT {_ATTRS_SQL} FROM deal_hist
WHERE valid_from <= TIMESTAMP '2024-06-30 00:00:00' AND TIMESTAMP '2024-06-30 00:00:00' < valid_to
"""

DEAL_UPDATE_DIFFS_SQL = """
WITH c AS (SELECT DISTINCT * FROM deal_change_log),
p AS (SELECT *, lag(op) OVER w AS p_op, lag(change_seq) OVER w AS p_seq FROM c
      WINDOW w AS (PARTITION BY deal_id ORDER BY change_seq)),
u AS (
  SELECT p.change_seq, p.deal_id,
    p.deal_nm, p.cust_ref, p.region_cd, p.amount, p.status, p.tags,
    CASE WHEN p.p_op IS NULL THEN s.deal_nm ELSE q.deal_nm END AS o_deal_nm,
    CASE WHEN p.p_op IS NULL THEN s.cust_ref ELSE q.cust_ref END AS o_cust_ref,
    CASE WHEN p.p_op IS NULL THEN s.region_cd ELSE q.region_cd END AS o_region_cd,
    CASE WHEN p.p_op IS NULL THEN s.amount ELSE q.amount END AS o_amount,
    CASE WHEN p.p_op IS NULL THEN s.status ELSE q.status END AS o_status,
    CASE WHEN p.p_op IS NULL THEN s.tags ELSE q.tags END AS o_tags
  FROM p LEFT JOIN c q ON q.change_seq = p.p_seq LEFT JOIN deal_snapshot s ON s.deal_id = p.deal_id
  WHERE p.op = 'U' AND ((p.p_op IS NULL AND s.deal_id IS NOT NULL) OR p.p_op IN ('I', 'U')))
SELECT change_seq, deal_id, 'deal_nm' AS "column", o_deal_nm AS old_value, deal_nm AS new_value FROM u
  WHERE o_deal_nm IS DISTINCT FROM deal_nm
UNION ALL SELECT change_seq, deal_id, 'cust_ref', o_cust_ref, cust_ref FROM u WHERE o_cust_ref IS DISTINCT FROM cust_ref
UNION ALL SELECT change_seq, deal_id, 'region_cd', o_region_cd, region_cd FROM u WHERE o_region_cd IS DISTINCT FROM region_cd
UNION ALL SELECT change_seq, deal_id, 'amount', CAST(o_amount AS VARCHAR), CAST(amount AS VARCHAR) FROM u
  WHERE o_amount IS DISTINCT FROM amount
UNION ALL SELECT change_seq, deal_id, 'status', o_status, status FROM u WHERE o_status IS DISTINCT FROM status
UNION ALL SELECT change_seq, deal_id, 'tags', CAST(o_tags AS VARCHAR), CAST(tags AS VARCHAR) FROM u
  WHERE o_tags IS DISTINCT FROM tags
"""

DEAL_HISTORY_PROBLEMS_SQL = f"""
WITH h AS (SELECT deal_id, valid_from, valid_to, row_number() OVER () AS rid FROM deal_hist)
SELECT deal_id, valid_from, valid_to, 'inverted' AS problem FROM h WHERE valid_to < valid_from
UNION ALL
SELECT deal_id, valid_from, valid_to, 'overlap' FROM h a
WHERE valid_from < valid_to AND EXISTS (
  SELECT 1 FROM h b WHERE b.deal_id = a.deal_id AND b.rid <> a.rid AND b.valid_from < b.valid_to
    AND a.valid_from < b.valid_to AND b.valid_from < a.valid_to)
UNION ALL
SELECT deal_id, valid_from, valid_to, 'many_open' FROM h a
WHERE valid_to = {_OPEN} AND (SELECT count(*) FROM h b WHERE b.deal_id = a.deal_id AND b.valid_to = {_OPEN}) >= 2
"""

DEAL_LATE_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT * FROM deal_change_log),
s AS (
  SELECT c.change_seq, c.deal_id, c.effective_at, c.ingested_at,
    (SELECT min(d.change_seq) FROM c d WHERE d.deal_id = c.deal_id AND d.change_seq > c.change_seq
       AND d.ingested_at < c.ingested_at) AS superseded_by
  FROM c)
SELECT s.*, CAST(floor(epoch_us(s.ingested_at - d.ingested_at) / 1e6) AS BIGINT) AS delay
FROM s JOIN c d ON d.change_seq = s.superseded_by
"""
