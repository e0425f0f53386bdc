"""Jobs on the retention policy table, its history, the catalog and run outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import constraints as C
from ..operators import history as H
from ..operators import history_checks as HC
from ..operators import policies as P
from ..sources import catalog as CAT
from .dataset import locator, scratch_store, table

POLICIES, HISTORY, CHANGES = "retention_policy", "policy_hist", "policy_change_log"
CATALOG, OUTCOMES = "catalog_objects", "run_outcome"
AS_OF = "2025-07-01 00:00:00"
ENV = "PROD"
QUARANTINE = "retention_policy_quarantine"


def _policies(spark, data_dir):
    return table(spark, data_dir, POLICIES)


def policy_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active policies numbered in run order."""
    return P.active_policies(_policies(spark, data_dir))


def policy_derive_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default archive locations and view names of active archiving policies."""
    d = P.derive_archive_targets(_policies(spark, data_dir))
    return d.select("policy_id", "archive_db", "archive_schema", "archive_table", "view_name")


def policy_shared_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive tables and views that several active archiving policies would share."""
    return P.shared_targets(_policies(spark, data_dir))


def policy_parse_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both rules of every policy as typed columns."""
    return P.parse_rules(_policies(spark, data_dir))


def policy_validate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each policy's rule modes and cutoffs at the run time, or its first error."""
    return P.validate_rules(_policies(spark, data_dir), AS_OF)


def policy_check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_unique(_policies(spark, data_dir))


def policy_check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_required(_policies(spark, data_dir))


def policy_check_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_json(_policies(spark, data_dir))


def policy_check_all_or_none(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_all_or_none(_policies(spark, data_dir))


def policy_validate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every constraint violation; offending policies move to a quarantine table."""
    store = scratch_store(spark, data_dir, "policy-quarantine", [POLICIES])
    policies = store.read(POLICIES)
    violations = C.policy_violations(policies)
    out = store.write(violations, "policy_violations", "check")
    found = spark.read.parquet(out)
    bad = found.select(F.col("policy_id").alias("_bad")).distinct()
    offends = policies["policy_id"].eqNullSafe(F.col("_bad"))
    store.replace(QUARANTINE, policies.join(bad, offends, "left_semi"), "check")
    store.replace(POLICIES, policies.join(bad, offends, "left_anti"), "check")
    return found


def policy_load_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the submitted policies with defaults and fresh ids; write the table."""
    store = scratch_store(spark, data_dir, "load-policies", [POLICIES, HISTORY])
    table_ = P.load_policies(store.read(POLICIES), store.read(HISTORY), table(spark, data_dir, CHANGES))
    store.replace(POLICIES, table_, "load")
    return store.read(POLICIES)


def policy_record_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest run's outcomes to the policy table and its history."""
    store = scratch_store(spark, data_dir, "record-outcomes", [POLICIES, HISTORY])
    before = store.read(POLICIES)
    after = P.record_outcomes(before, table(spark, data_dir, OUTCOMES))
    out = store.replace(POLICIES, after, "record")
    changes = P.status_changes(before, spark.read.parquet(out))
    store.replace(HISTORY, P.apply_policy_changes(store.read(HISTORY), changes), "record")
    return store.read(POLICIES).select("policy_id", "status", "active", "last_run_at", "changed_at")


def policy_run_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices of past runs: new archives and failures."""
    return P.run_notices(table(spark, data_dir, OUTCOMES), _policies(spark, data_dir), ENV)


def policy_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.run_health(table(spark, data_dir, OUTCOMES))


def outcome_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.run_summaries(table(spark, data_dir, OUTCOMES))


def policy_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every policy as configured at 2024-12-31 12:00:00."""
    return H.as_of(table(spark, data_dir, HISTORY), "2024-12-31 12:00:00")


def policy_change_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each policy version, the columns that changed and how."""
    cols = [c for c in P.POLICY_COLUMNS if c != "policy_id"]
    return HC.version_changes(table(spark, data_dir, HISTORY), "policy_id", cols)


def policy_history_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policy versions the change feed alone implies."""
    return P.policy_versions(table(spark, data_dir, CHANGES), derive=False)


def policy_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the policy change feed to the history; write the table and history."""
    store = scratch_store(spark, data_dir, "policy-changes", [POLICIES, HISTORY])
    history = P.apply_policy_changes(store.read(HISTORY), table(spark, data_dir, CHANGES))
    out = store.replace(HISTORY, history, "apply")
    store.replace(POLICIES, H.current_from_history(spark.read.parquet(out)), "apply")
    return store.read(HISTORY)


def catalog_resolve_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return CAT.resolve_tables(_policies(spark, data_dir), table(spark, data_dir, CATALOG))


def catalog_unmanaged_log_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return CAT.unmanaged_log_tables(table(spark, data_dir, CATALOG), _policies(spark, data_dir))


def catalog_scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load log read through the catalog by its qualified name."""
    from .dataset import catalog_store
    return CAT.scan_table(catalog_store(spark, data_dir, "scan"), "opsdl.dbo.batch_load_log")


def catalog_archive_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns that differ between live tables and their existing archives."""
    return CAT.archive_schema_drift(spark, _policies(spark, data_dir), table(spark, data_dir, CATALOG), locator(data_dir))


def catalog_create_archive_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create each missing archive table, empty, with the live columns and the stamp."""
    from .dataset import catalog_store
    store = catalog_store(spark, data_dir, "create-archives")
    return CAT.create_archive_tables(store, _policies(spark, data_dir), table(spark, data_dir, CATALOG), locator(data_dir))


# Reference SQL (DuckDB dialect) for the jobs above, over views named as tables.
_POLICY_COLS_SQL = (
    "policy_id, run_order, source_db, source_schema, source_table, purge_enabled, archive_enabled, "
    "archive_db, archive_schema, archive_table, view_name, rules_json, active, status, last_run_at, "
    "created_at, changed_at, created_by, changed_by"
)
_OPEN = "TIMESTAMP '9999-12-31 00:00:00'"
_ARCHIVING = "coalesce(active, false) AND coalesce(archive_enabled, false)"

ACTIVE_POLICIES_IN_RUN_ORDER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY run_order, policy_id) AS INTEGER) AS run_seq, policy_id, source_db,
  source_schema, source_table, purge_enabled, archive_enabled, archive_db, archive_schema, archive_table, rules_json
FROM retention_policy WHERE active
"""

DERIVED_ARCHIVE_TARGETS_SQL = f"""
SELECT policy_id,
  CASE WHEN {_ARCHIVING} THEN coalesce(archive_db, 'OPSDL_FILE') ELSE archive_db END,
  CASE WHEN {_ARCHIVING} THEN coalesce(archive_schema, 'DBO') ELSE archive_schema END,
  CASE WHEN {_ARCHIVING} THEN source_table || '_ARCHV' ELSE archive_table END,
  CASE WHEN {_ARCHIVING} THEN 'OPSDL.DBO.VW_' || source_table ELSE view_name END
FROM retention_policy
"""

SHARED_ARCHIVE_TARGETS_SQL = f"""
WITH d AS (SELECT policy_id, lower(coalesce(archive_db, 'OPSDL_FILE') || '.' || coalesce(archive_schema, 'DBO') || '.'
                  || source_table || '_ARCHV') AS a, lower('OPSDL.DBO.VW_' || source_table) AS v
           FROM retention_policy WHERE {_ARCHIVING}),
t AS (SELECT 'archive' AS target_kind, a AS target_name, policy_id FROM d
      UNION ALL SELECT 'view', v, policy_id FROM d)
SELECT target_kind, target_name, list_sort(list(policy_id)) AS policy_ids FROM t
WHERE target_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

PARTLY_SET_ARCHIVE_NAMES_SQL = """
SELECT policy_id, CAST((archive_db IS NOT NULL)::INT + (archive_schema IS NOT NULL)::INT
  + (archive_table IS NOT NULL)::INT AS INTEGER) AS set_count
FROM retention_policy WHERE set_count IN (1, 2)
"""

REQUIRED_AND_LENGTH_PROBLEMS_SQL = """
WITH v AS (
  SELECT policy_id, unnest([
    {'column': 'policy_id', 'bad': policy_id IS NULL}, {'column': 'run_order', 'bad': run_order IS NULL},
    {'column': 'source_db', 'bad': source_db IS NULL}, {'column': 'source_schema', 'bad': source_schema IS NULL},
    {'column': 'source_table', 'bad': source_table IS NULL}, {'column': 'purge_enabled', 'bad': purge_enabled IS NULL},
    {'column': 'archive_enabled', 'bad': archive_enabled IS NULL}, {'column': 'active', 'bad': active IS NULL},
    {'column': 'created_at', 'bad': created_at IS NULL}, {'column': 'created_by', 'bad': created_by IS NULL},
    {'column': 'changed_at', 'bad': changed_at IS NULL}, {'column': 'changed_by', 'bad': changed_by IS NULL}
  ]) AS n,
  unnest([
    {'column': 'source_db', 'len': length(source_db), 'lim': 128},
    {'column': 'source_schema', 'len': length(source_schema), 'lim': 128},
    {'column': 'source_table', 'len': length(source_table), 'lim': 500},
    {'column': 'archive_db', 'len': length(archive_db), 'lim': 128},
    {'column': 'archive_schema', 'len': length(archive_schema), 'lim': 128},
    {'column': 'archive_table', 'len': length(archive_table), 'lim': 500},
    {'column': 'view_name', 'len': length(view_name), 'lim': 500}
  ]) AS l
  FROM retention_policy)
SELECT DISTINCT policy_id, n.column AS "column", 'null' AS problem, CAST(NULL AS INTEGER) AS length FROM v WHERE n.bad
UNION ALL
SELECT DISTINCT policy_id, l.column, 'too_long', CAST(l.len AS INTEGER) FROM v WHERE l.len > l.lim
"""

REPEATED_UNIQUE_KEYS_SQL = """
WITH k AS (
  SELECT 'policy_id' AS key_set, CAST(policy_id AS VARCHAR) AS key_value, policy_id FROM retention_policy
  UNION ALL SELECT 'run_order', CAST(run_order AS VARCHAR), policy_id FROM retention_policy
  UNION ALL SELECT 'source_name', lower(rtrim(source_db)) || '.' || lower(rtrim(source_schema)) || '.'
    || lower(rtrim(source_table)), policy_id FROM retention_policy)
SELECT key_set, key_value, count(*) AS rows, list_sort(list(policy_id)) AS policy_ids
FROM k WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

RESOLVED_POLICY_TABLES_SQL = """
WITH b AS (SELECT lower(db_name) d, lower(schema_name) s, lower(object_name) o, max(location) AS location
           FROM catalog_objects WHERE object_type = 'BASE TABLE' GROUP BY ALL),
v AS (SELECT DISTINCT lower(db_name) d, lower(schema_name) s, lower(object_name) o
      FROM catalog_objects WHERE object_type = 'VIEW'),
p AS (SELECT *, string_split(view_name, '.') AS vp FROM retention_policy)
SELECT p.policy_id, l.d IS NOT NULL AS live_exists, l.location AS live_location, a.d IS NOT NULL AS archive_exists,
  w.d IS NOT NULL AS view_exists, CASE WHEN l.d IS NULL OR l.location IS NULL THEN 'E1' END AS error_code
FROM p
LEFT JOIN b l ON l.d = lower(p.source_db) AND l.s = lower(p.source_schema) AND l.o = lower(p.source_table)
LEFT JOIN (SELECT d, s, o FROM b) a ON a.d = lower(p.archive_db) AND a.s = lower(p.archive_schema)
  AND a.o = lower(p.archive_table)
LEFT JOIN v w ON len(p.vp) >= 3 AND w.d = lower(p.vp[1]) AND w.s = lower(p.vp[2])
  AND w.o = lower(array_to_string(p.vp[3:], '.'))
"""

UNMANAGED_LOG_TABLES_SQL = """
SELECT db_name, schema_name, object_name, location FROM catalog_objects c
WHERE object_type = 'BASE TABLE' AND lower(object_name) LIKE '%\\_log' ESCAPE '\\'
  AND NOT EXISTS (SELECT 1 FROM retention_policy p WHERE lower(p.source_db) = lower(c.db_name)
    AND lower(p.source_schema) = lower(c.schema_name) AND lower(p.source_table) = lower(c.object_name))
"""

LOAD_LOG_BY_QUALIFIED_NAME_SQL = "SELECT * FROM batch_load_log"

POLICIES_AFTER_LATEST_OUTCOMES_SQL = """
WITH o AS (SELECT DISTINCT policy_id, status, finished_at FROM run_outcome
           WHERE run_id = (SELECT max(run_id) FROM run_outcome))
SELECT p.policy_id, coalesce(o.status, p.status) AS status,
  CASE WHEN o.status LIKE 'FAILED%' THEN false ELSE p.active END AS active,
  CASE WHEN o.policy_id IS NOT NULL THEN o.finished_at ELSE p.last_run_at END AS last_run_at,
  CASE WHEN o.policy_id IS NOT NULL THEN o.finished_at ELSE p.changed_at END AS changed_at
FROM retention_policy p LEFT JOIN o USING (policy_id)
"""

POLICY_RUN_HEALTH_SQL = """
WITH o AS (SELECT DISTINCT * FROM run_outcome),
f AS (SELECT *, coalesce(status LIKE 'FAILED%', false) AS failed FROM o),
s AS (SELECT policy_id, max(run_id) FILTER (WHERE NOT failed) AS ok_run FROM f GROUP BY 1)
SELECT policy_id, count(*) AS runs, count(*) FILTER (WHERE failed) AS failures,
  (count(*) FILTER (WHERE failed))::DOUBLE / count(*) AS failure_rate,
  max(finished_at) FILTER (WHERE NOT failed) AS last_success_at,
  max(finished_at) FILTER (WHERE failed) AS last_failure_at,
  count(*) FILTER (WHERE failed AND (ok_run IS NULL OR run_id > ok_run)) AS trailing_failures
FROM f JOIN s USING (policy_id) GROUP BY policy_id
"""

RUN_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT * FROM run_outcome)
SELECT run_id, CAST(min(started_at) AS DATE) AS run_date, count(*) AS policies,
  count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
  count(*) FILTER (WHERE status LIKE 'FAILED%') AS failed,
  coalesce(sum(rows_archived), 0)::BIGINT AS rows_archived, coalesce(sum(rows_purged), 0)::BIGINT AS rows_purged,
  CAST(floor(epoch_us(max(finished_at) - min(started_at)) / 1e6) AS BIGINT) AS elapsed_seconds
FROM o GROUP BY run_id
"""

POLICIES_AT_END_OF_2024_SQL = f"""
SELECT {_POLICY_COLS_SQL} FROM policy_hist
WHERE valid_from <= TIMESTAMP '2024-12-31 12:00:00' AND TIMESTAMP '2024-12-31 12:00:00' < valid_to
"""

POLICY_VERSIONS_FROM_FEED_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM policy_change_log),
n AS (SELECT *, lead(effective_at) OVER (PARTITION BY policy_id ORDER BY change_seq) AS nx FROM c)
SELECT {_POLICY_COLS_SQL}, effective_at AS valid_from, coalesce(nx, {_OPEN}) AS valid_to, change_seq
FROM n WHERE op IN ('I', 'U')
"""

POLICY_HISTORY_AFTER_FEED_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM policy_change_log),
f AS (SELECT policy_id, arg_min(effective_at, change_seq) AS close_at FROM c WHERE op IN ('U', 'D') GROUP BY 1),
n AS (SELECT *, lead(effective_at) OVER (PARTITION BY policy_id ORDER BY change_seq) AS nx,
        coalesce(active AND archive_enabled, false) AS der FROM c)
SELECT {_POLICY_COLS_SQL}, valid_from,
  CASE WHEN f.close_at IS NOT NULL AND valid_to = {_OPEN} THEN f.close_at ELSE valid_to END
FROM policy_hist LEFT JOIN f USING (policy_id)
UNION ALL
SELECT {_POLICY_COLS_SQL}, effective_at, CASE WHEN der THEN effective_at ELSE coalesce(nx, {_OPEN}) END
FROM n WHERE op IN ('I', 'U')
UNION ALL
SELECT policy_id, run_order, source_db, source_schema, source_table, purge_enabled, archive_enabled,
  coalesce(archive_db, 'OPSDL_FILE'), coalesce(archive_schema, 'DBO'), source_table || '_ARCHV',
  'OPSDL.DBO.VW_' || source_table, rules_json, active, status, last_run_at, created_at, changed_at, created_by,
  changed_by, effective_at, coalesce(nx, {_OPEN})
FROM n WHERE op IN ('I', 'U') AND der
"""

POLICIES_WITH_NEW_INSERTS_SQL = f"""
WITH m AS (SELECT max(policy_id) AS m FROM (SELECT policy_id FROM retention_policy UNION ALL
                                           SELECT policy_id FROM policy_hist)),
i AS (SELECT *, row_number() OVER (ORDER BY change_seq) AS pos FROM (SELECT DISTINCT * FROM policy_change_log)
      WHERE op = 'I')
SELECT {_POLICY_COLS_SQL} FROM retention_policy
UNION ALL
SELECT (SELECT m FROM m) + pos, run_order, source_db, source_schema, source_table, coalesce(purge_enabled, false),
  coalesce(archive_enabled, false), archive_db, archive_schema, archive_table, view_name, rules_json,
  coalesce(active, true), coalesce(status, 'NOT RUN'), last_run_at, coalesce(created_at, effective_at),
  coalesce(changed_at, effective_at), coalesce(created_by, 99999999), coalesce(changed_by, 99999999)
FROM i
"""

POLICY_VERSION_DIFFS_SQL = """
WITH h AS (SELECT *, row_number() OVER (PARTITION BY policy_id ORDER BY valid_from, valid_to) AS rn FROM policy_hist),
p AS (SELECT a.policy_id, a.valid_from, a.valid_to,
        unnest([
          {'c': 'run_order', 'o': CAST(b.run_order AS VARCHAR), 'n': CAST(a.run_order AS VARCHAR),
           'd': a.run_order IS DISTINCT FROM b.run_order},
          {'c': 'source_db', 'o': b.source_db, 'n': a.source_db, 'd': a.source_db IS DISTINCT FROM b.source_db},
          {'c': 'source_schema', 'o': b.source_schema, 'n': a.source_schema,
           'd': a.source_schema IS DISTINCT FROM b.source_schema},
          {'c': 'source_table', 'o': b.source_table, 'n': a.source_table,
           'd': a.source_table IS DISTINCT FROM b.source_table},
          {'c': 'purge_enabled', 'o': CAST(b.purge_enabled AS VARCHAR), 'n': CAST(a.purge_enabled AS VARCHAR),
           'd': a.purge_enabled IS DISTINCT FROM b.purge_enabled},
          {'c': 'archive_enabled', 'o': CAST(b.archive_enabled AS VARCHAR), 'n': CAST(a.archive_enabled AS VARCHAR),
           'd': a.archive_enabled IS DISTINCT FROM b.archive_enabled},
          {'c': 'archive_db', 'o': b.archive_db, 'n': a.archive_db, 'd': a.archive_db IS DISTINCT FROM b.archive_db},
          {'c': 'archive_schema', 'o': b.archive_schema, 'n': a.archive_schema,
           'd': a.archive_schema IS DISTINCT FROM b.archive_schema},
          {'c': 'archive_table', 'o': b.archive_table, 'n': a.archive_table,
           'd': a.archive_table IS DISTINCT FROM b.archive_table},
          {'c': 'view_name', 'o': b.view_name, 'n': a.view_name, 'd': a.view_name IS DISTINCT FROM b.view_name},
          {'c': 'rules_json', 'o': b.rules_json, 'n': a.rules_json, 'd': a.rules_json IS DISTINCT FROM b.rules_json},
          {'c': 'active', 'o': CAST(b.active AS VARCHAR), 'n': CAST(a.active AS VARCHAR),
           'd': a.active IS DISTINCT FROM b.active},
          {'c': 'status', 'o': b.status, 'n': a.status, 'd': a.status IS DISTINCT FROM b.status},
          {'c': 'last_run_at', 'o': CAST(b.last_run_at AS VARCHAR), 'n': CAST(a.last_run_at AS VARCHAR),
           'd': a.last_run_at IS DISTINCT FROM b.last_run_at},
          {'c': 'created_at', 'o': CAST(b.created_at AS VARCHAR), 'n': CAST(a.created_at AS VARCHAR),
           'd': a.created_at IS DISTINCT FROM b.created_at},
          {'c': 'changed_at', 'o': CAST(b.changed_at AS VARCHAR), 'n': CAST(a.changed_at AS VARCHAR),
           'd': a.changed_at IS DISTINCT FROM b.changed_at},
          {'c': 'created_by', 'o': CAST(b.created_by AS VARCHAR), 'n': CAST(a.created_by AS VARCHAR),
           'd': a.created_by IS DISTINCT FROM b.created_by},
          {'c': 'changed_by', 'o': CAST(b.changed_by AS VARCHAR), 'n': CAST(a.changed_by AS VARCHAR),
           'd': a.changed_by IS DISTINCT FROM b.changed_by}
        ]) AS x
      FROM h a JOIN h b ON a.policy_id = b.policy_id AND b.rn = a.rn - 1)
SELECT policy_id, valid_from, valid_to, x.c AS "column", x.o AS old_value, x.n AS new_value FROM p WHERE x.d
"""


def policy_predict_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure probability of each outcome of runs from 2025-04-01, learnt from earlier runs."""
    from ..operators.prediction import predict_failures
    return predict_failures(table(spark, data_dir, OUTCOMES), _policies(spark, data_dir), "2025-04-01 00:00:00", AS_OF)


#: what a retention run writes to a policy's row; all other columns are its configuration
RUN_COLUMNS = ["status", "last_run_at", "changed_at"]


def policy_compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the policy history without the versions that only a run's results set apart."""
    store = scratch_store(spark, data_dir, "compact-policy-history", [HISTORY])
    store.replace(HISTORY, H.merged_versions(store.read(HISTORY), RUN_COLUMNS), "compact")
    return store.read(HISTORY)


POLICY_CONFIGURATIONS_OVER_TIME_SQL = """
WITH v AS (
  SELECT DISTINCT struct_pack(policy_id := policy_id, run_order := run_order, source_db := source_db,
    source_schema := source_schema, source_table := source_table, purge_enabled := purge_enabled,
    archive_enabled := archive_enabled, archive_db := archive_db, archive_schema := archive_schema,
    archive_table := archive_table, view_name := view_name, rules_json := rules_json, active := active,
    created_at := created_at, created_by := created_by, changed_by := changed_by) AS image, valid_from, valid_to
  FROM policy_hist WHERE valid_from < valid_to),
starts AS (
  SELECT DISTINCT image, valid_from FROM v WHERE NOT EXISTS (
    SELECT 1 FROM v o WHERE o.image = v.image AND o.valid_from < v.valid_from AND o.valid_to >= v.valid_from)),
ends AS (
  SELECT DISTINCT image, valid_to FROM v WHERE NOT EXISTS (
    SELECT 1 FROM v o WHERE o.image = v.image AND o.valid_from <= v.valid_to AND o.valid_to > v.valid_to))
SELECT unnest(image), valid_from, valid_to FROM (
  SELECT s.image, s.valid_from, min(e.valid_to) AS valid_to FROM starts s JOIN ends e
  ON s.image = e.image AND e.valid_to > s.valid_from GROUP BY ALL)
"""
