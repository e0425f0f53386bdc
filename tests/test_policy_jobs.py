import os

import pytest

from tidekeep.plans import policy_table as PT

from .support import assert_same_rows, duck

CASES = [
    (PT.policy_active, PT.ACTIVE_POLICIES_IN_RUN_ORDER_SQL),
    (PT.policy_derive_targets, PT.DERIVED_ARCHIVE_TARGETS_SQL),
    (PT.policy_shared_targets, PT.SHARED_ARCHIVE_TARGETS_SQL),
    (PT.policy_check_all_or_none, PT.PARTLY_SET_ARCHIVE_NAMES_SQL),
    (PT.policy_check_required, PT.REQUIRED_AND_LENGTH_PROBLEMS_SQL),
    (PT.policy_check_unique, PT.REPEATED_UNIQUE_KEYS_SQL),
    (PT.catalog_resolve_tables, PT.RESOLVED_POLICY_TABLES_SQL),
    (PT.catalog_unmanaged_log_tables, PT.UNMANAGED_LOG_TABLES_SQL),
    (PT.catalog_scan_table, PT.LOAD_LOG_BY_QUALIFIED_NAME_SQL),
    (PT.policy_record_outcomes, PT.POLICIES_AFTER_LATEST_OUTCOMES_SQL),
    (PT.policy_run_health, PT.POLICY_RUN_HEALTH_SQL),
    (PT.outcome_run_summary, PT.RUN_SUMMARY_SQL),
    (PT.policy_as_of, PT.POLICIES_AT_END_OF_2024_SQL),
    (PT.policy_history_from_changes, PT.POLICY_VERSIONS_FROM_FEED_SQL),
    (PT.policy_apply_changes, PT.POLICY_HISTORY_AFTER_FEED_SQL),
    (PT.policy_load_new, PT.POLICIES_WITH_NEW_INSERTS_SQL),
    (PT.policy_change_diff, PT.POLICY_VERSION_DIFFS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_policy_job_matches_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_run_notices_cover_new_archives_and_failures(spark, sf001):
    con = duck(sf001)
    notices = PT.policy_run_notices(spark, sf001)
    want = dict(con.execute("""
        WITH o AS (SELECT DISTINCT * FROM run_outcome)
        SELECT 'new_archive', count(*) FILTER (WHERE archive_created) FROM o
        UNION ALL SELECT 'failure', count(*) FILTER (WHERE status LIKE 'FAILED%') FROM o""").fetchall())
    got = {r["kind"]: r["n"] for r in notices.groupBy("kind").agg({"*": "count"}).withColumnRenamed("count(1)", "n").collect()}
    assert got == want
    names = dict(con.execute("SELECT policy_id, source_table FROM retention_policy").fetchall())
    for r in notices.where("kind = 'failure'").limit(200).collect():
        assert r["priority"] == "High" and r["subject"].startswith("PROD - ")
        assert (names.get(r["policy_id"]) or f"policy {r['policy_id']}") in r["subject"]


def test_violations_are_listed_and_their_policies_quarantined(spark, sf0001, tmp_path, monkeypatch):
    from tidekeep.plans.dataset import scratch_store, table

    # made up: policy 3 lacks a required value, policy 4 has a broken document, one row has no id
    found = table(spark, sf0001, PT.POLICIES).where("policy_id in (2, 3, 4, 32)")
    changed = found.selectExpr(*[
        {"policy_id": "if(policy_id = 32, null, policy_id) as policy_id", "active": "if(policy_id = 3, null, active) as active",
         "rules_json": "if(policy_id = 4, '{', rules_json) as rules_json"}.get(c, c) for c in found.columns])
    changed.write.parquet(str(tmp_path / f"{PT.POLICIES}.parquet"))
    stores = []
    monkeypatch.setattr(PT, "scratch_store", lambda *args: stores.append(scratch_store(*args)) or stores[-1])
    got = {tuple(r) for r in PT.policy_validate_table(spark, str(tmp_path)).collect()}
    assert got == {(3, "required", "active"), (4, "json", "rules_json"), (None, "required", "policy_id")}
    assert {r["policy_id"] for r in stores[0].read(PT.QUARANTINE).collect()} == {3, 4, None}
    assert [r["policy_id"] for r in stores[0].read(PT.POLICIES).collect()] == [2]
