import pytest

from tidekeep.plans import load_log as L

from .support import assert_same_rows, duck

CASES = [
    (L.load_log_older_than, L.LOAD_LOG_OLDER_THAN_90_DAYS_SQL),
    (L.api_log_matching, L.API_LOG_THROTTLED_CLIENT_ERRORS_SQL),
    (L.api_log_select_expired, L.API_LOG_EXPIRED_SQL),
    (L.load_log_archive_rows, L.LOAD_LOG_ARCHIVED_ROWS_SQL),
    (L.load_log_delete_where, L.LOAD_LOG_WITHOUT_FAILED_OR_EMPTY_SQL),
    (L.api_log_purge_live, L.API_LOG_AFTER_PURGE_SQL),
    (L.load_log_purge_archive, L.ARCHIVE_AFTER_STAMP_PURGE_SQL),
    (L.load_log_append_to_archive, L.ARCHIVE_WITH_EXPIRED_APPENDED_SQL),
    (L.load_log_archive_move, L.TIERS_AFTER_MOVE_SQL),
    (L.load_log_apply_policy, L.TIERS_AFTER_POLICY_SQL),
    (L.load_log_unified_view, L.LOAD_LOG_UNIFIED_VIEW_SQL),
    (L.load_log_tier_counts, L.TIER_COUNTS_AFTER_POLICY_SQL),
    (L.api_log_precedence_change_rows, L.API_LOG_PRECEDENCE_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.fixture(scope="module")
def odd(data_root):
    import os
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_partition_purge_rewrites_only_affected_days(spark, sf001):
    from tidekeep.plans.dataset import scratch_store, table
    from tidekeep.sources.partitions import partition_value, purge_partitions, write_partitioned

    con = duck(sf001)
    assert_same_rows(L.api_log_purge_partitions(spark, sf001), con, L.API_LOG_PARTITION_PURGE_SQL)
    store = scratch_store(spark, sf001, "partition-test", [])
    before = write_partitioned(store, "api", table(spark, sf001, "api_call_log"), "log_date", "layout")
    stats = purge_partitions(store, "api", "log_date", lambda df: L.API_LOG_PURGE_RULE.predicate(L.AS_OF), "p",
                             may_match=lambda d: d <= "2025-05-02")
    after = store.paths("api")
    by_day = {str(r["log_date"]): r for r in stats.collect()}
    untouched = [f for f in before if by_day[partition_value(f)]["rows_after"] == by_day[partition_value(f)]["rows_before"]]
    assert set(untouched) <= set(after)
    emptied = {d for d, r in by_day.items() if r["dropped"]}
    assert emptied and not any(partition_value(f) in emptied for f in after)
    assert_same_rows(store.read("api"), con, L.API_LOG_AFTER_PURGE_SQL)


def test_compaction_merges_small_files_and_keeps_rows(spark, sf001):
    from tidekeep.plans.dataset import scratch_store
    from tidekeep.sources.compaction import compact

    assert_same_rows(L.load_log_archive_compaction(spark, sf001), duck(sf001), L.ARCHIVE_AFTER_POLICY_SQL)
    store = scratch_store(spark, sf001, "compaction-test", [L.ARCHIVE])
    for i in range(3):
        store.append(L.ARCHIVE, store.read(L.ARCHIVE).limit(10), f"append-{i}")
    before = store.read(L.ARCHIVE)
    result = compact(store, L.ARCHIVE, "compact")
    assert result.files_merged == result.files_before and result.files_after == 1
    from .support import rows_of_spark
    assert rows_of_spark(store.read(L.ARCHIVE)) == rows_of_spark(before)
