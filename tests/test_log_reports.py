import os

import pytest

from tidekeep.operators import retention as R
from tidekeep.plans import log_reports as LR
from tidekeep.plans.load_log import LOAD_LOG_ARCHIVE_RULE, LOAD_LOG_PURGE_RULE

from .support import assert_same_rows, duck

CASES = [
    (LR.load_log_job_tier_profile, LR.LOAD_LOG_JOB_TIER_PROFILE_SQL),
    (LR.load_log_stuck_live_rows, LR.LOAD_LOG_STUCK_ROWS_SQL),
    (LR.load_log_dual_tier_rows, LR.LOAD_LOG_DUAL_TIER_ROWS_SQL),
    (LR.load_log_duplicate_ids, LR.LOAD_LOG_DUPLICATE_IDS_SQL),
    (LR.load_log_expiry_forecast, LR.LOAD_LOG_EXPIRY_FORECAST_SQL),
    (LR.load_log_retention_reconcile, LR.LOAD_LOG_RECONCILE_SQL),
    (LR.load_log_daily_retention_replay, LR.LOAD_LOG_DAILY_REPLAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_replay_equals_repeated_runs(spark, data_root):
    d = os.path.join(data_root, "odd")
    live = spark.read.parquet(f"{d}/batch_load_log.parquet")
    archive = spark.read.parquet(f"{d}/batch_load_log_archv.parquet")
    replay = {r["run_at"].day: r for r in LR.load_log_daily_retention_replay(spark, d).collect() if r["run_at"].month == 6}
    for day in range(1, 6):
        as_of = f"2025-06-{day:02d} 02:00:00"
        live_n, arch_n = live.count(), archive.count()
        live, archive = R.apply_policy(live, archive, LOAD_LOG_ARCHIVE_RULE, LOAD_LOG_PURGE_RULE, as_of)
        live, archive = live.cache(), archive.cache()
        assert replay[day]["live_after"] == live.count()
        assert replay[day]["archive_after"] == archive.count()
        assert replay[day]["moved"] == live_n - live.count()
        assert replay[day]["purged"] == arch_n + replay[day]["moved"] - archive.count()


def test_approx_reports_within_bounds(spark, sf001):
    con = duck(sf001)
    files = {(r["tier"], r["JOB_NM"]): r["files_estimate"] for r in LR.load_log_approx_distinct_files_by_job(spark, sf001).collect()}
    exact = dict((((t, j), n) for t, j, n in con.execute(
        "SELECT 'live', JOB_NM, count(DISTINCT SRC_FILE_NM) FROM batch_load_log GROUP BY ALL "
        "UNION ALL SELECT 'archive', JOB_NM, count(DISTINCT SRC_FILE_NM) FROM batch_load_log_archv GROUP BY ALL").fetchall()))
    assert files.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(files[k] - n) <= 0.05 * n, (k, files[k], n)
    top = {r["JOB_NM"]: r["rows_estimate"] for r in LR.load_log_approx_top_jobs(spark, sf001).collect()}
    counts = dict(con.execute(
        "SELECT JOB_NM, count(*) FROM (SELECT JOB_NM FROM batch_load_log UNION ALL SELECT JOB_NM FROM batch_load_log_archv) GROUP BY 1").fetchall())
    assert len(top) == 20
    twentieth = sorted(counts.values(), reverse=True)[19]
    for job, n in counts.items():
        if n > twentieth * 1.02:
            assert job in top
    for job, est in top.items():
        assert abs(est - counts[job]) <= 0.01 * counts[job]
    qs = {(r["tier"], r["q"]): r["age_days"] for r in LR.load_log_approx_age_quantiles(spark, sf001).collect()}
    for tier, tbl in (("live", "batch_load_log"), ("archive", "batch_load_log_archv")):
        ages = sorted(a for (a,) in con.execute(
            f"SELECT epoch_us(TIMESTAMP '2025-07-01' - CHG_DTM) / 86400e6 FROM {tbl} WHERE CHG_DTM IS NOT NULL").fetchall())
        for q in (0.5, 0.9, 0.99):
            import math
            exact_q = ages[max(0, math.ceil(q * len(ages)) - 1)]
            assert abs(qs[(tier, q)] - exact_q) <= 0.02 * abs(exact_q), (tier, q, qs[(tier, q)], exact_q)
