"""Plan shape: retention steps stay shuffle-free, push the age bound and avoid Python."""

import pytest
from pyspark.sql import functions as F

from tidekeep.operators import retention as R
from tidekeep.plans.load_log import LOAD_LOG_ARCHIVE_RULE, LOAD_LOG_PURGE_RULE


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return (spark.read.parquet(f"{sf001}/batch_load_log.parquet"),
            spark.read.parquet(f"{sf001}/batch_load_log_archv.parquet"))


def test_row_movement_has_no_shuffle_or_python(tables):
    live, archive = tables
    as_of = "2025-07-01 00:00:00"
    new_live, new_archive = R.apply_policy(live, archive, LOAD_LOG_ARCHIVE_RULE, LOAD_LOG_PURGE_RULE, as_of)
    for df in (R.older_than(live, "CHG_DTM", 90, as_of), R.archive_rows(live, LOAD_LOG_ARCHIVE_RULE, as_of),
               new_live, new_archive):
        plan = _plan(df)
        assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_age_bound_reaches_the_scan(tables):
    live, _ = tables
    plan = _plan(R.select_expired(live, LOAD_LOG_ARCHIVE_RULE, "2025-07-01 00:00:00"))
    assert "LessThan(CHG_DTM" in plan


def test_profiles_read_only_needed_columns(tables):
    from tidekeep.operators.profiles import job_tier_profile
    plan = _plan(job_tier_profile(*tables))
    assert "LOG_MSG" not in plan and "SRC_FILE_NM" not in plan


def test_unified_view_filters_reach_both_scans(tables):
    live, archive = tables
    plan = _plan(R.unified_view(live, archive).where(F.col("CHG_DTM") < F.lit("2024-01-01").cast("timestamp_ntz")))
    assert plan.count("LessThan(CHG_DTM") >= 2
