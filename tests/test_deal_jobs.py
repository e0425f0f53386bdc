import os

import pytest

from tidekeep.plans import deals as D

from .support import assert_same_rows, duck

CASES = [
    (D.deal_close_versions, D.DEAL_HISTORY_CLOSED_AT_CUT_SQL),
    (D.deal_open_versions, D.DEAL_HISTORY_WITH_INSERTS_OPENED_SQL),
    (D.deal_apply_changes, D.DEAL_HISTORY_AFTER_STATEMENT_SQL),
    (D.deal_build_history, D.DEAL_VERSIONS_FROM_FEED_SQL),
    (D.deal_apply_changes_feed, D.DEAL_HISTORY_AFTER_FEED_SQL),
    (D.deal_as_of, D.DEALS_AT_MID_2024_SQL),
    (D.deal_change_diff, D.DEAL_UPDATE_DIFFS_SQL),
    (D.deal_history_integrity, D.DEAL_HISTORY_PROBLEMS_SQL),
    (D.deal_late_changes, D.DEAL_LATE_CHANGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_deal_job_matches_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("width", [1, 3, 50])
def test_late_changes_across_sequence_buckets(spark, data_root, width):
    from tidekeep.operators.history_checks import late_changes

    d = os.path.join(data_root, "sf0.01")
    got = late_changes(spark.read.parquet(f"{d}/deal_change_log.parquet"), "deal_id", bucket_width=width)
    assert_same_rows(got, duck(d), D.DEAL_LATE_CHANGES_SQL)
