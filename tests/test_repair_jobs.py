"""Jobs that repair or limit stored data: restored rows, snapshot loads, rule audits and migration, worker ids."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidekeep.operators import history as H
from tidekeep.plans import load_log, rule_audit, rule_migration, worker_ids
from tidekeep.plans.dataset import scratch_store, table
from tidekeep.sources.rewrite import replace_values, restore_rows
from tidekeep.sources.store import TableStore, normalized

from .support import assert_same_rows, duck, rows_of_spark

LIVE, ARCHIVE = load_log.LIVE, load_log.ARCHIVE


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """Stops after its first publish."""

    def publish(self, name, paths, tag, **extra):
        super().publish(name, paths, tag, **extra)
        raise Stopped


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restored_tiers_match_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same_rows(load_log.load_log_restore_archived(spark, d), duck(d), load_log.TIERS_AFTER_RESTORE_SQL)


@pytest.mark.parametrize("tag", ["restore", "another"])
def test_restore_completes_after_a_stop_and_then_changes_nothing(spark, sf0001, tag):
    store = scratch_store(spark, sf0001, "restore-test", [LIVE, ARCHIVE])
    with pytest.raises(Stopped):
        restore_rows(StoppingStore(spark, store.root, store.sources), LIVE, ARCHIVE, load_log.FAULTY_SINCE, "restore")
    assert store.entries(LIVE) and not store.entries(ARCHIVE)  # the live table is written first
    want = load_log.load_log_restore_archived(spark, sf0001)
    for again in (tag, "once more"):
        restore_rows(store, LIVE, ARCHIVE, load_log.FAULTY_SINCE, again)
        assert rows_of_spark(load_log.R.with_tiers(store.read(LIVE), store.read(ARCHIVE))) == rows_of_spark(want)


def test_snapshot_load_is_null_safe_and_repeatable(spark):
    columns = "k long, v string, tags array<string>, valid_from timestamp_ntz, valid_to timestamp_ntz"
    t0, t1, end = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1), dt.datetime(9999, 12, 31)
    # made up: unchanged, unchanged with NULLs and a repeat, reordered list, gone, closed long ago, and a NULL key
    history = spark.createDataFrame([(1, "a", ["x"], t0, end), (2, None, None, t0, end), (2, None, None, t0, end),
                                     (3, "c", ["x", "y"], t0, end), (4, "d", [], t0, end), (5, "e", [], t0, t0),
                                     (None, "n", [], t0, end)], columns)
    snapshot = spark.createDataFrame([(1, "a", ["x"]), (2, None, None), (3, "c", ["y", "x"]), (5, "e", []), (None, "n", [])],
                                     "k long, v string, tags array<string>")
    once = H.merge_snapshot(history, snapshot, "k", t1)
    got = sorted((r["k"] or 0, r["valid_from"], r["valid_to"]) for r in once.collect())
    assert got == [(0, t0, end), (1, t0, end), (2, t0, end), (2, t0, end), (3, t0, t1), (3, t1, end), (4, t0, t1),
                   (5, t0, t0), (5, t1, end)]
    assert rows_of_spark(H.current_from_history(once).distinct()) == rows_of_spark(snapshot)
    assert rows_of_spark(H.merge_snapshot(once, snapshot, "k", t1)) == rows_of_spark(once)


def test_audit_equals_a_row_by_row_check(spark, sf0001):
    day = dt.timedelta(days=1)
    at = [dt.datetime(2024, 6, 1, 2) + day * n for n in range(6)]
    base = table(spark, sf0001, "policy_hist").where("policy_id = 1").limit(1)

    def rule(days, text, hook=""):
        return '{"ARCHV_DTL": {"ARCHV_IN_DAYS": %s, "DATE_FILTER": "CHG_DTM", "COLUMN_FILTER": "%s", "ARCHVL_PROC": "%s"}}' % (
            days, text, hook)

    # made-up versions: (rule, from, to, active, what it covers)
    versions = [(rule(30, ""), at[0], at[2], True, lambda r, t: r < t - 30 * day),
                (rule("null", "id > 6"), at[1], at[3], True, None),
                (rule(1, "no_such_column = 1"), at[3], at[4], True, lambda r, t: False),
                (rule(1, "", "own"), at[3], at[4], True, lambda r, t: False),
                (rule(1, ""), at[4], at[5], False, lambda r, t: True)]
    parts = [base.withColumns({"rules_json": F.lit(text), "valid_from": F.lit(str(a)).cast("timestamp_ntz"), "purge_enabled": F.lit(True),
                               "valid_to": F.lit(str(b)).cast("timestamp_ntz"), "active": F.lit(active), "archive_enabled": F.lit(True)})
             for text, a, b, active, _ in versions]
    history = parts[0]
    for part in parts[1:]:
        history = history.unionByName(part)
    rows = [(i, None if i == 3 else at[0] - age * day, None if n is None else at[n])
            for i, (age, n) in enumerate([(a, n) for a in (1, 29, 30, 31, 60) for n in (None, 0, 1, 2, 3, 4, 5)])]
    archive = spark.createDataFrame(rows, "id long, CHG_DTM timestamp_ntz, archived_at timestamp_ntz")

    def reason(i, changed, stamp):
        if stamp is None:
            return "no_stamp"
        force = [covers for _, a, b, active, covers in versions if active and a <= stamp < b]
        due = any(i > 6 if covers is None else changed is not None and covers(changed, stamp) for covers in force)
        return None if due else "not_due" if force else "no_rule"

    found = rule_audit.not_due_rows(archive, rule_audit.archive_rule_versions(history, ("opsdl_file", "dbo", "batch_load_log_archv")))
    assert {(r["id"], r["reason"]) for r in found.collect()} == {(r[0], reason(*r)) for r in rows if reason(*r)}


def test_migration_changes_only_filters_with_an_outermost_or(spark, sf0001):
    for text, found in [("a = 1 OR b = 2", True), ("a=1\noR(b=2)", True), ("(a OR b)", False), ("a AND (b OR c)", False),
                        ("a = 'x OR y'", False), ("CASE WHEN a OR b THEN c END", False), ("NOT a OR b", True),
                        ("1=1) OR (1=1", False), ("a = 1 OR", False), ("a BETWEEN 1 AND 2 OR b", True)]:
        assert rule_migration.has_outermost_or(spark, text) is found, text
    document = '{ "PURGE_DTL" : {"COLUMN_FILTER":"a"}, "ARCHV_DTL": {"x": ["COLUMN_FILTER"], "COLUMN_FILTER" : "a = \\"b\\" OR c"} }'
    assert rule_migration.with_parentheses(document, "ARCHV_DTL") == document.replace('"a = \\"b\\" OR c"', '"(a = \\"b\\" OR c)"')

    store = rule_migration.migration_store(spark, sf0001)
    before = {r["policy_id"]: r for name in rule_migration.POLICY_TABLES for r in store.read(name).collect()}
    report = rule_migration.migrate_rules(store, "first").collect()
    assert report and all(r["rows_before"] is None or r["rows_after"] <= r["rows_before"] for r in report)
    after = {r["policy_id"]: r for name in rule_migration.POLICY_TABLES for r in store.read(name).collect()}
    changed = {pid for pid in before if before[pid] != after[pid]}
    assert changed == {r["policy_id"] for r in report} and set(before) == set(after)
    lost = sum(store.count(n) for n in ["changed rows of " + t for t in store.sources] if store.exists(n))
    assert lost == sum(r["rows_before"] - r["rows_after"] for r in report if r["rows_before"] is not None)
    assert rule_migration.migrate_rules(store, "second").count() == 0


def test_no_inactive_worker_is_left_in_any_file(spark, sf0001):
    names = list(worker_ids.WORKER_COLUMNS)
    store = scratch_store(spark, sf0001, "erase-test", names)
    for name in names:
        store.replace(name, store.read(name), "copy")
    gone = {r["worker"] for r in worker_ids.inactive_workers(
        worker_ids.worker_id_uses({n: store.read(n) for n in names}), worker_ids.ACTIVE_SINCE).collect()}
    sizes = {name: store.count(name) for name in names}
    assert_same_rows(worker_ids.erase_inactive(store, worker_ids.ACTIVE_SINCE, "erase"), duck(sf0001), worker_ids.ERASED_WORKER_IDS_SQL)
    assert gone and sizes == {name: store.count(name) for name in names}
    folders = [d for d, _, files in os.walk(f"{normalized(store.root)}/data") if any(f.endswith(".parquet") for f in files)]
    assert len(folders) >= len(names)
    for folder in folders:
        df = spark.read.parquet(folder)
        for column in {"CHG_EMP_WWID", "created_by", "changed_by", "worker"} & set(df.columns):
            assert not gone & {r[0] for r in df.select(column).distinct().collect()}, folder
    again = worker_ids.erase_inactive(store, worker_ids.ACTIVE_SINCE, "again")
    assert again.agg(F.sum("rows_changed")).first()[0] == 0


def test_rows_of_a_frequent_worker_are_shared_between_tasks(spark, tmp_path):
    worker = F.when(F.col("id") % 10 < 5, 99999999).when(F.col("id") % 10 < 9, 7).otherwise(F.col("id"))
    store = TableStore(spark, str(tmp_path))
    store.replace("log", spark.range(8000).select("id", worker.cast("int").alias("worker")), "start")
    plain_joins = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in plain_joins}
    try:
        for k, v in plain_joins.items():
            spark.conf.set(k, v)
        replace_values(store, "log", ["worker"], spark.createDataFrame([(7,)], "worker long"), 99999999, "gone")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    after = store.read("log")
    assert after.where("worker = 99999999").count() == 7200 and after.select("id").distinct().count() == after.count() == 8000
    assert after.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 8000 / 3
