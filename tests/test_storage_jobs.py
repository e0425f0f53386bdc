"""Purging under holds, figures of purged calls, partitions by day and a compacted history."""

import datetime as dt
import os
import random

import pytest

from tidekeep.operators import history as H
from tidekeep.operators.holds import with_held
from tidekeep.plans import call_figures, day_partitions, load_log, policy_table
from tidekeep.plans.dataset import scratch_store, table
from tidekeep.sources import fs, partitions
from tidekeep.sources.store import TableStore

from .support import assert_same_rows, duck, rows_of_spark

LIVE, ARCHIVE, API_LOG = load_log.LIVE, load_log.ARCHIVE, load_log.API_LOG
JOBS = [
    (call_figures.api_call_figures, call_figures.API_CALL_FIGURES_SQL),
    (day_partitions.partition_log_tables, day_partitions.LOG_ROWS_BY_DAY_SQL),
    (policy_table.policy_compact_history, policy_table.POLICY_CONFIGURATIONS_OVER_TIME_SQL),
]


class Stopped(Exception):
    pass


class StoppingStore(TableStore):
    """Stops after its first publish."""

    def publish(self, name, paths, tag, **extra):
        super().publish(name, paths, tag, **extra)
        raise Stopped


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    d = os.path.join(data_root, folder)
    assert_same_rows(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("days", [1, 3])
def test_held_rows_equal_a_comparison_of_all_pairs(spark, days):
    rnd = random.Random(3)
    start = dt.datetime(1969, 12, 25)

    def times(n):
        return [(rnd.choice(["a", "A", None]), None if rnd.random() < 0.1 else start + dt.timedelta(hours=rnd.randrange(24 * 40)))
                for _ in range(n)]

    rows, holds = times(300), times(15)
    holds += holds[:5]
    columns = "k string, t timestamp_ntz"
    near = dt.timedelta(days=days)
    want = sorted((str(k), str(t), any(k is not None and k == hk and t and ht and abs(t - ht) <= near for hk, ht in holds))
                  for k, t in rows)
    got = with_held(spark.createDataFrame(rows, columns), spark.createDataFrame(holds, columns), "k", "t", days)
    assert sorted((str(r.k), str(r.t), r.held) for r in got.collect()) == want
    assert len({held for *_, held in want}) == 2


@pytest.mark.parametrize("tag", ["first", "second"])
def test_calls_count_once_after_a_stop_and_late_calls_too(spark, sf0001, tag):
    calls = table(spark, sf0001, API_LOG)
    late = calls.where("call_id % 5 = 0")
    store = scratch_store(spark, sf0001, "figures-test", [])
    store.replace(API_LOG, calls.where("call_id % 5 <> 0"), "load")
    with pytest.raises(Stopped):
        call_figures.summarise_and_purge(StoppingStore(spark, store.root), load_log.AS_OF, "first")
    store.append(API_LOG, late, "late")
    call_figures.summarise_and_purge(store, load_log.AS_OF, tag)
    result = call_figures.summarise_and_purge(store, load_log.AS_OF, "third")
    assert_same_rows(result, duck(sf0001), call_figures.API_CALL_FIGURES_SQL)
    young = calls.where("logged_at >= TIMESTAMP_NTZ '2025-05-02 00:00:00'")
    assert rows_of_spark(store.read(API_LOG)) == rows_of_spark(young)
    assert sum(r.calls for r in result.collect()) + young.select("call_id").distinct().count() == calls.select("call_id").distinct().count()


def test_partitioned_tables_keep_their_rows_and_types(spark, sf0001):
    store = scratch_store(spark, sf0001, "days-test", list(day_partitions.EXPIRY_TIMES))
    day_partitions.partition_by_day(store, day_partitions.EXPIRY_TIMES, "by-day")
    for name in day_partitions.EXPIRY_TIMES:
        stored = table(spark, sf0001, name)
        assert store.read(name).schema == stored.schema
        assert rows_of_spark(store.read(name)) == rows_of_spark(stored)
        files = store.read(name).inputFiles()
        assert len(files) == len(store.paths(name))  # one file for each of these small days


def test_a_large_partition_is_written_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(partitions, "FILE_ROWS", 100)
    rows = spark.range(1000).selectExpr("id", "IF(id < 900, NULL, id % 2) AS part")
    store = TableStore(spark, fs.new_work_dir(spark, "large-partition"))
    folders = partitions.write_partitioned(store, "t", rows, "part", "x")
    assert len(folders) == 3 and 4 < len(store.read("t").inputFiles()) <= 10
    assert rows_of_spark(store.read("t")) == rows_of_spark(rows)


def test_merged_versions_say_the_same_at_every_instant(spark):
    rnd = random.Random(8)
    start = dt.datetime(2024, 1, 25)
    at = [start + dt.timedelta(days=n) for n in range(20)]
    rows = [(rnd.choice([1, None]), rnd.choice(["x", None]), str(i), *rnd.choices(at, k=2)) for i in range(60)]
    rows = [r for r in rows if r[4] - r[3] < dt.timedelta(days=5)]
    history = spark.createDataFrame(rows, "k int, v string, run string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    merged = H.merged_versions(history, ["run"])
    got = merged.collect()
    for now in at:
        want = {(k, v) for k, v, _, a, b in rows if a <= now < b}
        here = [(r.k, r.v) for r in got if r.valid_from <= now < r.valid_to]
        assert set(here) == want and len(here) == len(want)
    assert rows_of_spark(H.merged_versions(merged, [])) == rows_of_spark(merged)
