"""Purged rows are gone from every file on disk, not only from the table."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidekeep.operators.retention import is_true
from tidekeep.plans import load_log
from tidekeep.plans.dataset import scratch_store, table
from tidekeep.sources.partitions import write_partitioned
from tidekeep.sources.store import TableStore, normalized
from tidekeep.streaming.feeds import file_stream
from tidekeep.streaming.jobs import rolling_purge


def _files(root, name):
    return [os.path.join(d, f) for d, _, files in os.walk(f"{normalized(root)}/data/{name}") for f in files if f.endswith(".parquet")]


def test_day_partitions_keep_no_purged_row_and_no_emptied_day(spark, sf0001):
    store = scratch_store(spark, sf0001, "purged-days", [])
    write_partitioned(store, "api_call_log", table(spark, sf0001, "api_call_log"), "log_date", "layout")
    days = {str(r["log_date"]): r for r in load_log.purge_api_log_days(store).collect()}
    files = _files(store.root, "api_call_log")
    left = spark.read.parquet(*files)
    assert left.where(is_true(load_log.API_LOG_PURGE_RULE.predicate(load_log.AS_OF))).count() == 0
    assert left.count() == sum(r["rows_after"] for r in days.values())
    on_disk = {part.removeprefix("_part=") for f in files for part in f.split("/") if part.startswith("_part=")}
    assert on_disk == {day for day, r in days.items() if not r["dropped"]} and any(r["dropped"] for r in days.values())


def test_a_stream_keeps_no_row_behind_its_window(spark, tmp_path):
    start = dt.datetime(2025, 1, 1)
    store = TableStore(spark, str(tmp_path / "tables"))
    schema = "id long, at timestamp_ntz"
    for batch in range(4):
        # made up: each batch is ten days later than the one before and holds a late row
        rows = [(batch * 10 + i, start + dt.timedelta(days=batch * 10 + i)) for i in range(10)] + [(100 + batch, start)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed"))
        feed = file_stream(spark, str(tmp_path / "feed"), spark.createDataFrame([], schema).schema)
        rolling_purge(feed, "at", 15, store, "log", str(tmp_path / "checkpoint"))
    edge = start + dt.timedelta(days=39 - 15)
    left = spark.read.parquet(*_files(store.root, "log"))
    assert left.where(F.col("at") < F.lit(str(edge)).cast("timestamp_ntz")).count() == 0
    assert sorted(r["id"] for r in left.collect()) == list(range(24, 40))
