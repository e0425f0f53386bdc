"""Keeping a history current from a change feed, on small made-up deals."""

from pyspark.sql import functions as F

from tidekeep.functions.time import open_end, ts
from tidekeep.operators.history import merge_changes
from tidekeep.sources.store import TableStore
from tidekeep.streaming.feeds import file_stream
from tidekeep.streaming.jobs import maintain_history


def test_a_small_batch_leaves_few_files(spark, tmp_path):
    deals = spark.range(200).select(F.col("id").alias("deal_id"), F.lit("open").alias("status"))
    store = TableStore(spark, f"{tmp_path}/tables")
    for name in ("base", "history"):
        store.replace(name, deals.select("*", ts("2025-01-01 00:00:00").alias("valid_from"), open_end().alias("valid_to")), "start")
    store.replace("current", deals, "start")
    changes = deals.select("deal_id", F.lit("U").alias("op"), F.col("deal_id").alias("change_seq"),
                           ts("2025-02-01 00:00:00").alias("effective_at"), F.lit("sold").alias("status"))
    changes.union(changes).coalesce(1).write.parquet(f"{tmp_path}/feed")
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    limit = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    try:
        maintain_history(file_stream(spark, f"{tmp_path}/feed", changes.schema), store, "base", "applied", "history", "current",
                         "deal_id", lambda base, new: merge_changes(base, new, "deal_id"), f"{tmp_path}/checkpoint")
    finally:
        spark.conf.set(broadcast, limit)
    history, current = store.read("history"), store.read("current")
    assert dict(history.groupBy("status").count().collect()) == {"open": 200, "sold": 200}
    assert [tuple(r) for r in current.groupBy("status").count().collect()] == [("sold", 200)]
    assert len(history.inputFiles()) < int(spark.conf.get("spark.sql.shuffle.partitions"))
