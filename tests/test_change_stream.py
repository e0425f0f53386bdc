"""Dropping repeated changes from a feed, on small made-up changes."""

from pyspark.sql import functions as F

from tidekeep.sources import fs
from tidekeep.streaming.feeds import file_stream
from tidekeep.streaming.jobs import drop_repeated_changes

PARTITIONS = "spark.sql.shuffle.partitions"


def test_state_is_not_spread_over_all_shuffle_partitions(spark, tmp_path):
    feed, out, checkpoint = (f"{tmp_path}/{n}" for n in ("feed", "changes", "checkpoint"))
    wide = max(16, 2 * spark.sparkContext.defaultParallelism) + 20
    before = spark.conf.get(PARTITIONS)
    try:
        # the second run starts with other settings and repeats half of the first run's changes
        for first, partitions in ((0, wide), (50, 4)):
            changes = spark.range(first, first + 100).select(F.col("id").alias("change_seq"))
            changes.union(changes).coalesce(1).write.mode("append").parquet(feed)
            spark.conf.set(PARTITIONS, partitions)
            drop_repeated_changes(file_stream(spark, feed, changes.schema), out, checkpoint)
            assert spark.conf.get(PARTITIONS) == str(partitions)
            stores = [n for n in fs.list_names(spark, f"{checkpoint}/state/0") if n.isdigit()]
            assert len(stores) == wide - 20
    finally:
        spark.conf.set(PARTITIONS, before)
    assert sorted(r[0] for r in spark.read.parquet(out).collect()) == list(range(150))
