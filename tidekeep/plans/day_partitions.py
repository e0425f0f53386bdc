"""Moving the log tables to storage with one partition per day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.partitions import write_partitioned
from ..sources.store import TableStore
from .dataset import scratch_store
from .load_log import API_LOG, ARCHIVE, LIVE

#: each log table with the time by which its rows expire
EXPIRY_TIMES = {LIVE: "CHG_DTM", ARCHIVE: "CHG_DTM", API_LOG: "logged_at"}

LOG_ROWS_BY_DAY_SQL = """
SELECT 'batch_load_log' AS table_name, CAST(CHG_DTM AS DATE) AS day, count(*) AS rows FROM batch_load_log GROUP BY ALL
UNION ALL
SELECT 'batch_load_log_archv', CAST(CHG_DTM AS DATE), count(*) FROM batch_load_log_archv GROUP BY ALL
UNION ALL
SELECT 'api_call_log', CAST(logged_at AS DATE), count(*) FROM api_call_log GROUP BY ALL
"""


def partition_by_day(store: TableStore, times: dict[str, str], tag: str) -> DataFrame:
    """Write each table anew with one partition per day of its time column; returns the rows of every partition.

    Rows without a time share a partition, with a NULL ``day``.
    """
    sizes = []
    for name, time in times.items():
        day = F.col(time).cast("date")
        write_partitioned(store, name, store.read(name), day, tag)
        sizes.append(store.read(name).groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "day", "rows"))
    return reduce(DataFrame.unionByName, sizes)


def partition_log_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition both load logs and the API log by day."""
    return partition_by_day(scratch_store(spark, data_dir, "day-partitions", list(EXPIRY_TIMES)), EXPIRY_TIMES, "by-day")
