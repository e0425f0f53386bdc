"""Limiting how long worker ids are kept in logs, archives, histories and policy tables.

One scan of every table counts the uses of each id and finds its latest one; all
further steps work on that table of ids.  An id whose latest use lies before the
limit becomes the system's id wherever it stands, and only the files that hold
such an id are rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import ts
from ..operators.policies import SYSTEM_USER
from ..sources.rewrite import replace_values
from ..sources.store import TableStore
from .dataset import scratch_store

ACTIVE_SINCE = "2024-07-01 00:00:00"
#: each table's columns of worker ids, and the column that dates a use (none: no sign of activity)
WORKER_COLUMNS = {
    "batch_load_log": {"CHG_EMP_WWID": "CRE_DTM"},
    "batch_load_log_archv": {"CHG_EMP_WWID": "CRE_DTM"},
    "deal_hist": {"changed_by": "valid_from"},
    "deal_snapshot": {"changed_by": None},
    "deal_change_log": {"changed_by": "effective_at"},
    "retention_policy": {"created_by": "created_at", "changed_by": "changed_at"},
    "legacy_policy": {"created_by": "created_at", "changed_by": "changed_at"},
    "policy_hist": {"created_by": "created_at", "changed_by": "changed_at"},
    "policy_change_log": {"created_by": "created_at", "changed_by": "changed_at"},
}
USES = "worker id uses"


def worker_id_uses(tables: dict[str, DataFrame], columns: dict[str, dict[str, str | None]] = WORKER_COLUMNS) -> DataFrame:
    """How many rows of each column hold each worker id, and when it was last used there."""
    parts = []
    for name, dated in columns.items():
        for column, date in dated.items():
            last = F.max(date) if date else F.lit(None).cast("timestamp_ntz")
            parts.append(tables[name].groupBy(F.col(column).cast("long").alias("worker")).agg(
                F.count("*").alias("rows"), last.alias("last_use")).select(
                F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "worker", "rows", "last_use"))
    return reduce(DataFrame.unionByName, parts).where(F.col("worker") != SYSTEM_USER)


def inactive_workers(uses: DataFrame, since: str) -> DataFrame:
    """Worker ids without a dated use at or after a time."""
    latest = uses.groupBy("worker").agg(F.max("last_use").alias("last_use"))
    return latest.where(~F.coalesce(F.col("last_use") >= ts(since), F.lit(False))).select("worker")


def erase_inactive(store: TableStore, since: str, tag: str,
                   columns: dict[str, dict[str, str | None]] = WORKER_COLUMNS) -> DataFrame:
    """Replace the ids of inactive workers in every table and delete the files that held them.

    Returns, per table and id column, the rows changed and the distinct ids
    replaced.  The ids are fixed in a stored table before anything is rewritten, so a
    stopped run goes on with the same ones; that table is dropped at the end, as it names them.
    """
    spark = store.spark
    if not store.published(USES, tag):
        store.replace(USES, worker_id_uses({name: store.read(name) for name in columns}, columns), tag)
    uses = store.read(USES)
    gone = inactive_workers(uses, since)
    for name, dated in columns.items():
        replace_values(store, name, list(dated), gone, SYSTEM_USER, tag)
    named = [(name, column) for name, dated in columns.items() for column in dated]
    changed = uses.join(gone, "worker", "left_semi").groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("rows_changed"), F.count("*").alias("workers"))
    report = spark.createDataFrame(named, "table_name string, column_name string").join(
        changed, ["table_name", "column_name"], "left").fillna(0, ["rows_changed", "workers"])
    # at most one row per id column
    result = spark.createDataFrame(report.collect(), report.schema)
    store.drop(USES, f"{tag}-end")
    store.remove_superseded()
    return result


def erase_inactive_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ids of workers inactive since mid-2024 in every table of a data set."""
    return erase_inactive(scratch_store(spark, data_dir, "erase-workers", list(WORKER_COLUMNS)), ACTIVE_SINCE, "erase")


def _uses_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, '{column}' AS column_name, {column} AS worker, {date or 'NULL::TIMESTAMP'} AS used_at FROM {name}"
        for name, dated in WORKER_COLUMNS.items() for column, date in dated.items())


ERASED_WORKER_IDS_SQL = f"""
WITH uses AS ({_uses_sql()}),
gone AS (SELECT worker FROM uses WHERE worker <> {SYSTEM_USER} GROUP BY worker
  HAVING coalesce(max(used_at) < TIMESTAMP '{ACTIVE_SINCE}', true))
SELECT table_name, column_name, count(g.worker) AS rows_changed, count(DISTINCT g.worker) AS workers
FROM uses LEFT JOIN gone g USING (worker) GROUP BY ALL
"""
