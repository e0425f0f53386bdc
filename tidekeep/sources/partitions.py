"""Tables laid out as one folder per partition value (for example per day).

Each partition folder holds files that keep every column, including the
partition column, so a table version is just the list of its partition
folders.  A purge then rewrites only the partitions holding a purged row, drops
the partitions it empties and carries every other folder over untouched.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.retention import is_true
from . import fs
from .store import TableStore

PART = "_part"
#: rows of a partition value that one task writes
FILE_ROWS = 5_000_000


def _by_value(df: DataFrame) -> DataFrame:
    """Brings the rows of each partition value to one task; a value with more than ``FILE_ROWS`` rows gets several.

    Only the values that need several tasks are broadcast, at most one for every ``FILE_ROWS`` rows.
    """
    sizes = df.groupBy(F.col(PART).alias("_value")).agg(F.ceil(F.count(F.lit(1)) / FILE_ROWS).alias("_files"))
    split = df.join(F.broadcast(sizes.where("_files > 1")), F.col(PART).eqNullSafe(F.col("_value")), "left")
    piece = F.floor(F.rand(7) * F.coalesce("_files", F.lit(1)))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return split.withColumn("_piece", piece).repartition(tasks, PART, "_piece").select(*df.columns)


def write_partitioned(store: TableStore, name: str, df: DataFrame, column: str | Column, tag: str) -> list[str]:
    """Write ``df`` with one folder per value of ``column`` (a name or an expression) and publish it."""
    if store.published(name, tag):
        return store.paths(name) or []
    value = F.col(column) if isinstance(column, str) else column
    laid = _by_value(df.withColumn(PART, value.cast("string")))
    out = store.write(laid, name, tag, partition_by=[PART])
    folders = [f"{out}/{n}" for n in fs.list_names(store.spark, out) if n.startswith(f"{PART}=")]
    store.publish(name, folders, tag)
    return folders


def partition_value(folder: str) -> str:
    return unquote(folder.rsplit(f"{PART}=", 1)[1])


def purge_partitions(store: TableStore, name: str, column: str, predicate_of: Callable[[DataFrame], Column],
                     tag: str, may_match: Callable[[str], bool] | None = None) -> DataFrame:
    """Delete the rows for which the predicate is TRUE, partition by partition.

    ``may_match`` receives a partition value as text and says whether the
    partition can hold a matching row at all (partition pruning); partitions it
    rules out are not read for the predicate.  Returns one row per partition
    with ``rows_before``, ``rows_after`` and ``dropped``.
    """
    spark = store.spark
    folders = store.paths(name) or []
    table = store.read(name)
    candidates = [f for f in folders if may_match is None or may_match(partition_value(f))]
    counts = table.groupBy(F.col(column)).agg(F.count(F.lit(1)).alias("rows_before"))
    if candidates:
        cand = spark.read.schema(table.schema).parquet(*candidates)
        purged = cand.groupBy(F.col(column)).agg(F.count_if(is_true(predicate_of(cand))).alias("_purged"))
    else:
        purged = spark.createDataFrame([], f"{column} {table.schema[column].dataType.simpleString()}, _purged bigint")
    stats = spark.read.parquet(store.replace(
        f"{name}-purge-stats",
        counts.join(purged, column, "left").select(
            column, "rows_before",
            (F.col("rows_before") - F.coalesce("_purged", F.lit(0))).alias("rows_after"),
        ).withColumn("dropped", F.col("rows_after") == 0),
        tag,
    ))
    if store.published(name, tag):
        return stats
    touched = {str(r[column]) for r in stats.where("rows_after < rows_before").select(column).collect()}
    rewrite = [f for f in candidates if partition_value(f) in touched]
    keep = [f for f in folders if partition_value(f) not in touched]
    if rewrite:
        part = spark.read.schema(table.schema).parquet(*rewrite)
        kept = _by_value(part.where(~is_true(predicate_of(part))).withColumn(PART, F.col(column).cast("string")))
        out = store.write(kept, name, tag, partition_by=[PART])
        keep += [f"{out}/{n}" for n in fs.list_names(spark, out) if n.startswith(f"{PART}=")]
    store.publish(name, keep, tag)
    return stats

