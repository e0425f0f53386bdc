"""Reading a folder of Parquet files as a stream, oldest file first."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PARTITIONS = "spark.sql.shuffle.partitions"
_starting = threading.Lock()


def file_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of the rows of the Parquet files landing in ``folder``."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def state_partitions(spark: SparkSession) -> int:
    """Partitions for the state of a new query: two a core, at least 16, no more than the session's shuffles have.

    Every batch writes files for every state partition, even one that gets no
    rows, so the many partitions that suit large shuffles slow each batch down.
    """
    return min(int(spark.conf.get(PARTITIONS)), max(16, 2 * spark.sparkContext.defaultParallelism))


def run_available(writer, checkpoint: str, state_session: SparkSession | None = None):
    """Start a query that processes everything available, then stops; wait for it.

    For a query that keeps state, ``state_session`` is its session.  The first
    start fixes the number of state partitions; a restart keeps it.
    """
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if state_session is None:
        query = writer.start()
    else:
        # a query copies the session's settings when it starts
        with _starting:
            before = state_session.conf.get(PARTITIONS)
            state_session.conf.set(PARTITIONS, state_partitions(state_session))
            try:
                query = writer.start()
            finally:
                state_session.conf.set(PARTITIONS, before)
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query
