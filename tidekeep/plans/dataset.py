"""Access to a data set folder holding one ``<table>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..sources import fs
from ..sources.catalog import store_from_catalog
from ..sources.store import TableStore


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def locator(data_dir: str) -> Callable[[str], str]:
    """Turns a catalog location (a table of the data set) into its path."""
    return lambda location: table_path(data_dir, location)


def scratch_store(spark: SparkSession, data_dir: str, purpose: str, tables: list[str]) -> TableStore:
    """A fresh store whose named tables start as the data set's tables."""
    root = fs.new_work_dir(spark, purpose)
    return TableStore(spark, root, {name: [table_path(data_dir, name)] for name in tables})


def catalog_store(spark: SparkSession, data_dir: str, purpose: str, root: str | None = None) -> TableStore:
    """A store of every catalog table, each starting with its location's rows."""
    root = root or fs.new_work_dir(spark, purpose)
    return store_from_catalog(spark, root, table(spark, data_dir, "catalog_objects"), locator(data_dir))
