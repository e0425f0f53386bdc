"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources import fs


def ref(name: str) -> Column:
    """The column with exactly this name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def others(df: DataFrame, names: list[str]) -> list[Column]:
    """The columns whose names are not in ``names``, letter case ignored."""
    taken = {n.lower() for n in names}
    return [ref(c) for c in df.columns if c.lower() not in taken]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_fields(df: DataFrame, result: Column, names: list[str]) -> DataFrame:
    """Adds the named fields of a struct column.

    Columns of ``df`` with the same names are replaced, so a table that already
    holds, say, a ``score`` can be scored again.
    """
    kept = others(df, names)
    holder = "_fields_of_result"
    return df.select(*df_columns(df), result.alias(holder)).select(
        *kept, *[ref(holder).getField(n).alias(n) for n in names])


def df_columns(df: DataFrame) -> list[Column]:
    return [ref(c) for c in df.columns]


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder."""
    fs.shared_work_dir(df.sparkSession)
    return df.checkpoint()


def fold(column: str, folds: int) -> Column:
    """A row's fold: CRC-32 of the id's decimal text, modulo ``folds``."""
    return F.crc32(ref(column).cast("string").cast("binary")) % folds
