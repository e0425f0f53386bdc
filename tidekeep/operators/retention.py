"""Retention rules and the row movements they drive.

A :class:`Rule` selects rows by age (``date_expr < as_of - days``), by a free
Spark SQL filter, or by both.  Every function here is a lazy DataFrame
transformation: selecting, stamping, routing and deleting rows are filters and
projections on the scan, so they run without a shuffle and Catalyst pushes the
age bound into the Parquet reader.

A row whose predicate is NULL (a NULL time, a NULL in a filtered column) is
neither moved nor deleted: it stays where it is.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.compare import comparable_columns, distinct_rows
from ..functions.time import days_before, ts, ts_text, whole_seconds

ARCHIVED_AT = "archived_at"
TIER = "tier"


class RuleError(ValueError):
    """A rule that cannot be applied; ``code`` is one of E2-E6."""

    def __init__(self, code: str, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code
        self.message = message


@dataclass(frozen=True)
class Rule:
    """One archive or purge rule.

    ``days`` is the age limit (None for a filter-only rule), ``date_expr`` the
    column or SQL expression giving a row's time, ``column_filter`` an extra
    Spark SQL predicate and ``hook`` the name of a custom archiving routine.
    ``days_raw`` keeps the day value as written, so that a value that is
    present but not an integer can be reported.
    """

    days: int | None = None
    date_expr: str = ""
    column_filter: str = ""
    hook: str = ""
    days_raw: str | None = None
    spliced: bool = False

    @classmethod
    def from_json(cls, text: str) -> "Rule":
        """A rule from the JSON text of one rule object (archive or purge keys)."""
        obj = json.loads(text)
        raw = obj.get("ARCHV_IN_DAYS", obj.get("PURGE_IN_DAYS"))
        raw_text = None if raw is None else (raw if isinstance(raw, str) else json.dumps(raw))
        days = int(raw_text) if raw_text is not None and re.fullmatch(r"[+-]?[0-9]+", raw_text) else None
        return cls(
            days=days,
            date_expr=obj.get("DATE_FILTER") or "",
            column_filter=obj.get("COLUMN_FILTER") or "",
            hook=obj.get("ARCHVL_PROC") or "",
            days_raw=raw_text,
        )

    @property
    def error(self) -> str | None:
        """The validation error code of the rule, or None."""
        if self.days is None and self.days_raw is not None:
            return "E3"
        if self.days is not None:
            if self.days <= 0:
                return "E3"
            if self.date_expr == "":
                return "E4"
            return None
        if self.column_filter == "":
            return "E5"
        return None

    @property
    def mode(self) -> str | None:
        """``'age'``, ``'age_and_filter'`` or ``'filter'``; None when invalid."""
        if self.error:
            return None
        if self.days is None:
            return "filter"
        return "age_and_filter" if self.column_filter else "age"

    def predicate(self, as_of, spliced: bool = False) -> Column:
        """The rule as one boolean column.

        The filter is one parenthesised condition, so an ``OR`` inside it never
        widens the age bound.  ``spliced=True`` instead appends the filter text
        after ``AND`` without parentheses, as a WHERE clause built by string
        concatenation reads it, for comparing the two.
        """
        if self.error:
            raise RuleError(self.error, f"invalid rule {self}")
        spliced = spliced or self.spliced
        age = None
        if self.days is not None:
            age = F.expr(self.date_expr) < days_before(as_of, self.days)
        if spliced and age is not None and self.column_filter:
            cutoff_sql = f"timestampadd(DAY, {-self.days}, TIMESTAMP_NTZ '{ts_text(as_of)}')"
            return F.expr(f"({self.date_expr}) < {cutoff_sql} AND {self.column_filter}")
        parts = [p for p in (age, F.expr(self.column_filter) if self.column_filter else None) if p is not None]
        return reduce(lambda a, b: a & b, parts)


def is_true(predicate: Column) -> Column:
    """TRUE where the predicate is TRUE; FALSE where it is FALSE or NULL."""
    return F.coalesce(predicate, F.lit(False))


def older_than(df: DataFrame, date_expr: str, days: int, as_of) -> DataFrame:
    """Rows whose time is strictly before ``as_of - days`` (time of day kept)."""
    return df.where(F.expr(date_expr) < days_before(as_of, days))


def matching(df: DataFrame, column_filter: str) -> DataFrame:
    """Rows for which a free-form Spark SQL predicate is TRUE.

    The predicate may use ``IN``/``EXISTS`` subqueries over tables or views
    registered in the session.
    """
    return df.where(F.expr(column_filter))


def select_expired(df: DataFrame, rule: Rule, as_of) -> DataFrame:
    """Rows the rule covers at ``as_of``, in the rule's mode."""
    return df.where(rule.predicate(as_of))


def stamp(as_of) -> Column:
    """The archive stamp of a run: the run time cut to whole seconds."""
    return ts(whole_seconds(as_of))


def archive_rows(live: DataFrame, rule: Rule, as_of) -> DataFrame:
    """The expired rows, stamped with ``archived_at``."""
    return select_expired(live, rule, as_of).withColumn(ARCHIVED_AT, stamp(as_of))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which the predicate is not TRUE (FALSE or NULL survive)."""
    return df.where(~is_true(predicate))


def check_append_schema(archive: DataFrame, rows: DataFrame) -> None:
    """Raise when the rows carry a column the archive lacks."""
    have = {c.lower() for c in archive.columns}
    extra = [c for c in rows.columns if c.lower() not in have]
    if extra:
        raise RuleError("E6", f"columns missing from the archive: {', '.join(extra)}")


def conform(rows: DataFrame, target: DataFrame) -> DataFrame:
    """Rows laid out as the target: its columns, order and types; missing ones NULL."""
    by_lower = {c.lower(): c for c in rows.columns}
    cols = []
    for field in target.schema.fields:
        src = by_lower.get(field.name.lower())
        col = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(col.cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def append_to_archive(archive: DataFrame, rows: DataFrame) -> DataFrame:
    """The archive followed by the rows, matched by column name.

    Ids and repeated rows are kept; an archive column the rows lack is NULL and
    a row column the archive lacks is an error.
    """
    check_append_schema(archive, rows)
    return archive.unionByName(conform(rows, archive))


def route(live: DataFrame, rule: Rule, as_of, flag: str = "_moved") -> DataFrame:
    """The live rows with the rule's verdict evaluated once, as a boolean column."""
    return live.withColumn(flag, is_true(rule.predicate(as_of)))


def archive_move(live: DataFrame, archive: DataFrame, rule: Rule, as_of) -> tuple[DataFrame, DataFrame]:
    """Move expired rows from live to archive; every row ends in exactly one tier."""
    routed = route(live, rule, as_of)
    moved = routed.where("_moved").drop("_moved").withColumn(ARCHIVED_AT, stamp(as_of))
    kept = routed.where(~F.col("_moved")).drop("_moved")
    return kept, append_to_archive(archive, moved)


def absent_rows(rows: DataFrame, table: DataFrame) -> DataFrame:
    """The rows, repeats included, of which ``table`` holds no copy.

    A copy is equal in every column of ``rows``, NULLs comparing equal.  Rows
    meet by a hash of all columns, so one shuffled key serves any table.
    """
    names = rows.columns

    def keyed(df: DataFrame, name: str) -> DataFrame:
        image = F.struct(*comparable_columns(df.select(names).schema))
        return df.select(*names, image.alias(name)).withColumn(f"{name}_hash", F.xxhash64(name))

    a, b = keyed(rows, "_row"), keyed(table, "_copy").select("_copy", "_copy_hash")
    same = (F.col("_row_hash") == F.col("_copy_hash")) & F.col("_row").eqNullSafe(F.col("_copy"))
    return a.join(b, same, "left_anti").select(*names)


def wrongly_archived(since) -> Column:
    """TRUE for archive rows stamped at or after a time."""
    return F.col(ARCHIVED_AT) >= ts(since)


def restore_archived(live: DataFrame, archive: DataFrame, since) -> tuple[DataFrame, DataFrame]:
    """Undo the archiving of every run from ``since`` on.

    The rows stamped then leave the archive.  They return to the live table as
    often as the archive held them, but for rows of which it still holds a copy.
    Archive rows with an earlier stamp or none stay.
    """
    undone = wrongly_archived(since)
    back = absent_rows(conform(archive.where(undone), live), live)
    return live.unionByName(back), delete_where(archive, undone)


def purge(df: DataFrame, rule: Rule, as_of) -> DataFrame:
    """The table without the rows the purge rule covers."""
    return delete_where(df, rule.predicate(as_of))


def purge_live(live: DataFrame, rule: Rule, as_of) -> DataFrame:
    """Purge for a policy that does not archive: the live rows the rule does not cover."""
    return purge(live, rule, as_of)


def purge_archive(archive: DataFrame, rule: Rule, as_of) -> DataFrame:
    """Purge for a policy that archives; the rule may age rows on ``archived_at``."""
    return purge(archive, rule, as_of)


def custom_archive(live: DataFrame, archive: DataFrame, hook, rule: Rule, as_of) -> tuple[DataFrame, DataFrame]:
    """Run a custom archiving routine in place of the standard archive and purge."""
    return hook(live, archive, rule, ts_text(as_of))


def apply_policy(
    live: DataFrame,
    archive: DataFrame | None,
    archive_rule: Rule | None,
    purge_rule: Rule | None,
    as_of,
) -> tuple[DataFrame, DataFrame | None]:
    """Archive, then purge, with one clock.

    With an archive rule, expired rows move to the archive and the purge rule
    runs on the archive (so a row past both limits is moved and purged in the
    same run, and a live row failing the archive filter stays live).  Without
    one, the purge rule runs on the live table.  With neither, nothing changes.
    """
    if archive_rule is not None:
        live, archive = archive_move(live, archive, archive_rule, as_of)
        if purge_rule is not None:
            archive = purge(archive, purge_rule, as_of)
    elif purge_rule is not None:
        live = purge(live, purge_rule, as_of)
    return live, archive


def with_tiers(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Both tiers in one DataFrame with ``tier`` = ``'live'`` or ``'archive'``."""
    live_rows = live.withColumn(ARCHIVED_AT, F.lit(None).cast("timestamp_ntz")).withColumn(TIER, F.lit("live"))
    archive_rows_ = conform(archive, live_rows.drop(TIER)).withColumn(TIER, F.lit("archive"))
    return live_rows.unionByName(archive_rows_)


def unified_view(live: DataFrame, archive: DataFrame, distinct: bool = True) -> DataFrame:
    """Live rows (NULL stamp) and archived rows as one table.

    Columns are the live columns in order, then ``archived_at``.  With
    ``distinct`` (the default) exact duplicates are removed, NULLs comparing
    equal: repeated rows within a tier show once, while the same row in both
    tiers shows twice because the stamps differ.
    """
    both = with_tiers(live, archive).drop(TIER)
    return distinct_rows(both) if distinct else both


def precedence_changes(df: DataFrame, rule: Rule, as_of, reading: str = "reading") -> DataFrame:
    """Rows whose fate differs between the spliced and the parenthesised filter.

    ``'old_only'`` rows are selected when the filter text is appended after the
    age bound without parentheses, ``'new_only'`` rows when it is one condition.
    """
    old = is_true(rule.predicate(as_of, spliced=True))
    new = is_true(rule.predicate(as_of))
    return (
        df.withColumn(reading, F.when(old & ~new, "old_only").when(new & ~old, "new_only"))
        .where(F.col(reading).isNotNull())
    )
