"""Custom archiving routines a rule document can name instead of the standard flow.

A routine receives the live table, its archive, the policy's archive rule as
written and the run time, and returns both tables.  It replaces the standard
archive and purge steps for that policy; the run writes what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators.retention import Rule, archive_move


def dedupe_then_archive(live: DataFrame, archive: DataFrame, rule: Rule, as_of: str) -> tuple[DataFrame, DataFrame]:
    """Drop exact repeated live rows, then archive the expired ones by the rule's age and filter."""
    unique_live = live.dropDuplicates()
    move_rule = Rule(days=rule.days, date_expr=rule.date_expr, column_filter=rule.column_filter)
    return archive_move(unique_live, archive, move_rule, as_of)


# Routines available to rule documents, by the name given in ARCHVL_PROC.
BUILTIN_HOOKS = {"dedupe_then_archive": dedupe_then_archive}
