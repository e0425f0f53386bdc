"""Auditing an archive against the retention rules that were in force.

Rule texts are few, however many policy versions and archive rows there are: the
distinct ones become columns of one scan of the archive.  Which of them were in
force is looked up once per archive stamp, not per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import policies as P
from ..operators.constraints import ARCHIVE_NAMES
from ..operators.retention import ARCHIVED_AT, Rule, is_true
from .dataset import table

AS_TEXT = ["archive_days", "archive_date", "archive_filter"]
LOAD_LOG_ARCHIVE = ("OPSDL_FILE", "DBO", "BATCH_LOAD_LOG_ARCHV")


def archive_rule_versions(history: DataFrame, archive: tuple[str, str, str]) -> DataFrame:
    """The versions of active policies that archive into a table, with their rule or NULLs if it selects nothing."""
    named = reduce(Column.__and__, [F.lower(c) == name.lower() for c, name in zip(ARCHIVE_NAMES, archive)])
    # the purge rule does not matter here, so it is not read
    rules = P.validated_rules(history.where(P.archiving() & named).withColumn("purge_enabled", F.lit(False)), "2000-01-01")
    usable = F.col("error_code").isNull() & (F.col("archive_mode") != "hook")
    return rules.select("valid_from", "valid_to", F.when(usable, F.struct(*AS_TEXT)).alias("rule"))


def rules_in_force(stamps: DataFrame, versions: DataFrame) -> DataFrame:
    """Per archive stamp, the distinct rules in force at that time; no row if no version was.

    Versions and stamps meet by day, so a version is listed once for each day that it covers.
    """
    span = stamps.agg(F.min(ARCHIVED_AT).alias("first"), F.max(ARCHIVED_AT).alias("last")).first()
    if span["first"] is None:
        return stamps.select(ARCHIVED_AT, F.array().cast(f"array<{versions.schema['rule'].dataType.simpleString()}>").alias("rules"))
    first, last = (F.to_date(F.lit(str(t))) for t in span)
    begin, end = F.greatest(F.to_date("valid_from"), first), F.least(F.to_date("valid_to"), last)
    by_day = versions.where((F.col("valid_from") < F.col("valid_to")) & (begin <= end)).distinct().withColumn(
        "day", F.explode(F.sequence(begin, end)))
    met = stamps.withColumn("day", F.to_date(ARCHIVED_AT)).join(by_day, "day")
    in_force = met.where((F.col("valid_from") <= F.col(ARCHIVED_AT)) & (F.col(ARCHIVED_AT) < F.col("valid_to")))
    return in_force.groupBy(ARCHIVED_AT).agg(F.collect_set("rule").alias("rules"))


def not_due_rows(archive: DataFrame, versions: DataFrame) -> DataFrame:
    """Archive rows that no rule in force at their stamp selects, with the ``reason``.

    ``no_stamp``: the row has no stamp; ``no_rule``: no version was in force;
    ``not_due``: none of those in force covers the row.  Repeated rows stay.
    """
    stamps = archive.select(ARCHIVED_AT).where(F.col(ARCHIVED_AT).isNotNull()).distinct()
    force = rules_in_force(stamps, versions).withColumnRenamed(ARCHIVED_AT, "_stamp")
    due = F.lit(False)
    for row in versions.select("rule").where("rule IS NOT NULL").distinct().collect():
        text = row["rule"]
        rule = Rule(days=text["archive_days"], date_expr=text["archive_date"], column_filter=text["archive_filter"])
        covers = is_true(rule.predicate(F.col(ARCHIVED_AT)))
        try:
            archive.where(covers).schema
        except PySparkException:
            continue  # text that is no valid condition on this table selects nothing
        held = F.struct(*[F.lit(text[c]).cast(versions.schema["rule"].dataType[c].dataType).alias(c) for c in AS_TEXT])
        due = due | (F.exists("_rules", lambda r: r.eqNullSafe(held)) & covers)
    found = archive.join(force.withColumnRenamed("rules", "_rules"), F.col(ARCHIVED_AT) == F.col("_stamp"), "left")
    reason = (F.when(F.col(ARCHIVED_AT).isNull(), "no_stamp").when(F.col("_stamp").isNull(), "no_rule")
              .when(~F.coalesce(due, F.lit(False)), "not_due"))
    return found.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_stamp", "_rules")


def load_log_archive_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the load-log archive that the rule in force when they were archived did not cover."""
    versions = archive_rule_versions(table(spark, data_dir, "policy_hist"), LOAD_LOG_ARCHIVE)
    return not_due_rows(table(spark, data_dir, "batch_load_log_archv"), versions).select(
        "id", "JOB_NM", "CHG_DTM", ARCHIVED_AT, "reason")
