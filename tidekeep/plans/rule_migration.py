"""Migrating rule documents whose filter was written to be appended without parentheses.

Appended to an age bound with ``AND``, a filter ``a OR b`` also selects young
rows.  The migration puts such filters in parentheses, changes nothing else in
the documents, and reports and keeps the rows that the old reading selected and
the new one does not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import ARCHIVE_RULE, COLUMN_FILTER, PURGE_RULE
from ..operators import policies as P
from ..operators.retention import Rule, is_true
from ..sources.store import TableStore
from .dataset import catalog_store, table_path

AS_OF = "2025-07-01 00:00:00"
POLICY_TABLES = ("retention_policy", "legacy_policy")
RULES = {"archive": ARCHIVE_RULE, "purge": PURGE_RULE}
REPORT_SCHEMA = "policy_id bigint, rule string, new_filter string, rows_before bigint, rows_after bigint"
#: a string or a bracket of a JSON text
JSON_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*"|[{}\[\]]')


def has_outermost_or(spark: SparkSession, text: str) -> bool:
    """Whether the text is one condition whose outermost operator is an OR outside parentheses.

    Spark's parser decides: only then does an ``AND`` put before the text bind to its first part alone.
    """
    parser = spark._jsparkSession.sessionState().sqlParser()
    try:
        parser.parseExpression(text)
        return parser.parseExpression(f"before AND {text}").getClass().getSimpleName() == "Or"
    except PySparkException:
        return False


def with_parentheses(document: str, rule: str) -> str:
    """The document with the filter of one rule in parentheses; every other character stays."""
    path: list[str | None] = []
    key = None
    for token in JSON_TOKEN.finditer(document):
        text = token.group()
        if text in "{[":
            path.append(key)
            key = None
        elif text in "}]":
            path.pop()
        elif re.match(r"\s*:", document[token.end():]):
            key = text[1:-1]
        elif path == [None, rule] and key == COLUMN_FILTER:
            return f'{document[:token.start()]}"({text[1:-1]})"{document[token.end():]}'
    return document


def rules_to_migrate(policies: DataFrame) -> Iterator[dict]:
    """Each policy rule whose filter has an outermost OR, with its table and both readings.

    The policy tables hold one row per governed table, so they are read on the driver.
    """
    parsed = P.validated_rules(policies, AS_OF)
    for row in parsed.where("archive_filter <> '' OR purge_filter <> ''").collect():
        for name in RULES:
            text = row[f"{name}_filter"]
            if text and has_outermost_or(policies.sparkSession, text):
                side = "archive" if name == "purge" and row["archive_enabled"] else "source"
                parts = [row[f"{side}_{part}"] for part in ("db", "schema", "table")]
                rule = Rule(days=row[f"{name}_days"], date_expr=row[f"{name}_date"], column_filter=text,
                            days_raw=row[f"{name}_days_raw"])
                yield {"policy_id": row["policy_id"], "rule": name, "new_filter": f"({text})", "reading": rule,
                       "table": None if None in parts else ".".join(parts)}


def readings(df: DataFrame, rule: Rule) -> tuple[Column, Column] | None:
    """The rule's condition with its filter as stored and in parentheses, or None if it cannot be evaluated."""
    if rule.error:
        return None
    try:
        both = is_true(rule.predicate(AS_OF, spliced=True)), is_true(rule.predicate(AS_OF))
        df.select(*both).schema
        return both
    except PySparkException:
        return None


def changed_rows(df: DataFrame, rules: list[dict], conditions: list[tuple[Column, Column]]) -> DataFrame:
    """Rows that a rule selected only without parentheses, once for each such rule."""
    lost = [F.when(before & ~after, F.struct(F.lit(r["policy_id"]).cast("long").alias("policy_id"), F.lit(r["rule"]).alias("rule")))
            for r, (before, after) in zip(rules, conditions)]
    return df.select(F.explode(F.array_compact(F.array(*lost))).alias("_of"), "*").select("_of.*", *df.columns)


def migrate_rules(store: TableStore, tag: str, tables: tuple[str, ...] = POLICY_TABLES) -> DataFrame:
    """Rewrite every rule whose filter has an outermost OR and report the rows that each one selected before and after.

    Each governed table is scanned once for all of its rules.  The rows that fall
    out are written to ``changed rows of <table>``; the policy tables are written last.
    """
    spark = store.spark
    every = [r for name in tables for r in rules_to_migrate(store.read(name))]
    counts: dict[tuple, tuple] = {}
    for name in sorted({r["table"].lower() for r in every if r["table"]}):
        if not store.readable(name) or store.is_view(name):
            continue
        df = store.read(name)
        usable = [(r, both) for r in every if (r["table"] or "").lower() == name and (both := readings(df, r["reading"]))]
        if usable:
            rules, conditions = zip(*usable)
            totals = df.agg(*[F.count_if(c) for both in conditions for c in both]).first()
            counts |= {(r["policy_id"], r["rule"]): (totals[2 * i], totals[2 * i + 1]) for i, r in enumerate(rules)}
            store.replace(f"changed rows of {name}", changed_rows(df, rules, conditions), tag)
    for name in tables:
        store.replace(name, _rewritten(store.read(name), every), tag)
    rows = [(r["policy_id"], r["rule"], r["new_filter"], *counts.get((r["policy_id"], r["rule"]), (None, None))) for r in every]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _rewritten(policies: DataFrame, rules: list[dict]) -> DataFrame:
    found = {(r["policy_id"], r["rule"]) for r in rules}
    ids = sorted({pid for pid, _ in found})
    documents = policies.where(F.col("policy_id").isin(ids)).select("policy_id", "rules_json").collect()
    new = []
    for pid, text in documents:
        for name, key in RULES.items():
            text = with_parentheses(text, key) if (pid, name) in found else text
        new.append((pid, text))
    changed = policies.sparkSession.createDataFrame(new, "policy_id bigint, _new string")
    return policies.join(F.broadcast(changed), "policy_id", "left").withColumn(
        "rules_json", F.coalesce("_new", "rules_json")).select(*policies.columns)


def migration_store(spark: SparkSession, data_dir: str) -> TableStore:
    """A store of every catalog table and both policy tables."""
    store = catalog_store(spark, data_dir, "rule-migration")
    for name in POLICY_TABLES:
        store.sources[name] = [table_path(data_dir, name)]
    return store


def policy_rule_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the current and the taken-over policies of a data set."""
    return migrate_rules(migration_store(spark, data_dir), "migrate")
