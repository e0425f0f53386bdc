"""Policy-table bookkeeping: snapshots, rule validation, targets, outcomes.

The policy table has one row per governed live table.  These operators number
the active policies for a run, parse and validate their rule documents,
derive default archive locations, write run outcomes back, produce notices,
register new policies and keep the policy table's type-2 history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rules import parsed_rule_columns
from ..functions.time import days_before, open_end, seconds_between
from .history import (
    EFFECTIVE_AT, OP, SEQ, UPSERTS, VALID_FROM, VALID_TO, close_at_first_change, distinct_changes,
    latest_change_per_key,
)
from .sequence import seq_bucket, with_neighbor, with_positions

POLICY_COLUMNS = [
    "policy_id", "run_order", "source_db", "source_schema", "source_table", "purge_enabled",
    "archive_enabled", "archive_db", "archive_schema", "archive_table", "view_name", "rules_json",
    "active", "status", "last_run_at", "created_at", "changed_at", "created_by", "changed_by",
]
KEY = "policy_id"

# Default values of a new policy row.
NOT_RUN = "NOT RUN"
SYSTEM_USER = 99999999
# Why a rule cannot be used, by error code.
RULE_ERRORS = {
    "E2": "an enabled rule is missing or not an object",
    "E3": "the days of a rule are not a positive integer",
    "E4": "a rule with days has no date expression",
    "E5": "a rule has neither days nor a filter",
}


@dataclass(frozen=True)
class TargetDefaults:
    """How archive locations and view names are derived for archiving policies.

    The archive table is always ``<source_table><archive_suffix>`` and the view
    ``<view_prefix><source_table>``; a missing archive database or schema takes
    the default.  The values below are the conventional defaults of the policy table.
    """

    archive_db: str = "OPSDL_FILE"
    archive_schema: str = "DBO"
    archive_suffix: str = "_ARCHV"
    view_prefix: str = "OPSDL.DBO.VW_"


def archiving(active: Column | None = None) -> Column:
    """Active policies with archiving on (NULL flags count as off)."""
    return F.coalesce(F.col("active"), F.lit(False)) & F.coalesce(F.col("archive_enabled"), F.lit(False))


def active_policies(policies: DataFrame) -> DataFrame:
    """Active policies numbered 1..n by run order, then id, as a run takes them.

    The policy table holds one row per governed table, so numbering it in one
    ordered window is cheap; use :func:`with_positions` for large inserts.
    """
    active = policies.where(F.coalesce(F.col("active"), F.lit(False)))
    numbered = active.withColumn("run_seq", F.row_number().over(Window.orderBy("run_order", "policy_id")))
    return numbered.select(
        F.col("run_seq").cast("int"), "policy_id", "source_db", "source_schema", "source_table",
        "purge_enabled", "archive_enabled", "archive_db", "archive_schema", "archive_table", "rules_json",
    )


def derived_target_columns(defaults: TargetDefaults = TargetDefaults()) -> dict[str, Column]:
    on = archiving()
    return {
        "archive_db": F.when(on, F.coalesce("archive_db", F.lit(defaults.archive_db))).otherwise(F.col("archive_db")),
        "archive_schema": F.when(on, F.coalesce("archive_schema", F.lit(defaults.archive_schema))).otherwise(F.col("archive_schema")),
        "archive_table": F.when(on, F.concat("source_table", F.lit(defaults.archive_suffix))).otherwise(F.col("archive_table")),
        "view_name": F.when(on, F.concat(F.lit(defaults.view_prefix), "source_table")).otherwise(F.col("view_name")),
    }


def derive_archive_targets(policies: DataFrame, defaults: TargetDefaults = TargetDefaults()) -> DataFrame:
    """Policies with default archive locations and view names filled in."""
    return policies.withColumns(derived_target_columns(defaults))


def shared_targets(policies: DataFrame, defaults: TargetDefaults = TargetDefaults()) -> DataFrame:
    """Archive tables or views that two or more active archiving policies share."""
    d = derive_archive_targets(policies, defaults).where(archiving())
    targets = d.select(KEY, F.explode(F.array(
        F.struct(F.lit("archive").alias("target_kind"),
                 F.lower(F.concat("archive_db", F.lit("."), "archive_schema", F.lit("."), "archive_table")).alias("target_name")),
        F.struct(F.lit("view").alias("target_kind"), F.lower("view_name").alias("target_name")),
    )).alias("t")).select(KEY, "t.*")
    return (
        targets.where(F.col("target_name").isNotNull())
        .groupBy("target_kind", "target_name")
        .agg(F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_list(KEY)).alias("policy_ids"))
        .where("_n > 1").drop("_n")
    )


def parse_rules(policies: DataFrame) -> DataFrame:
    """Both rules of every policy's document as typed columns."""
    cols = parsed_rule_columns("rules_json")
    return policies.select(KEY, *[c.alias(n) for n, c in cols.items()])


def _ladder(prefix: str, as_of, compat: bool = False) -> tuple[Column, Column, Column]:
    """(error, mode, cutoff) of one parsed rule, ignoring whether it is read."""
    present, raw, days = F.col(f"{prefix}_present"), F.col(f"{prefix}_days_raw"), F.col(f"{prefix}_days")
    if compat:
        # a blank day value reads as 0 and any other unparseable one as absent
        days = F.when(raw == "", F.lit(0)).otherwise(days)
        raw = F.when(days.isNotNull(), raw)
    date, filt = F.col(f"{prefix}_date"), F.col(f"{prefix}_filter")
    cutoff = days_before(as_of, days)
    error = (
        F.when(~present, F.lit("E2"))
        .when(raw.isNotNull() & days.isNull(), F.lit("E3"))
        .when(days.isNotNull() & (days <= 0), F.lit("E3"))
        .when(days.isNotNull() & (date == ""), F.lit("E4"))
        .when(days.isNull() & (filt == ""), F.lit("E5"))
    )
    mode = (
        F.when(days.isNotNull() & (filt != ""), F.lit("age_and_filter"))
        .when(days.isNotNull(), F.lit("age"))
        .otherwise(F.lit("filter"))
    )
    return error, mode, F.when(days.isNotNull(), cutoff)


def validated_rules(policies: DataFrame, as_of, compat: bool = False) -> DataFrame:
    """Policies with parsed rules, each rule's mode and cutoff, and the first error.

    The archive rule is read only when archiving is on, the purge rule only
    when purging is on.  A non-empty hook name gives archive mode ``'hook'`` and
    ends validation.  Codes: E2 rule not an object, E3 days not a positive
    integer, E4 days without a date expression, E5 no usable condition.  A failed policy has NULL modes and cutoffs.
    """
    df = policies.withColumns(parsed_rule_columns("rules_json"))
    arch_on = F.coalesce(F.col("archive_enabled"), F.lit(False))
    purge_on = F.coalesce(F.col("purge_enabled"), F.lit(False))
    a_err, a_mode, a_cut = _ladder("archive", as_of, compat)
    p_err, p_mode, p_cut = _ladder("purge", as_of, compat)
    hook_named = F.col("archive_hook") != ""
    if compat:
        hook_named = F.get_json_object("rules_json", "$.ARCHV_DTL.ARCHVL_PROC").isNotNull()
    hook = arch_on & F.col("archive_present") & hook_named
    a_error = F.when(arch_on & ~hook, a_err)
    p_read = purge_on & ~hook
    error = F.coalesce(a_error, F.when(p_read, p_err))
    df = df.withColumn("error_code", error).withColumn("_hook", hook)
    ok = F.col("error_code").isNull()
    return df.withColumns({
        "archive_mode": F.when(ok & arch_on, F.when(F.col("_hook"), F.lit("hook")).otherwise(a_mode)),
        "archive_cutoff": F.when(ok & arch_on & ~F.col("_hook"), a_cut),
        "purge_mode": F.when(ok & p_read, p_mode),
        "purge_cutoff": F.when(ok & p_read, p_cut),
    }).drop("_hook")


def validate_rules(policies: DataFrame, as_of, compat: bool = False) -> DataFrame:
    """Per policy: archive and purge modes and cutoffs at ``as_of``, or the first error."""
    return validated_rules(policies, as_of, compat).select(
        KEY, "archive_mode", "archive_cutoff", "purge_mode", "purge_cutoff", "error_code")


def is_failure(status: str = "status") -> Column:
    return F.coalesce(F.col(status).startswith("FAILED"), F.lit(False))


def latest_outcomes(outcomes: DataFrame, run: str = "run_id") -> DataFrame:
    """The distinct outcomes of the greatest run id."""
    latest = outcomes.agg(F.max(run).alias("_latest"))
    return outcomes.join(latest, F.col(run) == F.col("_latest")).drop("_latest").dropDuplicates([KEY, run])


def record_outcomes(policies: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Policies with the latest run's outcomes written back.

    A policy with an outcome gets its status and ``last_run_at`` = ``changed_at``
    = the finish time; a failed one is deactivated.  Others are unchanged.
    """
    o = latest_outcomes(outcomes).select(KEY, F.col("status").alias("_st"), F.col("finished_at").alias("_fin"))
    j = policies.join(o, KEY, "left")
    hit = F.col("_st").isNotNull()
    return j.withColumns({
        "status": F.when(hit, F.col("_st")).otherwise(F.col("status")),
        "last_run_at": F.when(hit, F.col("_fin")).otherwise(F.col("last_run_at")),
        "changed_at": F.when(hit, F.col("_fin")).otherwise(F.col("changed_at")),
        "active": F.when(hit & is_failure("_st"), F.lit(False)).otherwise(F.col("active")),
    }).select(*policies.columns)


def run_changes(policies: DataFrame, outcomes: DataFrame) -> DataFrame:
    """What a run changes in the policy table, as a change feed for it and its history.

    A completed policy is first marked ``RUNNING``, then ``COMPLETED``.  A failure
    undoes everything the policy did, so it is the policy's only change: its status
    names the cause and the policy is deactivated.  Changes take the outcome's finish time.
    """
    o = outcomes.select(KEY, "status", "message", "finished_at")
    failed = is_failure("_status")
    reason = F.concat_ws(": ", "_status", "_message")
    ends = F.struct(F.when(failed, reason).otherwise(F.col("_status")).alias("status"), F.lit(1).alias("step"))
    starts = F.struct(F.lit("RUNNING").alias("status"), F.lit(0).alias("step"))
    steps = F.explode(F.when(failed, F.array(ends)).otherwise(F.array(starts, ends)))
    ran = policies.select(*POLICY_COLUMNS).join(o.withColumnsRenamed(
        {"status": "_status", "message": "_message", "finished_at": EFFECTIVE_AT}), KEY).withColumn("_to", steps)
    return ran.withColumns({
        "status": F.col("_to.status"),
        "last_run_at": F.when(F.col("_to.step") == 1, F.col(EFFECTIVE_AT)).otherwise(F.col("last_run_at")),
        "changed_at": F.col(EFFECTIVE_AT),
        "active": F.col("active") & ~failed,
        OP: F.lit("U"),
        SEQ: F.col(KEY) * 2 + F.col("_to.step"),
    }).select(*POLICY_COLUMNS, OP, EFFECTIVE_AT, SEQ)


def policies_after_changes(policies: DataFrame, changes: DataFrame, defaults: TargetDefaults = TargetDefaults()) -> DataFrame:
    """The policy table after updates: each policy's last image, with derived archive names if it archives.

    A policy's row equals the open version that :func:`apply_policy_changes` gives for the same feed.
    """
    last = derive_archive_targets(latest_change_per_key(changes, KEY), defaults).select(*POLICY_COLUMNS)
    return policies.select(*POLICY_COLUMNS).join(last.select(KEY), KEY, "left_anti").unionByName(last)


def run_notices(outcomes: DataFrame, policies: DataFrame, env: str) -> DataFrame:
    """One high-priority notice per newly created archive and per failed policy."""
    o = outcomes.dropDuplicates()
    p = policies.select(KEY, "source_table", "archive_db", "archive_schema", "archive_table", "view_name")
    j = o.join(p, KEY, "left")
    table_name = F.coalesce(F.col("source_table"), F.concat(F.lit("policy "), F.col(KEY).cast("string")))
    archive_name = F.coalesce(
        F.concat_ws(".", "archive_db", "archive_schema", "archive_table"),
        F.concat(F.lit("archive of policy "), F.col(KEY).cast("string")),
    )
    archive_name = F.when(F.col("archive_table").isNull(),
                          F.concat(F.lit("archive of policy "), F.col(KEY).cast("string"))).otherwise(archive_name)
    new_archive = j.where(F.coalesce(F.col("archive_created"), F.lit(False))).select(
        "run_id", KEY, F.lit("new_archive").alias("kind"), F.lit("High").alias("priority"),
        F.concat(F.lit(f"{env} - New archive table created for "), table_name).alias("subject"),
        F.concat(
            F.lit("Archive table "), archive_name, F.lit(" was created"),
            F.when(F.coalesce(F.col("view_created"), F.lit(False)),
                   F.concat(F.lit(" with unified view "), F.coalesce(F.col("view_name"), F.lit("(unnamed)"))))
            .otherwise(F.lit("")),
            F.lit("."),
        ).alias("body"),
    )
    failure = j.where(is_failure()).select(
        "run_id", KEY, F.lit("failure").alias("kind"), F.lit("High").alias("priority"),
        F.concat(F.lit(f"{env} - Retention failed for "), table_name).alias("subject"),
        F.concat(F.lit("Retention run ended with status "), F.col("status"),
                 F.when(F.col("message").isNotNull(), F.concat(F.lit(": "), F.col("message"))).otherwise(F.lit("")),
                 F.lit(". The policy was deactivated.")).alias("body"),
    )
    return new_archive.unionByName(failure)


def run_health(outcomes: DataFrame) -> DataFrame:
    """Per policy: runs, failures, failure rate, last success and failure, and
    the failures since its last success."""
    o = outcomes.dropDuplicates().withColumn("_failed", is_failure())
    last_ok = o.groupBy(KEY).agg(F.max(F.when(~F.col("_failed"), F.col("run_id"))).alias("_ok_run"))
    o = o.join(last_ok, KEY)
    return o.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("_failed").alias("failures"),
        (F.count_if("_failed") / F.count(F.lit(1))).cast("double").alias("failure_rate"),
        F.max(F.when(~F.col("_failed"), F.col("finished_at"))).alias("last_success_at"),
        F.max(F.when(F.col("_failed"), F.col("finished_at"))).alias("last_failure_at"),
        F.count_if(F.col("_failed") & (F.col("_ok_run").isNull() | (F.col("run_id") > F.col("_ok_run")))).alias("trailing_failures"),
    )


def run_summaries(outcomes: DataFrame) -> DataFrame:
    """Per run: policies handled, completions, failures, rows moved and purged, elapsed time."""
    o = outcomes.dropDuplicates()
    g = o.groupBy("run_id").agg(
        F.min("started_at").alias("_start"), F.max("finished_at").alias("_end"),
        F.count(F.lit(1)).alias("policies"),
        F.count_if(F.col("status") == "COMPLETED").alias("completed"),
        F.count_if(is_failure()).alias("failed"),
        F.coalesce(F.sum("rows_archived"), F.lit(0)).cast("bigint").alias("rows_archived"),
        F.coalesce(F.sum("rows_purged"), F.lit(0)).cast("bigint").alias("rows_purged"),
    )
    return g.select(
        "run_id", F.to_date("_start").alias("run_date"), "policies", "completed", "failed",
        "rows_archived", "rows_purged", seconds_between(F.col("_start"), F.col("_end")).cast("bigint").alias("elapsed_seconds"),
    )


def insert_with_defaults(table: DataFrame, rows: DataFrame, key: str, order_by: list[str],
                         defaults: dict[str, Column], seen_keys: DataFrame | None = None) -> DataFrame:
    """New rows for ``table``: NULLs filled from ``defaults``, fresh increasing keys.

    Keys continue after the largest key in the table (and in ``seen_keys``,
    such as a history, so a key is never reused), in ``order_by`` order.  Only
    NULL values take a default; columns the rows lack are NULL.
    """
    keys = table.select(key) if seen_keys is None else table.select(key).unionByName(seen_keys.select(key))
    top = keys.agg(F.max(key)).first()[0] or 0
    numbered = with_positions(rows, order_by, "_new_key", int(top))
    cols = []
    for field in table.schema.fields:
        c = field.name
        if c == key:
            cols.append(F.col("_new_key").cast(field.dataType).alias(key))
            continue
        value = F.col(c) if c in rows.columns else F.lit(None)
        if c in defaults:
            value = F.coalesce(value, defaults[c])
        cols.append(value.cast(field.dataType).alias(c))
    return numbered.select(*cols)


def new_policy_rows(policies: DataFrame, history: DataFrame, changes: DataFrame) -> DataFrame:
    """Submitted inserts as new policy rows with defaults and fresh ids.

    Ids continue after the largest id ever seen in the table or its history,
    in change order, so an id is never reused.
    """
    inserts = distinct_changes(changes).where(F.col(OP) == "I")
    defaults = {
        "purge_enabled": F.lit(False), "archive_enabled": F.lit(False), "active": F.lit(True),
        "status": F.lit(NOT_RUN), "created_by": F.lit(SYSTEM_USER), "changed_by": F.lit(SYSTEM_USER),
        "created_at": F.col(EFFECTIVE_AT), "changed_at": F.col(EFFECTIVE_AT),
    }
    return insert_with_defaults(policies.select(*POLICY_COLUMNS), inserts, KEY, [SEQ], defaults, history)


def load_policies(policies: DataFrame, history: DataFrame, changes: DataFrame) -> DataFrame:
    """The policy table with the submitted inserts appended."""
    return policies.select(*POLICY_COLUMNS).unionByName(new_policy_rows(policies, history, changes))


def policy_versions(changes: DataFrame, defaults: TargetDefaults = TargetDefaults(),
                    bucket_width: int | None = 1 << 20, derive: bool = True) -> DataFrame:
    """Versions opened by a policy change feed, in one pass.

    Each I or U image is valid until the policy's next change.  When ``derive``
    is on and the image is active and archiving, the image itself gets a
    zero-length version and a copy with derived archive names takes its place.
    """
    ch = distinct_changes(changes)
    bucket = seq_bucket(SEQ, bucket_width) if bucket_width else None
    ch = with_neighbor(ch, KEY, [SEQ], F.col(EFFECTIVE_AT), "_next_at", following=True, bucket=bucket)
    up = ch.where(F.col(OP).isin(*UPSERTS))
    t = F.col(EFFECTIVE_AT).cast("timestamp_ntz")
    end = F.coalesce(F.col("_next_at").cast("timestamp_ntz"), open_end())
    both = archiving() if derive else F.lit(False)
    raw = up.select(*POLICY_COLUMNS, t.alias(VALID_FROM), F.when(both, t).otherwise(end).alias(VALID_TO), SEQ)
    if not derive:
        return raw
    copies = up.where(both).withColumns(derived_target_columns(defaults)).select(
        *POLICY_COLUMNS, t.alias(VALID_FROM), end.alias(VALID_TO), SEQ)
    return raw.unionByName(copies)


def apply_policy_changes(history: DataFrame, changes: DataFrame,
                         defaults: TargetDefaults = TargetDefaults(), bucket_width: int | None = 1 << 20) -> DataFrame:
    """The policy history with a change feed applied in change order.

    U and D end the policy's open version at their time; I and U open the new
    image until the next change; images of active archiving policies are
    followed by a copy with derived archive names (a zero-length version for
    the image itself).
    """
    old = close_at_first_change(history.select(*POLICY_COLUMNS, VALID_FROM, VALID_TO), changes, KEY, ("U", "D"))
    return old.unionByName(policy_versions(changes, defaults, bucket_width).drop(SEQ))


def status_changes(before: DataFrame, after: DataFrame, at_column: str = "changed_at") -> DataFrame:
    """Policy rows that differ between two versions of the table, as U changes."""
    b = before.select(*POLICY_COLUMNS)
    changed = after.select(*POLICY_COLUMNS).exceptAll(b)
    return changed.withColumn(OP, F.lit("U")).withColumn(EFFECTIVE_AT, F.col(at_column)).withColumn(SEQ, F.col(KEY))

