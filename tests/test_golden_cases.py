"""Hand-made edge cases for retention boundaries, rule documents and JSON checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidekeep.operators import policies as P
from tidekeep.operators import retention as R
from tidekeep.operators.retention import Rule

LOG_SCHEMA = "id bigint, CHG_DTM timestamp_ntz, IS_PRCSSD int, STS string"
PROCESSED = "IS_PRCSSD = 2 AND STS = 'Processed'"
AS_OF = "2024-12-31 12:00:00"


def t(text):
    return None if text is None else dt.datetime.fromisoformat(text)


BOUNDARY_ROWS = [
    (1, t("2024-12-01 00:00:00"), 2, "Processed", "live"),
    (2, t("2024-10-02 12:00:00"), 2, "Processed", "live"),  # exactly on the archive cutoff
    (3, t("2024-10-02 11:59:59"), 2, "Processed", "archive"),
    (4, t("2024-01-01 12:00:00"), 2, "Processed", "archive"),  # exactly on the purge cutoff
    (5, t("2023-06-01 00:00:00"), 2, "Processed", "purged"),
    (6, t("2023-06-01 00:00:00"), 1, "Pending", "live"),
    (7, None, 2, "Processed", "live"),
    (8, t("2024-06-01 00:00:00"), None, "Processed", "live"),
    (9, t("2024-06-01 00:00:00"), 2, "processed", "live"),
]


def _tiers(spark, rows):
    live = spark.createDataFrame([r[:4] for r in rows], LOG_SCHEMA)
    archive = R.archive_rows(live.limit(0), Rule(days=1, date_expr="CHG_DTM"), AS_OF)
    new_live, new_archive = R.apply_policy(
        live, archive, Rule(days=90, date_expr="CHG_DTM", column_filter=PROCESSED),
        Rule(days=365, date_expr="CHG_DTM", column_filter=PROCESSED), AS_OF)
    return new_live, new_archive


def test_boundaries_and_nulls(spark):
    live, archive = _tiers(spark, BOUNDARY_ROWS)
    got_live = sorted(r["id"] for r in live.collect())
    got_arch = sorted(r["id"] for r in archive.collect())
    assert got_live == [r[0] for r in BOUNDARY_ROWS if r[4] == "live"]
    assert got_arch == [r[0] for r in BOUNDARY_ROWS if r[4] == "archive"]
    assert {r["archived_at"] for r in archive.collect()} == {dt.datetime(2024, 12, 31, 12)}


def test_repeated_rows_move_together_and_the_view_shows_one(spark):
    rows = BOUNDARY_ROWS + [BOUNDARY_ROWS[2]]
    live, archive = _tiers(spark, rows)
    assert sorted(r["id"] for r in archive.collect()) == [3, 3, 4]
    view = R.unified_view(live, archive)
    assert view.where("id = 3").count() == 1


def test_stamp_drops_the_fraction_but_the_cutoff_keeps_it(spark):
    live = spark.createDataFrame([(1, t("2024-10-02 12:00:00.500000"), 2, "Processed"),
                                  (2, t("2024-10-02 12:00:00.800000"), 2, "Processed")], LOG_SCHEMA)
    rows = R.archive_rows(live, Rule(days=90, date_expr="CHG_DTM"), "2024-12-31 12:00:00.750000").collect()
    assert [r["id"] for r in rows] == [1]
    assert rows[0]["archived_at"] == dt.datetime(2024, 12, 31, 12)


def test_or_filter_is_one_condition(spark):
    live = spark.createDataFrame([(1, t("2024-12-30 00:00:00"), 2, "Failed")], LOG_SCHEMA)
    rule = Rule(days=90, date_expr="CHG_DTM", column_filter="IS_PRCSSD = 1 OR STS = 'Failed'")
    assert R.select_expired(live, rule, AS_OF).count() == 0
    assert R.precedence_changes(live, rule, AS_OF).first()["reading"] == "old_only"


def test_appending_an_extra_column_fails_and_a_missing_one_is_null(spark):
    archive = spark.createDataFrame([], "id bigint, note string, archived_at timestamp_ntz")
    rows = spark.createDataFrame([(1,)], "id bigint").withColumn("archived_at", F.lit(None).cast("timestamp_ntz"))
    assert R.append_to_archive(archive, rows).first()["note"] is None
    with pytest.raises(R.RuleError):
        R.append_to_archive(archive, rows.withColumn("extra", F.lit(1)))


# (ARCHV_DTL document, expected archive mode, expected error)
RULE_CASES = [
    ('{"ARCHV_IN_DAYS": 90, "DATE_FILTER": "CHG_DTM"}', "age", None),
    ('{"ARCHV_IN_DAYS": "90", "DATE_FILTER": "CHG_DTM", "COLUMN_FILTER": "id > 2"}', "age_and_filter", None),
    ('{"COLUMN_FILTER": "id > 2"}', "filter", None),
    ('{"ARCHV_IN_DAYS": null, "COLUMN_FILTER": "id > 2"}', "filter", None),
    ('{"ARCHV_IN_DAYS": 0, "DATE_FILTER": "CHG_DTM"}', None, "E3"),
    ('{"ARCHV_IN_DAYS": -7, "DATE_FILTER": "CHG_DTM"}', None, "E3"),
    ('{"ARCHV_IN_DAYS": "", "COLUMN_FILTER": "id > 2"}', None, "E3"),
    ('{"ARCHV_IN_DAYS": "90d", "DATE_FILTER": "CHG_DTM", "COLUMN_FILTER": "id > 2"}', None, "E3"),
    ('{"ARCHV_IN_DAYS": 90.5, "DATE_FILTER": "CHG_DTM"}', None, "E3"),
    ('{"ARCHV_IN_DAYS": 90, "COLUMN_FILTER": "id > 2"}', None, "E4"),
    ('{}', None, "E5"),
    ('{"DATE_FILTER": "CHG_DTM"}', None, "E5"),
    ('{"ARCHV_IN_DAYS": 90, "DATE_FILTER": "CHG_DTM", "ARCHVL_PROC": ""}', "age", None),
    ('{"ARCHVL_PROC": "my_hook"}', "hook", None),
]


@pytest.mark.parametrize("rule,mode,error", RULE_CASES)
def test_rule_ladder(spark, rule, mode, error):
    doc = None if rule is None else '{"ARCHV_DTL": ' + rule + "}"
    policies = spark.createDataFrame([(1, True, False, doc)],
                                     "policy_id bigint, archive_enabled boolean, purge_enabled boolean, rules_json string")
    row = P.validate_rules(policies, "2025-07-01 00:00:00").first()
    assert (row["archive_mode"], row["error_code"]) == (mode, error)
    if mode in ("age", "age_and_filter"):
        assert row["archive_cutoff"] == dt.datetime(2025, 4, 2)


@pytest.mark.parametrize("doc", [None, '"a string"', "[1, 2]", '{"archv_dtl": {}}', '{"ARCHV_DTL": 5}',
                                 '{"ARCHV_DTL": {"A": 1, "A": 2}}', '{"ARCHV_DTL": {}'])
def test_archive_rule_that_is_not_an_object_is_e2(spark, doc):
    policies = spark.createDataFrame([(1, True, True, doc)],
                                     "policy_id bigint, archive_enabled boolean, purge_enabled boolean, rules_json string")
    assert P.validate_rules(policies, "2025-07-01 00:00:00").first()["error_code"] == "E2"


def test_rules_of_a_disabled_flag_are_not_read(spark):
    policies = spark.createDataFrame(
        [(1, False, True, '{"PURGE_DTL": {"PURGE_IN_DAYS": 30, "DATE_FILTER": "CHG_DTM"}}')],
        "policy_id bigint, archive_enabled boolean, purge_enabled boolean, rules_json string")
    row = P.validate_rules(policies, "2025-07-01 00:00:00").first()
    assert (row["archive_mode"], row["purge_mode"], row["error_code"]) == (None, "age", None)


def test_parsed_fields_keep_text_exactly(spark):
    doc = '{"ARCHV_DTL": {"ARCHV_IN_DAYS": 90.5, "DATE_FILTER": " CHG_DTM ", "COLUMN_FILTER": null}}'
    policies = spark.createDataFrame([(1, doc)], "policy_id bigint, rules_json string")
    r = P.parse_rules(policies).first()
    assert (r["archive_present"], r["archive_days_raw"], r["archive_days"]) == (True, "90.5", None)
    assert (r["archive_date"], r["archive_filter"], r["archive_hook"]) == (" CHG_DTM ", "", "")
    assert (r["purge_present"], r["purge_days_raw"], r["purge_date"]) == (False, None, "")


@pytest.mark.parametrize("rule,mode,error", [
    ('{"ARCHV_IN_DAYS": "90d", "DATE_FILTER": "CHG_DTM", "COLUMN_FILTER": "id > 2"}', "filter", None),
    ('{"ARCHV_IN_DAYS": 90.5, "DATE_FILTER": "CHG_DTM"}', None, "E5"),
    ('{"ARCHV_IN_DAYS": "", "COLUMN_FILTER": "id > 2"}', None, "E3"),
    ('{"ARCHV_IN_DAYS": 90, "DATE_FILTER": "CHG_DTM", "ARCHVL_PROC": ""}', "hook", None),
])
def test_compat_readings(spark, rule, mode, error):
    policies = spark.createDataFrame([(1, True, False, '{"ARCHV_DTL": ' + rule + "}")],
                                     "policy_id bigint, archive_enabled boolean, purge_enabled boolean, rules_json string")
    row = P.validate_rules(policies, "2025-07-01 00:00:00", compat=True).first()
    assert (row["archive_mode"], row["error_code"]) == (mode, error)


def test_compat_splices_the_filter(spark):
    live = spark.createDataFrame([(1, t("2024-12-30 00:00:00"), 2, "Failed")], LOG_SCHEMA)
    rule = Rule(days=90, date_expr="CHG_DTM", column_filter="IS_PRCSSD = 1 OR STS = 'Failed'", spliced=True)
    assert R.select_expired(live, rule, AS_OF).count() == 1


def test_unified_view_of_tables_with_map_columns(spark):
    # made-up rows whose attributes are a map, which Spark cannot de-duplicate directly
    schema = "id bigint, attrs map<string,string>, CHG_DTM timestamp_ntz"
    live = spark.createDataFrame([(1, {"a": "1", "b": "2"}, t("2024-01-01 00:00:00")),
                                  (1, {"b": "2", "a": "1"}, t("2024-01-01 00:00:00")),
                                  (2, None, None)], schema)
    archive = spark.createDataFrame([(1, {"a": "1", "b": "2"}, t("2024-01-01 00:00:00"),
                                      t("2024-06-01 02:00:00"))], schema + ", archived_at timestamp_ntz")
    view = R.unified_view(live, archive)
    assert view.columns == ["id", "attrs", "CHG_DTM", "archived_at"]
    assert sorted((r["id"], r["archived_at"] is None) for r in view.collect()) == [(1, False), (1, True), (2, True)]


def test_a_cutoff_beyond_the_timestamp_range_is_null(spark):
    from tidekeep.functions.time import days_before

    row = spark.range(1).select(days_before("2025-07-01", 2_900_001).isNull(), days_before("2025-07-01", 2_000_000_000).isNull(),
                                days_before("2025-07-01 01:00:00", 1).cast("string")).first()
    assert tuple(row) == (False, True, "2025-06-30 01:00:00")
