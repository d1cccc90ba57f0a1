"""Tests for data quality rules, audits and the quality gate."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import Observation

from cupel.errors import QualityGateError, UsageError
from cupel.plans.trips.rules import DROPOFF, GATE_RULES, PICKUP
from cupel.quality import (
    PASSED,
    REPORT_COLUMNS,
    AuditLog,
    BusinessRule,
    Format,
    Gate,
    NotNull,
    Range,
    Referential,
    RuleSet,
    Unique,
    audit,
    tallied,
)
from cupel.quality.config import rule_from_config
from cupel.sources.tables import create_dataframe, materialize
from tests.support import assert_rows, session_settings

NON_NEGATIVE_RULES = RuleSet([Range("negative", "id", low=0)])


@pytest.fixture
def parcels(spark):
    rows = [
        (1, "AB-1", 5.0, 1),
        (1, None, None, None),
        (None, "AB-2\n", 10.5, 2),
        (None, "", 0.0, 3),
        (2, "AB-3", 10.0, 2),
    ]
    return create_dataframe(
        spark, rows, "id int, `label.text` string, kilos double, depot int"
    )


@pytest.fixture
def parcel_rules(spark):
    depots = create_dataframe(spark, [(1,), (1,), (2,), (None,)], "depot_id int")
    return RuleSet(
        [
            NotNull("no_id", "id"),
            Range("weight", "kilos", high=10, above=0),
            Format("label", "label.text", "[A-Z]+-[0-9]"),
            Referential("depot", "depot", depots, "depot_id"),
            BusinessRule("too_heavy_for_depot", "depot = 2 AND kilos > 10"),
            Unique("repeated_id", ["id"]),
        ]
    )


@pytest.fixture
def gate(spark, tmp_path):
    return Gate(NON_NEGATIVE_RULES, 0.05, AuditLog(spark, str(tmp_path)))


def test_every_row_is_either_passed_or_quarantined(parcels, parcel_rules):
    assert_rows(
        parcel_rules.flag(parcels).select(PASSED), [(True,)] * 3 + [(False,)] * 2
    )
    assert_rows(parcel_rules.passed(parcels).select("id"), [(1,), (1,), (2,)])
    assert_rows(
        parcel_rules.quarantined(parcels).select("failed_rules"),
        [("no_id,weight,label,too_heavy_for_depot",), ("no_id,weight,label,depot",)],
    )


def test_audit_counts_failed_rows_per_rule_and_duplicate_keys(parcels, parcel_rules):
    assert_rows(
        audit(parcels, parcel_rules, 0.2, overall="any").select(*REPORT_COLUMNS),
        [(name, 2, 40.0, "FAIL") for name in ("no_id", "weight", "label", "any")]
        + [
            (name, 1, 20.0, "WARN")
            for name in ("depot", "too_heavy_for_depot", "repeated_id")
        ],
    )


def test_groups_are_audited_independently(spark):
    df = create_dataframe(
        spark, [("a", 1), ("a", 1), ("b", 1), (None, None)], "day string, id int"
    )
    audit_df = audit(df, RuleSet([Unique("repeated", ["id"])]), 0, by=["day"])
    assert_rows(
        audit_df.select("day", "bad_row_count", "total_rows", "stopped"),
        [("a", 1, 2, False), ("b", 0, 1, False), (None, 0, 1, False)],
    )


@pytest.mark.parametrize(
    ("fail_at_threshold", "status"), [(False, "WARN"), (True, "FAIL")]
)
def test_status_when_failure_rate_equals_threshold(spark, fail_at_threshold, status):
    audit_df = audit(
        spark.range(-7, 133),
        NON_NEGATIVE_RULES,
        0.05,
        fail_at_threshold=fail_at_threshold,
    )
    assert_rows(audit_df.select(*REPORT_COLUMNS), [("negative", 7, 5.0, status)])


@pytest.mark.parametrize("kept", ["true", "kilos IS NULL", "false"])
def test_audit_from_observed_metrics_matches_full_scan(parcels, parcel_rules, kept):
    df = parcels.filter(kept)
    observation = Observation()
    materialized_df = materialize(tallied(df, parcel_rules, observation))
    assert_rows(materialized_df, df.collect())
    observed_audit, scanned_audit = (
        audit(materialized_df, parcel_rules, 0.2, tally=obs)
        for obs in (observation, None)
    )
    assert observed_audit.schema == scanned_audit.schema
    assert_rows(observed_audit, scanned_audit.collect())


@pytest.mark.parametrize("asked", [{"by": ["id"]}, {"time": "id"}])
def test_audit_rejects_observation_with_group_or_time_columns(spark, asked):
    with pytest.raises(UsageError, match="whole table"):
        audit(spark.range(1), NON_NEGATIVE_RULES, 0.05, tally=Observation(), **asked)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_max_trip_duration_has_microsecond_precision_in_any_time_zone(spark, zone):
    limit = timedelta(minutes=300)
    microsecond = timedelta(microseconds=1)
    starts = [
        datetime(1960, 1, 1) + microsecond,
        datetime(1969, 12, 31, 22) - microsecond,
    ]
    # New York has daylight saving time transitions on these two nights.
    starts += [datetime(2025, 3, 9), datetime(2025, 11, 2) - microsecond]
    durations = [
        -2 * limit,
        microsecond,
        limit - microsecond,
        limit,
        limit + microsecond,
        1000 * limit,
    ]
    trips = [
        (start, start + duration, duration > limit)
        for start in starts
        for duration in durations
    ]
    trips += [(None, starts[0], None), (starts[0], None, None), (None, None, None)] * 2
    schema = f"{PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz, too_long boolean"
    trips_df = materialize(create_dataframe(spark, trips, schema))
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        too_long = GATE_RULES.conditions()["extreme_trip_duration"]
        assert_rows(trips_df.select(PICKUP, DROPOFF, too_long), trips)


def test_percentages_round_half_up(spark):
    assert (
        audit(spark.range(-1, 3199), NON_NEGATIVE_RULES, 0.05).first().bad_row_pct
        == 0.0313
    )


@pytest.mark.parametrize(("start", "end"), [(-1, 19), (0, 0)])
def test_gate_passes_at_threshold_and_on_empty_input(spark, gate, start, end):
    assert gate.check(spark.range(start, end)).count() == end - start


def test_gate_failure_reports_metrics_and_writes_audit_before_raising(spark, gate):
    with pytest.raises(QualityGateError, match=r"2 of 20 rows \(10.00%\).* 5.00%"):
        gate.check(spark.range(-2, 18), "007")
    audit_row = gate.audit_log.read().first()
    assert (audit_row.run_id, audit_row.bad_row_count, audit_row.stopped) == (
        "007",
        2,
        True,
    )
    assert audit_row.checked_at is not None


def test_audit_log_appends_new_runs_without_duplicating_retries(spark, gate):
    for run_id in ("monday", "monday", None, None):
        gate.check(spark.range(3), run_id)
    assert gate.audit_log.read().count() == 3


def test_failed_group_does_not_block_other_groups(spark, gate):
    df = spark.range(-2, 40).selectExpr("id", "if(id IN (-2, 0), NULL, 'large') AS run")
    assert_rows(
        gate.check_each(df, ["run"]).groupBy("run", PASSED).count(),
        [("large", True, 39), ("large", False, 1)],
    )


def test_rejects_duplicate_rule_names_and_invalid_thresholds(spark):
    with pytest.raises(UsageError, match="more than one rule is named id"):
        RuleSet([NotNull("id", "id"), Unique("id", ["id"])])
    with pytest.raises(UsageError, match="more than one rule is named negative"):
        audit(spark.range(1), NON_NEGATIVE_RULES, 0.05, overall="negative")
    with pytest.raises(UsageError, match="share from 0 to 1"):
        audit(spark.range(1), NON_NEGATIVE_RULES, 5)


@pytest.mark.parametrize(
    "declared",
    [
        {"kind": "freshness", "name": "a"},
        {"kind": "range", "name": "a", "column": "id"},
        {"kind": "range", "name": "a", "column": "id", "low": "zero"},
        {"kind": "not_null", "name": "a", "colum": "id"},
    ],
)
def test_rejects_invalid_rule_config(spark, declared):
    with pytest.raises(UsageError):
        rule_from_config(declared, spark.table)
