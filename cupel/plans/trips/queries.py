"""Queries over the ``taxi_trips`` and ``taxi_zones`` tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, when

from cupel.errors import QualityGateError
from cupel.operators.profiling import drift, profile_numeric_columns
from cupel.operators.sizing import spread
from cupel.plans.trips import models, transforms
from cupel.plans.trips.backfill import load_trips
from cupel.plans.trips.job import TripsJob
from cupel.plans.trips.quarantine import QuarantinedTrips
from cupel.plans.trips.rules import (
    GATE_RULES,
    PICKUP,
    THRESHOLD,
    TIP_RULES,
    ALLOW_ZERO_DISTANCE_RULES,
    build_extended_rules,
)
from cupel.quality import (
    ANY_RULE,
    PASSED,
    REPORT_COLUMNS,
    AuditLog,
    RuleSet,
    audit,
    estimate_bad_share,
    record_audit,
    trend,
)
from cupel.sources.csv_files import UNREADABLE_CELLS_COLUMN, write_csv
from cupel.sources.folders import resolve_output_folder, create_scratch_folder
from cupel.sources.tables import (
    INGESTED_AT,
    create_dataframe,
    input_path,
    publish,
    read_input,
    write_tables,
)

log = logging.getLogger(__name__)

_MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)


def trips_lakehouse(
    spark: SparkSession,
    sf_dir: str,
    root: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Run the full taxi job on CSV files and return each table's row count and control total."""
    return TripsJob(
        spark, root, _export_to_csv(spark, sf_dir), threshold
    ).run_and_count()


def trips_bronze(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest trip CSV files into bronze without dropping or modifying rows."""
    job = TripsJob(spark, root, _export_to_csv(spark, sf_dir))
    job.run("bronze")
    return job.read("bronze").drop(UNREADABLE_CELLS_COLUMN, INGESTED_AT)


def trips_silver(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write valid trips enriched with duration, pickup hour and day of week."""
    return publish(_build_silver(spark, sf_dir), root, "trips_silver")


def trips_hourly_revenue(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write the revenue and count of valid trips by hour of day."""
    return publish(
        transforms.hourly_revenue(_build_silver(spark, sf_dir)), root, "daily_income"
    )


def trips_weekday_distance_tip(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write the average distance and tip of valid trips by day of week."""
    return publish(
        transforms.weekday_distance_tip(_build_silver(spark, sf_dir)),
        root,
        "avg_distance",
    )


def trips_most_expensive(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write the top 10 valid trips by total amount."""
    return publish(
        transforms.most_expensive(_build_silver(spark, sf_dir)), root, "top_10_income"
    )


def trips_district_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid trip count, revenue and average duration by pickup and dropoff district."""
    zones = read_input(spark, sf_dir, "taxi_zones")
    return transforms.aggregate_district_flows(_build_silver(spark, sf_dir), zones)


def trips_zone_running_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cumulative revenue of valid trips for each pickup zone."""
    return transforms.compute_zone_running_revenue(_read_valid_trips(spark, sf_dir))


def trips_fare_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the p50, p90 and p99 total amount of valid trips by hour of day."""
    return transforms.compute_fare_quantiles(_build_silver(spark, sf_dir))


def trips_frequent_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return routes that account for at least 0.1% of valid trips with both zone IDs."""
    return transforms.find_frequent_routes(_read_valid_trips(spark, sf_dir))


def trips_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the numeric columns to help define not-null and range rules."""
    return profile_numeric_columns(_read_trips(spark, sf_dir), _MEASURES)


def trips_delivery_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each daily file's distribution drift from the rest to catch issues rules miss."""
    return drift(_read_trips(spark, sf_dir), "file_date", _MEASURES)


def trips_fare_limits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute fare bounds for each pickup zone by removing outliers until convergence."""
    return transforms.compute_fare_limits(_read_trips(spark, sf_dir))


def trips_quality_audit(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Audit trips against the quality gate rules and append the results to the audit table."""
    audit_results = audit(_read_trips(spark, sf_dir), GATE_RULES, THRESHOLD)
    return record_audit(audit_results, root, "trips_audit").select(*REPORT_COLUMNS)


def trips_extended_audit(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Audit speeds, tips, flags and zones, and append the results to the audit table."""
    rules = build_extended_rules(read_input(spark, sf_dir, "taxi_zones"))
    audit_results = audit(_read_trips(spark, sf_dir), rules, THRESHOLD)
    return record_audit(audit_results, root, "trips_extended_audit").select(
        *REPORT_COLUMNS
    )


def trips_tip_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit tips using unrounded failure rates. A rate equal to the threshold also fails."""
    return audit(
        _read_trips(spark, sf_dir),
        TIP_RULES,
        THRESHOLD,
        overall="tip_amount",
        fail_at_threshold=True,
        decimals=None,
    ).select(*REPORT_COLUMNS)


def trips_quality_trend(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Record an audit per daily file and compare every stored audit with the previous day's."""
    trips = _read_trips(spark, sf_dir)
    date_col = "file_date"
    audit_log = AuditLog(spark, resolve_output_folder(spark, root, "trips_daily_audit"))
    daily_audit = audit(
        trips, GATE_RULES, THRESHOLD, by=[date_col], time=date_col, overall=ANY_RULE
    )
    audit_log.append(daily_audit, by=[date_col])
    return trend(audit_log.runs(f"{date_col} date")).select(
        "file_date",
        "check_name",
        "total_rows",
        "bad_row_count",
        "bad_row_pct",
        "status",
        "previous_pct",
    )


def trips_quarantine(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write valid and quarantined trips separately; return the latter with their failed rules."""
    trips = _read_trips(spark, sf_dir)
    folder = resolve_output_folder(spark, root, "trips_checked")
    quarantined, _ = write_tables(
        {
            f"{folder}/quarantine": GATE_RULES.quarantined(trips),
            f"{folder}/passed": GATE_RULES.passed(trips),
        }
    )
    return quarantined


def trips_quarantine_release(
    spark: SparkSession, sf_dir: str, new_rules: RuleSet = ALLOW_ZERO_DISTANCE_RULES
) -> DataFrame:
    """Simulate relaxing a rule: run the quarantine release twice and return hourly totals."""
    tables = QuarantinedTrips(spark, create_scratch_folder(spark))
    tables.load(_read_trips(spark, sf_dir), GATE_RULES)
    for _ in range(2):
        tables.release(new_rules)
    return tables.hourly_account()


def trips_rule_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which rules fail together, to show how many trips relaxing one would release."""
    return transforms.aggregate_by_failed_rules(
        GATE_RULES.quarantined(_read_trips(spark, sf_dir))
    )


def trips_sampled_gate_estimate(
    spark: SparkSession, sf_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate the fraction of trips that would fail the quality gate from a 10% sample."""
    return estimate_bad_share(_read_trips(spark, sf_dir), GATE_RULES, 0.1, seed)


def trips_gate_stop_and_rerun(
    spark: SparkSession,
    sf_dir: str,
    thresholds: tuple[float, ...] = (0.0, THRESHOLD, 0.0),
) -> DataFrame:
    """Run the job at each quality gate threshold and report each run's outcome and row counts."""
    root = create_scratch_folder(spark)
    source = input_path(sf_dir, "taxi_trips")
    outcomes = []
    for run_no, threshold in enumerate(thresholds, start=1):
        job, run_id, stopped = (
            TripsJob(spark, root, source, threshold),
            f"run-{run_no}",
            False,
        )
        try:
            job.run(run_id=run_id)
        except QualityGateError as exc:
            log.warning("%s: %s", run_id, exc)
            stopped = True
        audit_rows = job.gate.audit_log.read().collect()
        run_audit = next(row for row in audit_rows if row.run_id == run_id)
        counts = (run_audit.total_rows, run_audit.failed_rows)
        outcomes.append(
            (run_no, threshold, *counts, stopped, len(audit_rows), job.count("silver"))
        )
    return create_dataframe(
        spark,
        outcomes,
        "run_no int, threshold double, total_rows bigint, bad_rows bigint, stopped boolean,"
        "audit_rows bigint, silver_rows bigint",
    )


def trips_late_file_backfill(
    spark: SparkSession,
    sf_dir: str,
    root: str | None = None,
    first_load_until: date = date(2025, 1, 24),
) -> DataFrame:
    """Run an initial load, a late-file backfill and its retry; return the stored daily summary."""
    trips = _read_trips(spark, sf_dir)
    folder = resolve_output_folder(spark, root, "trips_by_date")
    in_first_load = col("file_date") <= first_load_until
    for load_no, file_filter in (
        (1, in_first_load),
        (2, ~in_first_load),
        (2, ~in_first_load),
    ):
        summary = load_trips(trips.filter(file_filter), folder, load_no)
    backfilled_count = when(col("last_load") == 2, col("added_trips")).otherwise(0)
    return summary.withColumn("added_trips", backfilled_count).drop("last_load")


def trips_fare_model(
    spark: SparkSession,
    sf_dir: str,
    root: str | None = None,
    score_from: date = date(2025, 1, 25),
) -> DataFrame:
    """Train and save a fare model on trips before ``score_from``; predict fares for the rest."""
    priced_trips = models.filter_priced_trips(_build_silver(spark, sf_dir))
    folder = resolve_output_folder(spark, root, "fare_model")
    is_training = to_date(PICKUP) < score_from
    models.FARE_MODEL.train(priced_trips.filter(is_training), folder)
    return models.expected_fares(priced_trips.filter(~is_training), folder)


def trips_anomaly_scores(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Return each trip's anomaly score, its cause, and whether the trip passes the gate rules."""
    trips = _read_trips(spark, sf_dir)
    folder = resolve_output_folder(spark, root, "trip_norms")
    models.ANOMALY_MODEL.train(trips, folder)
    flagged = GATE_RULES.flag(trips).withColumnRenamed(PASSED, "passes_rules")
    return models.ANOMALY_MODEL.score(flagged, folder)


def _read_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "taxi_trips")


def _read_valid_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    return GATE_RULES.passed(_read_trips(spark, sf_dir))


def _build_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    return transforms.with_time_features(_read_valid_trips(spark, sf_dir))


def _export_to_csv(spark: SparkSession, sf_dir: str) -> str:
    """Export the trips table unchanged to CSV, the job's input format, and return the path."""
    folder = resolve_output_folder(spark, None, "trips_csv")
    write_csv(spread(_read_trips(spark, sf_dir)), folder)
    return folder
