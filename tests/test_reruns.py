"""Tests for idempotent reruns, interrupted quarantine releases and cross-run reports."""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime

import pytest

from cupel.catalog import QUERIES
from cupel.errors import UsageError
from cupel.plans.audits.reports import report_on_jobs
from cupel.plans.trips.job import TripsJob
from cupel.plans.trips.quarantine import QuarantinedTrips
from cupel.plans.trips.queries import trips_quality_trend
from cupel.plans.trips.rules import (
    DROPOFF,
    GATE_RULES,
    PICKUP,
    ALLOW_ZERO_DISTANCE_RULES,
)
from cupel.quality import history, trend
from cupel.sources import folders, schemas
from cupel.sources.tables import create_dataframe
from tests.support import assert_rows, write_inputs

WRITING_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if "root" in inspect.signature(query).parameters
]


def make_trip(day: int = 1, **overrides) -> dict:
    timestamps = {
        PICKUP: datetime(2025, 1, day, 9),
        DROPOFF: datetime(2025, 1, day, 10),
    }
    return {
        "file_date": date(2025, 1, day),
        "total_amount": 10.0,
        **timestamps,
        **overrides,
    }


@pytest.fixture(scope="module")
def reruns(spark, small, tmp_path_factory) -> dict[str, Future]:
    def assert_idempotent(name: str, root: str) -> None:
        first_result = QUERIES[name](spark, small, root=root).collect()
        assert_rows(QUERIES[name](spark, small, root=root), first_result)

    roots = {name: str(tmp_path_factory.mktemp("root")) for name in WRITING_QUERY_NAMES}
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(assert_idempotent, name, root)
            for name, root in roots.items()
        }


@pytest.mark.parametrize("name", WRITING_QUERY_NAMES)
def test_rerun_on_same_root_is_idempotent(reruns, name):
    reruns[name].result()


def test_trend_includes_previous_runs_and_uses_latest_audit_per_day(spark, tmp_path):
    def run_trend(run_name: str, day: int, bad_count: int):
        trips = [make_trip(day, total_amount=-1.0)] * bad_count + [make_trip(day)] * (
            4 - bad_count
        )
        sf_dir = write_inputs(tmp_path / run_name, taxi_trips=trips)
        trend_df = trips_quality_trend(spark, sf_dir, str(tmp_path)).filter(
            "check_name = 'any_rule'"
        )
        return trend_df.selectExpr("day(file_date)", "bad_row_pct", "previous_pct")

    run_trend("first", 1, bad_count=1)
    assert_rows(run_trend("second", 2, bad_count=2), [(1, 25.0, None), (2, 50.0, 25.0)])
    assert_rows(run_trend("again", 1, bad_count=3), [(1, 75.0, None), (2, 50.0, 75.0)])


def test_gate_audit_history_preserves_run_order_on_retry(spark, tmp_path):
    assert report_on_jobs(spark, str(tmp_path), history).collect() == []
    gate = TripsJob(spark, str(tmp_path)).gate
    for run_id, bad_count in zip("edcbad", [2, 0, 4, 1, 10, 3]):
        trips = [make_trip(fare_amount=501.0)] * bad_count + [make_trip()] * (
            20 - bad_count
        )
        gate.record(create_dataframe(spark, trips, schemas.TAXI_TRIPS), run_id)

    def get_fare_report(report_fn):
        return report_on_jobs(spark, str(tmp_path), report_fn).filter(
            "check_name = 'extreme_fare'"
        )

    assert_rows(
        get_fare_report(history),
        [("trips", "extreme_fare", 5, 1, 4, 20, 50.0, 50.0, 12.5, 3)],
    )
    previous_pct_df = get_fare_report(trend)["run_key", "previous_pct"]
    assert_rows(previous_pct_df, zip("edcba", [None, 10.0, 15.0, 20.0, 5.0]))


def test_interrupted_or_repeated_release_moves_each_trip_exactly_once(
    spark, tmp_path, monkeypatch
):
    def crash(*_) -> None:
        raise OSError("power cut")

    flat_fare = make_trip(trip_distance=0.0)
    trips = [make_trip(), flat_fare, flat_fare, flat_fare | {"passenger_count": 0}, {}]
    tables = QuarantinedTrips(spark, str(tmp_path))
    tables.load(create_dataframe(spark, trips, schemas.TAXI_TRIPS), GATE_RULES)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(folders, "create_file", crash)
        tables.release(ALLOW_ZERO_DISTANCE_RULES)
    assert_rows(tables.hourly_account(), [(9, 1, 10.0, 0, 3), (None, 0, None, 0, 1)])
    for _ in range(2):
        tables.release(ALLOW_ZERO_DISTANCE_RULES)
        assert_rows(
            tables.hourly_account(), [(9, 3, 30.0, 2, 1), (None, 0, None, 0, 1)]
        )
    assert_rows(tables.silver().select("trip_duration_min"), [(60.0,)] * 3)
    assert_rows(
        tables.quarantine().select("failed_rules"),
        [("invalid_passenger_count",), ("null_pickup_datetime,null_dropoff_datetime",)],
    )
    with pytest.raises(UsageError, match="already holds"):
        tables.load(tables.silver(), GATE_RULES)
