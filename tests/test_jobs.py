"""Tests for the persisted output of batch jobs, including aborted runs, failures and reruns."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import to_date

from cupel.errors import (
    MissingInputError,
    QualityGateError,
    UnknownLayerError,
    UsageError,
)
from cupel.plans.customers import sql as customers_sql
from cupel.plans.customers.merging import CustomerTable
from cupel.plans.customers.queries import customers_merge_upsert
from cupel.plans.employees.queries import employees_above_average
from cupel.plans.layers import LAYERS
from cupel.plans.orders.incremental import (
    merge_new_days,
    open_orders_table,
    read_rejected_lines,
)
from cupel.plans.orders.job import OrdersJob
from cupel.plans.retail.job import publish_top_customers
from cupel.plans.tracks.job import TracksJob
from cupel.plans.trips.backfill import load_trips
from cupel.plans.trips.changing_exports import load_exports
from cupel.plans.trips.job import TripsJob
from cupel.plans.weather import sql as weather_sql
from cupel.plans.weather.messages import MESSAGE_COLUMNS, publish_responses
from cupel.plans.weather.queries import weather_lakehouse, weather_publish_messages
from cupel.quality import AuditLog
from cupel.sources import folders, schemas
from cupel.sources.tables import create_dataframe, input_path, read_input
from cupel.sources.topics import FolderTopic
from cupel.sources.versioned import VersionedTable
from tests.odd_inputs import generate_edge_case_tables
from tests.support import assert_matches_sql, assert_rows, write_inputs

TRIPS_CSV = """\
VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,\
fare_amount,total_amount
2,2016-01-03 23:50:00,2016-01-04 00:05:30,,2.5,12,14.5
1,2016-01-04 07:00:00,2016-01-04 12:00:00,1,30,100,120
1,2016-01-04 07:10:00,2016-01-04 07:20:00,2.0,1,7,8
1,2016-01-04 08:00:00,2016-01-04 08:10:00,0.0,1,7,8
"""


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


def read_rows_in_file_order(directory: Path) -> list[dict]:
    files = sorted(directory.glob("*.parquet"))
    return [row for file in files for row in pq.read_table(file).to_pylist()]


def make_order_json(order_id: str, quantity: int, country: str | None = "UK") -> str:
    order = {"order_id": order_id, "product": "Lamp", "quantity": quantity, "price": 2}
    return json.dumps({**order, "country": country})


@pytest.fixture
def trips_job(spark, tmp_path):
    source = tmp_path / "trips.csv"
    source.write_text(TRIPS_CSV)
    return lambda threshold: TripsJob(
        spark, str(tmp_path / "lake"), str(source), threshold
    )


def test_trips_job_accepts_export_with_different_schema(trips_job):
    job = trips_job(0.25)
    job.run()
    assert job.read("bronze").select("ingested_at").distinct().count() == 1
    assert_rows(job.read("daily_income"), [(7, 128.0, 2), (23, 14.5, 1)])
    assert_rows(job.read("avg_distance"), [(1, 2.5, None), (2, 15.5, None)])
    assert_rows(
        job.read("silver").select("trip_duration_min"), [(15.5,), (300.0,), (10.0,)]
    )
    assert_rows(job.read("top_10_income").select("VendorID"), zip([2, 1, 1]))


def test_trips_job_fails_on_missing_required_column(trips_job, tmp_path):
    (tmp_path / "trips.csv").write_text(TRIPS_CSV.replace("total_amount", "sum"))
    with pytest.raises(UsageError, match="lacks total_amount"):
        trips_job(1).run()
    assert not (tmp_path / "lake").exists()


def test_load_exports_merges_schemas_and_rejects_files_missing_required_columns(
    spark, tmp_path
):
    landing_dir = tmp_path / "drop"
    lake_dir = str(tmp_path / "lake")
    landing_dir.mkdir()
    (landing_dir / "old.csv").write_text(TRIPS_CSV)
    (landing_dir / "new.csv").write_text(
        TRIPS_CSV.replace("VendorID", "fee").replace("\n2,", "\n2.5,")
    )
    (landing_dir / "bad.csv").write_text(TRIPS_CSV.replace("total_amount", "sum"))
    for _ in range(2):
        silver_df = load_exports(spark, str(landing_dir), lake_dir)
        expected = [
            (2, None),
            (1, None),
            (1, None),
            (None, 2.5),
            (None, 1.0),
            (None, 1.0),
        ]
        assert_rows(silver_df["VendorID", "fee"], expected)
    assert "sum" not in silver_df.columns
    assert (
        silver_df.first().ingested_at
        == spark.read.parquet(f"{lake_dir}/bronze").first().ingested_at
    )
    [(file, missing_columns)] = spark.read.parquet(
        f"{lake_dir}/refused_files"
    ).collect()
    assert (Path(file).name, missing_columns) == ("bad.csv", ["total_amount"])


def test_trips_job_logs_unparseable_values_and_can_keep_ingested_at(
    spark, tmp_path, caplog
):
    (tmp_path / "trips.csv").write_text(TRIPS_CSV.replace(",30,", ",abc,"))
    job = TripsJob(
        spark, str(tmp_path), str(tmp_path / "trips.csv"), 1, keep_ingested_at=True
    )
    job.run()
    assert "1 cells of trip_distance can't be read" in caplog.text
    ingested_at = job.read("bronze").first().ingested_at
    assert_rows(job.read("silver").select("ingested_at").distinct(), [(ingested_at,)])


def test_tracks_job_accepts_unnamed_index_and_keeps_extra_columns(spark, tmp_path):
    (tmp_path / "tracks.csv").write_text(
        ",artist_name,track_id,popularity,year,genre,Tempo (b.p.m.),duration_ms,"
        "danceability,energy,valence\n"
        "7,Ana,a,20,2001,pop,99.5,60000,0,0,0\n"
        "3,Ana,a,10,2000,pop,120,90000.5,1,1,1\n"
    )
    job = TracksJob(spark, str(tmp_path), str(tmp_path / "tracks.csv"))
    job.run()
    silver_df = job.read("silver").select(
        "track_id", "popularity", "Tempo_b_p_m_", "duration_min"
    )
    assert_rows(silver_df, [("a", 10, 120.0, 1.5)])


def test_partition_column_is_discovered_from_directory_name(spark, tmp_path):
    partition_dir = tmp_path / "landing" / "file_date=2016-01-04"
    partition_dir.mkdir(parents=True)
    (partition_dir / "trips.csv").write_text(TRIPS_CSV)
    job = TripsJob(spark, str(tmp_path), str(partition_dir.parent))
    job.run("bronze")
    assert_rows(
        job.read("bronze").groupBy("file_date").count(), [(date(2016, 1, 4), 4)]
    )


def test_quality_gate_failure_is_audited_and_leaves_silver_and_gold_unchanged(
    trips_job, tmp_path
):
    def get_silver_and_gold_mtimes() -> list[dict]:
        return [
            get_file_mtimes(tmp_path / "lake" / "trips" / layer)
            for layer in ("silver", "gold")
        ]

    trips_job(0.25).run()
    mtimes_before = get_silver_and_gold_mtimes()
    strict_job = trips_job(0.05)
    with pytest.raises(QualityGateError):
        strict_job.run()
    assert get_silver_and_gold_mtimes() == mtimes_before
    assert_rows(
        strict_job.gate.audit_log.read().groupBy("stopped").count(),
        [(False, 8), (True, 8)],
    )
    assert_rows(strict_job.run_and_count(), [("bronze", 4, 150.5), ("audit", 8, 1.0)])


def test_full_run_audit_matches_per_layer_audit_without_scanning_bronze(
    spark, any_tables, tmp_path, monkeypatch
):
    original_append = AuditLog.append
    scans_files_by_run = {}

    def spy_append(audit_log, findings, run_id, by):
        scans_files_by_run[run_id] = bool(findings.inputFiles())
        return original_append(audit_log, findings, run_id, by)

    monkeypatch.setattr(AuditLog, "append", spy_append)
    job = TripsJob(spark, str(tmp_path), input_path(any_tables, "taxi_trips"), 1)
    job.run(run_id="whole")
    for layer in LAYERS:
        job.run(layer, "layered")
    assert scans_files_by_run == {"whole": False, "layered": True}
    metadata_columns = ("run_key", "run_at", "checked_at")
    full_df, layered_df = (
        job.gate.audit_log.read(run_id).drop(*metadata_columns)
        for run_id in scans_files_by_run
    )
    assert (full_df.schema, full_df.collect()) == (
        layered_df.schema,
        layered_df.collect(),
    )


def test_quality_gate_does_not_use_stale_bronze_counts(trips_job, tmp_path):
    def write_source(*lines: str) -> None:
        (tmp_path / "trips.csv").write_text("\n".join(lines))

    header, valid_line, *_, invalid_line = TRIPS_CSV.splitlines()
    job = trips_job(0.25)
    write_source(header, invalid_line, invalid_line)
    with pytest.raises(QualityGateError, match="2 of 2 rows"):
        job.run(run_id="bad")
    write_source(header, valid_line)
    trips_job(0.25).run("bronze")
    job.run("silver", "mended")
    write_source(header)
    job.run(run_id="no rows")
    write_source()
    job.run(run_id="no header")
    assert_rows(
        job.gate.audit_log.read()["run_id", "total_rows", "failed_rows"].distinct(),
        [("bad", 2, 2), ("mended", 1, 0), ("no rows", 0, 0), ("no header", 0, 0)],
    )


def test_unknown_layer_or_missing_input_writes_nothing(spark, trips_job, tmp_path):
    with pytest.raises(UnknownLayerError):
        trips_job(1).run("Gold")
    for layer in ("silver", "gold"):
        with pytest.raises(MissingInputError):
            trips_job(1).run(layer)
    for source in (None, str(tmp_path / "absent.csv")):
        with pytest.raises(MissingInputError):
            TripsJob(spark, str(tmp_path / "lake"), source).run()
    assert not (tmp_path / "lake").exists()


def test_orders_job_keeps_first_line_per_order_and_overwrites_on_rerun(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    lines = [make_order_json("a", 1), make_order_json("b", 0), "", "cut {"]
    lines += [make_order_json("a", 9), make_order_json("b", 9)]
    (landing_dir / "batch_0.json").write_text("\n".join(lines))
    job = OrdersJob(spark, str(tmp_path), str(landing_dir))
    for _ in range(2):
        job.run()
        assert job.count("bronze") == 5
        assert_rows(job.read("silver").select("order_id", "total_amount"), [("a", 2.0)])
        assert_rows(job.read("top_products"), [("Lamp", 2.0)])


def test_weather_comparisons_are_written_sorted(spark, small, tmp_path):
    weather_lakehouse(spark, small, str(tmp_path))
    for table, measure in (
        ("temp_comparison", "temperature_c"),
        ("wind_comparison", "wind_speed"),
    ):
        rows = read_rows_in_file_order(tmp_path / "weather" / "gold" / table)
        assert list(rows[0]) == ["poll_id", "city", measure, "weather"]
        sort_keys = [(row["poll_id"], -row[measure]) for row in rows]
        assert sort_keys == sorted(sort_keys)


def test_employees_are_written_in_descending_salary_order(spark, tmp_path):
    employees = [
        (1, "Ida", "IT", 60),
        (2, "Strauß", "HR", 90),
        (3, None, None, 70),
        (4, "Bo", "IT", 0),
    ]
    employees_above_average(
        spark, write_inputs(tmp_path, employees=employees), str(tmp_path)
    )
    stored_rows = read_rows_in_file_order(tmp_path / "employees_above_average")
    assert [row["name_upper"] for row in stored_rows] == ["STRAUSS", None, "IDA"]


def test_retail_job_partitions_output_by_country(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        '1,A,"Mug, blue",2,12/1/2010 8:26,2.5,17,France\n'
        "2,A,Mug,1,2/1/2011 8:26,3,17.0,Spain\n"
        "3,A,Mug,n/a,2/1/2011 8:26,3,17,Italy\n"
        "4,A,Mug,1,2/1/2011 8:26,7,18,Italy\n"
    )
    stored_df = publish_top_customers(
        spark, str(tmp_path / "lines.csv"), str(tmp_path), count=1
    )
    assert_rows(
        stored_df.select("country", "cumulative_sum"), [("France", 5.0), ("Spain", 8.0)]
    )
    assert len(list(tmp_path.glob("top_customers/country=*"))) == 2


def make_trips_df(spark, *days: int):
    pickup_times = [datetime(2025, 1, day, 9) for day in days]
    rows = [
        {
            "tpep_pickup_datetime": pickup_time,
            "tpep_dropoff_datetime": pickup_time + timedelta(minutes=5),
            "total_amount": 10.0,
        }
        for pickup_time in pickup_times
    ]
    return create_dataframe(spark, rows, schemas.TAXI_TRIPS)


def test_backfill_writes_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    load_trips(make_trips_df(spark, 1, 2), str(tmp_path), 1)
    unaffected_mtimes = {
        file: mtime
        for file, mtime in get_file_mtimes(tmp_path).items()
        if "01-01" in str(file)
    }
    for _ in range(2):
        assert_rows(
            load_trips(make_trips_df(spark, 2, 2, 3), str(tmp_path), 2),
            [
                (date(2025, 1, 1), 1, 10.0, 1, 1),
                (date(2025, 1, 2), 3, 30.0, 2, 2),
                (date(2025, 1, 3), 1, 10.0, 1, 2),
            ],
        )
    assert (
        unaffected_mtimes
        and unaffected_mtimes.items() <= get_file_mtimes(tmp_path).items()
    )
    assert spark.read.parquet(str(tmp_path / "silver")).count() == 5


def test_retry_after_partial_load_does_not_duplicate_trips(
    spark, tmp_path, monkeypatch
):
    def crash(*_) -> None:
        raise OSError("power cut")

    load_trips(make_trips_df(spark, 1), str(tmp_path), 1)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="power cut"):
        patched.setattr(VersionedTable, "accumulate", crash)
        load_trips(make_trips_df(spark, 1, 1), str(tmp_path), 3)
    summary_df = load_trips(make_trips_df(spark, 1, 1), str(tmp_path), 3)
    assert_rows(summary_df, [(date(2025, 1, 1), 3, 30.0, 2, 3)])
    with pytest.raises(UsageError, match="too late"):
        load_trips(make_trips_df(spark, 1), str(tmp_path), 2)
    assert spark.read.parquet(str(tmp_path / "silver")).count() == 3


def test_incremental_order_load_skips_already_merged_days(spark, tmp_path):
    lines = [
        (3, make_order_json("a", 1)),
        (3, make_order_json("b", 1)),
        (4, make_order_json("a", 5, country=None)),
        (4, make_order_json("b", -1)),
    ]
    rows = [
        (n, "file", datetime(2025, 2, day), line) for n, (day, line) in enumerate(lines)
    ]
    feed_df = create_dataframe(spark, rows, schemas.ORDER_FEED)
    monday = date(2025, 2, 3)
    tuesday = date(2025, 2, 4)
    for input_df, expected_days in (
        (feed_df.filter("line_id < 2"), [monday]),
        (feed_df, [tuesday]),
        (feed_df, []),
    ):
        table = open_orders_table(spark, str(tmp_path))
        assert merge_new_days(table, input_df) == expected_days
    assert_rows(
        table.read().select(
            "order_id", "quantity", "country", "first_load", "last_load"
        ),
        [("a", 5, None, monday, tuesday), ("b", 1, "UK", monday, monday)],
    )
    assert_rows(
        read_rejected_lines(table).select("raw_line"), [(make_order_json("b", -1),)]
    )


def test_late_arriving_line_for_merged_day_raises_and_commits_nothing(spark, tmp_path):
    arrival_times = [
        datetime(2025, 2, 3, 9),
        datetime(2025, 2, 3, 18),
        datetime(2025, 2, 4),
    ]
    rows = [
        (n, "file", time, make_order_json("abc"[n], 1))
        for n, time in enumerate(arrival_times)
    ]
    table = open_orders_table(spark, str(tmp_path))
    merge_new_days(table, create_dataframe(spark, rows[:1], schemas.ORDER_FEED))
    for late_batch in (rows, rows[1:]):
        with pytest.raises(UsageError, match="2025-02-03 come too late"):
            merge_new_days(
                table, create_dataframe(spark, late_batch, schemas.ORDER_FEED)
            )
    assert table.versions == [20250203]


def test_catchup_load_produces_same_versions_as_daily_loads(spark, odd_rows, tmp_path):
    feed_df = read_input(spark, odd_rows, "order_feed")
    catchup_table, daily_table = (
        open_orders_table(spark, str(tmp_path / name)) for name in ("late", "daily")
    )
    for day in merge_new_days(catchup_table, feed_df):
        assert merge_new_days(
            daily_table, feed_df.filter(to_date("arrived_at") <= day)
        ) == [day]
        assert_rows(
            catchup_table.read(daily_table.versions[-1]), daily_table.read().collect()
        )
    assert_rows(
        read_rejected_lines(catchup_table), read_rejected_lines(daily_table).collect()
    )


def test_merge_interrupted_between_commits_resumes_with_same_history(
    spark, odd_rows, tmp_path, monkeypatch
):
    original_create_file = folders.create_file

    def crash_on_version_4(spark, path: str, text: str) -> None:
        if json.loads(text)["version"] == 4:
            raise OSError("power cut")
        original_create_file(spark, path, text)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="power cut"):
        patched.setattr(folders, "create_file", crash_on_version_4)
        customers_merge_upsert(spark, odd_rows, str(tmp_path))
    table = CustomerTable(spark, str(tmp_path / "customers"))
    assert table.versions == [0, 1, 2]
    snapshot_df = table.read().drop("last_batch")
    assert_matches_sql(snapshot_df, odd_rows, customers_sql.AS_OF_VERSION_3)

    table.merge(read_input(spark, odd_rows, "customer_updates"))
    assert_matches_sql(table.read(), odd_rows, customers_sql.MERGED)
    history_df = table.history().drop("committed_at")
    assert_matches_sql(history_df, odd_rows, customers_sql.TABLE_HISTORY)
    assert table.rejected().count() == sum(
        entry.rejected_rows for entry in history_df.collect()
    )


def test_customer_merge_is_idempotent_and_records_rejects_and_commit_times(
    spark, tmp_path
):
    sf_dir = write_inputs(
        tmp_path,
        shop_customers=[(1, "Ann", 2), (2, "Bo", 0)],
        customer_updates=[
            (9, 1, 1, None, None),
            (8, 1, 1, "Early", 1),
            (1, 2, None, "Lost", 1),
        ],
    )
    for _ in range(2):
        merged_df = customers_merge_upsert(spark, sf_dir, str(tmp_path))
        assert_rows(merged_df, [(1, None, None, 1), (2, "Bo", 0, 0)])
    table = CustomerTable(spark, str(tmp_path / "customers"))
    assert_rows(table.rejected().select("name", "version"), [("Lost", 2)])
    commits = table.history().orderBy("committed_at").collect()
    assert [entry.version_no for entry in commits] == [0, 1, 2]


def test_published_payload_matches_message_columns(spark, small, tmp_path):
    edge_case_dir = write_inputs(
        tmp_path, weather_responses=generate_edge_case_tables()["weather_responses"]
    )
    for sf_dir in (small, edge_case_dir):
        published_df = weather_publish_messages(spark, sf_dir)
        assert_matches_sql(
            published_df.drop("value"), sf_dir, weather_sql.PUBLISHED_FIELDS
        )
        for row in published_df.collect():
            payload = dict.fromkeys(MESSAGE_COLUMNS) | json.loads(
                row.value.decode("utf-8")
            )
            assert payload == {field: row[field] for field in MESSAGE_COLUMNS}


@pytest.mark.parametrize(
    ("bodies", "outcome"),
    [(['{"cod": "200"}', '{"cod": 404}', None], (1, 2)), ([], (0, 0))],
)
def test_publish_responses_returns_published_and_skipped_counts(
    spark, tmp_path, bodies, outcome
):
    responses_df = create_dataframe(
        spark, [{"body": body} for body in bodies], schemas.WEATHER_RESPONSES
    )
    assert publish_responses(responses_df, FolderTopic(str(tmp_path))) == outcome
