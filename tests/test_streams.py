"""Streaming tests for restarts, crash recovery and late-arriving data."""

import json
import os
import shutil
import threading
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from cupel.errors import LostCheckpointError
from cupel.session import STREAM_BATCH_BYTES
from cupel.sources.file_streams import stream_input
from cupel.sources.json_lines import stream_lines
from cupel.sources.versioned import VersionedTable
from cupel.streaming import order_gate, order_layers, orders, queries, runner, weather
from cupel.streaming.order_layers import OrderLayers
from cupel.streaming.runner import Pace
from cupel.streaming.sinks import ReplacedTable
from tests.odd_inputs import generate_edge_case_tables
from tests.statements import REFERENCE_SQL
from tests.support import (
    assert_matches_sql,
    assert_rows,
    session_settings,
    write_inputs,
)


@pytest.fixture
def send(spark, tmp_path):
    """Return a function that publishes Oslo readings to a topic and returns its stream.

    Each reading is a (timestamp, wind speed) tuple.
    """
    offsets = count()

    def publish(*readings: tuple[int, float]):
        defaults = {"city": "Oslo", "temp_k": 280, "humidity": 50, "weather": "fog"}
        payloads = [
            json.dumps({**defaults, "timestamp": t, "wind_speed": wind})
            for t, wind in readings
        ]
        records = [
            (0, next(offsets), datetime(2025, 2, 10), payload.encode())
            for payload in payloads
        ]
        sf_dir = write_inputs(tmp_path / "topic", weather_messages=records)
        return stream_input(spark, sf_dir, "weather_messages")

    return publish


def test_late_reading_merges_two_wind_sessions(send, tmp_path):
    def update_sessions(*readings):
        return weather.keep_wind_spells(send(*readings), str(tmp_path)).drop("city")

    isolated_session = (9000, 9000, 1, 6.0)
    assert_rows(
        update_sessions((0, 6), (300, 2), (600, 7), (1800, 8), (9000, 6)),
        [(0, 600, 2, 7.0), (1800, 1800, 1, 8.0), isolated_session],
    )
    assert_rows(
        update_sessions((1200, 6), (600, 9)), [(0, 1800, 4, 9.0), isolated_session]
    )
    assert_rows(
        update_sessions((-600, 6), (2401, 6)),
        [(-600, 1800, 5, 9.0), (2401, 2401, 1, 6.0), isolated_session],
    )


def test_window_stats_include_late_readings_and_ignore_duplicates(send, tmp_path):
    weather.keep_window_stats(send((10, 1), (10, 1), (90_000, 1)), str(tmp_path))
    windows = weather.keep_window_stats(send((10, 1), (599, 4)), str(tmp_path))
    assert_rows(
        windows.select("window_start", "reading_count", "max_wind_speed"),
        [(0, 2, 4.0), (90_000, 1, 1.0)],
    )


def test_older_reading_does_not_overwrite_latest(send, tmp_path):
    weather.keep_latest_by_city(send((600, 1)), str(tmp_path))
    latest_df = weather.keep_latest_by_city(send((599, 2)), str(tmp_path))
    assert_rows(latest_df.select("timestamp", "wind_speed"), [(600, 1.0)])


@pytest.mark.parametrize(
    "job",
    [weather.keep_latest_by_city, weather.ingest_messages, weather.split_by_quality],
)
def test_rejects_table_copied_without_checkpoint(send, tmp_path, job):
    for timestamp in (0, 1):
        job(send((timestamp, 1)), str(tmp_path / "old"))
    ignore_checkpoints = shutil.ignore_patterns("checkpoints")
    shutil.copytree(tmp_path / "old", tmp_path / "new", ignore=ignore_checkpoints)
    with pytest.raises(StreamingQueryException, match="checkpoint is older"):
        job(send((2, 1)), str(tmp_path / "new"))


def test_previous_snapshot_stays_readable_after_failed_overwrite(spark, tmp_path):
    table = ReplacedTable(spark, str(tmp_path), "id bigint")
    assert table.read().count() == 0
    for batch_id in range(4):
        table.replace(spark.range(batch_id), batch_id)
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(1).selectExpr("bigint(raise_error('disk full')) AS id"), 4
        )
    assert table.read().count() == 3
    with pytest.raises(LostCheckpointError):
        table.replace(spark.range(1), 0)


def test_quarantine_preserves_raw_payload_and_every_batch_is_audited(
    spark, send, tmp_path
):
    for readings in ([(0, 1), (1, 200)], [(2, 1)]):
        weather.split_by_quality(send(*readings), str(tmp_path))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert [json.loads(row.value)["wind_speed"] for row in quarantined] == [200]
    assert_rows(
        spark.read.parquet(str(tmp_path / "audit")).select(
            "batch_id", "reason", "record_count"
        ),
        [(0, None, 1), (0, "out_of_range", 1), (1, None, 1)],
    )


def test_batch_written_but_not_checkpointed_is_replayed_once(send, tmp_path):
    written_batch_ids = []

    def crash_on_second_batch(batch_id: int) -> None:
        written_batch_ids.append(batch_id)
        if written_batch_ids == [0, 1]:
            raise OSError("power cut")

    def ingest(*readings):
        return weather.ingest_messages(
            send(*readings), str(tmp_path), after_batch=crash_on_second_batch
        )

    ingest((0, 1))
    with pytest.raises(StreamingQueryException, match="power cut"):
        ingest((1, 1))
    assert_rows(ingest((2, 1)).select("timestamp"), [(0,), (1,), (2,)])
    assert written_batch_ids == [0, 1, 1, 2]


def test_crash_recovery_query_replays_one_of_several_batches(spark, small, monkeypatch):
    original_append_batch = weather.append_batch
    written_batch_ids = []

    def record_and_append(tables, batch_id: int) -> None:
        written_batch_ids.append(batch_id)
        original_append_batch(tables, batch_id)

    monkeypatch.setattr(weather, "append_batch", record_and_append)
    queries.weather_stream_crash_recovery(spark, small)
    assert written_batch_ids[:4] == [0, 0, 1, 2]


@pytest.mark.parametrize(
    "query",
    [
        queries.weather_stream_window_stats,
        queries.weather_stream_wind_spells,
        queries.weather_stream_latest_by_city,
        queries.trips_stream_district_hours,
        queries.customers_stream_merge,
        queries.orders_stream_lakehouse,
    ],
    ids=lambda query: query.__name__,
)
def test_recovers_from_crashes_before_and_after_commit(
    spark, tmp_path, monkeypatch, query
):
    sf_dir = write_inputs(tmp_path / "tables", files=3, **generate_edge_case_tables())
    original_commit = VersionedTable.commit
    crash_points = ["after", "before"]

    def crashing_commit(table, version, *changes) -> None:
        crash_point = crash_points.pop() if version == 2 and crash_points else None
        if crash_point != "before":
            original_commit(table, version, *changes)
        if crash_point:
            raise OSError("power cut")

    monkeypatch.setattr(VersionedTable, "commit", crashing_commit)
    with session_settings(spark, {STREAM_BATCH_BYTES: "1"}):
        while crash_points:
            with pytest.raises(StreamingQueryException, match="power cut"):
                query(spark, sf_dir, str(tmp_path))
        assert_matches_sql(
            query(spark, sf_dir, str(tmp_path)), sf_dir, REFERENCE_SQL[query]
        )


@pytest.mark.parametrize(
    ("query", "owner", "step"),
    [
        (queries.orders_stream_lakehouse, VersionedTable, "accumulate"),
        (queries.orders_stream_product_totals, ReplacedTable, "replace"),
        (queries.orders_stream_quality_gate, order_gate, "append_batch"),
        (queries.weather_stream_quality_split, weather, "append_batch"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_recovers_from_crash_after_partial_batch_write(
    spark, odd_rows, monkeypatch, query, owner, step
):
    original_write = getattr(owner, step)
    call_counter = count(1)
    original_run_streams = runner.run_streams

    def write_then_crash_once(*args):
        result = original_write(*args)
        if next(call_counter) == 2:
            raise OSError("power cut")
        return result

    def run_and_restart(*args) -> None:
        with pytest.raises(StreamingQueryException, match="power cut"):
            original_run_streams(*args)
        original_run_streams(*args)

    monkeypatch.setattr(owner, step, write_then_crash_once)
    for module in (order_gate, order_layers, orders, weather):
        monkeypatch.setattr(module, "run_streams", run_and_restart)
    with session_settings(spark, {STREAM_BATCH_BYTES: "1"}):
        assert_matches_sql(query(spark, odd_rows), odd_rows, REFERENCE_SQL[query])


def test_orders_are_deduplicated_regardless_of_lateness(spark, tmp_path):
    def ingest_to_gold(day: date, *order_quantities: tuple[str, int]):
        lines = [
            json.dumps({"order_id": order_id, "quantity": qty, "price": 2})
            for order_id, qty in order_quantities
        ]
        arrived_at = datetime(day.year, day.month, day.day)
        feed = [
            (line_id, "file", arrived_at, line) for line_id, line in enumerate(lines)
        ]
        stream = stream_input(
            spark, write_inputs(tmp_path / "in", order_feed=feed), "order_feed"
        )
        return order_layers.stream_order_layers(stream, str(tmp_path)).drop("country")

    early, late = date(2025, 2, 3), date(2031, 1, 1)
    ingest_to_gold(early, ("a", 1), ("a", 7), ("b", 0))
    ingest_to_gold(early, ("c", 2))
    assert_rows(
        ingest_to_gold(late, ("a", 9), ("b", 9), ("d", 5)),
        [(early, 2, 6.0), (late, 1, 10.0)],
    )
    assert spark.read.parquet(str(tmp_path / "bronze")).count() == 7
    assert_rows(
        OrderLayers(spark, str(tmp_path)).silver.read().select("order_id"), zip("acd")
    )

    earliest = date(2025, 2, 1)
    assert_rows(
        ingest_to_gold(earliest, ("d", 0), ("b", 4)),
        [(earliest, 1, 8.0), (early, 2, 6.0)],
    )
    assert_rows(
        OrderLayers(spark, str(tmp_path)).silver.read().select("order_id"), zip("abc")
    )


def test_layers_process_landing_directory_in_file_and_line_order(spark, tmp_path):
    def ingest_file(name: str, mtime: int, *order_quantities: tuple[str, int]):
        lines = [
            json.dumps({"order_id": order_id, "quantity": qty, "price": 1})
            for order_id, qty in order_quantities
        ]
        (landing_dir / name).write_text("\n".join(lines))
        os.utime(landing_dir / name, (mtime, mtime))
        gold_df = order_layers.stream_order_layers_from_files(
            spark, str(landing_dir), str(tmp_path)
        )
        return gold_df.select("order_count", "total_revenue")

    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    assert_rows(
        ingest_file("batch_10.json", 100, ("a", 5), ("a", 1), ("b", 20)), [(2, 25.0)]
    )
    assert_rows(ingest_file("batch_1.json", 200, ("a", 9)), [(2, 25.0)])
    assert_rows(ingest_file("batch_9.json", 100, ("b", 30)), [(2, 35.0)])


def test_order_backlog_runs_in_multiple_batches_without_state_store(
    spark, odd_rows, tmp_path
):
    with session_settings(spark, {STREAM_BATCH_BYTES: "1"}):
        queries.orders_stream_lakehouse(spark, odd_rows, str(tmp_path))
    assert len(list(tmp_path.glob("*/bronze/batch_id=*"))) == 3
    assert not list(tmp_path.rglob("state"))


def test_processing_time_stream_ingests_new_files_then_stops(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()
    (tmp_path / "late.json").write_text(
        '{"product": "Lamp", "quantity": 3, "price": 2}\n'
    )
    threading.Timer(
        1, (tmp_path / "late.json").rename, [landing_dir / "late.json"]
    ).start()
    ingested_df = orders.ingest_orders(
        stream_lines(spark, str(landing_dir)), str(tmp_path), Pace(0.2, 8)
    )
    assert_rows(ingested_df.select("product", "total_amount"), [("Lamp", 6.0)])
    assert spark.streams.active == []
