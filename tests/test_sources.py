"""Read and write round-trip tests for files, tables and topics."""

import gzip
import os
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from cupel.errors import MissingInputError, UsageError
from cupel.sources import folders, json_lines, synthetic
from cupel.sources.csv_files import (
    UNREADABLE_CELLS_COLUMN,
    CsvSource,
    read_csv,
    report_unreadable_cells,
    write_csv,
)
from cupel.sources.json_lines import read_lines, replay_feed
from cupel.sources.schemas import ORDER_FEED, ORDER_JSON, TOPIC_RECORDS
from cupel.sources.tables import (
    append_part,
    to_struct_type,
    create_dataframe,
    read_table,
    write_table,
)
from cupel.sources.topics import from_kafka_columns
from tests.odd_inputs import EDGE_CASE_STRINGS
from tests.support import assert_rows, session_settings


def test_create_dataframe_accepts_tuples_and_dicts_and_casts_ints_to_double(spark):
    rows = [("Oslo", 271), {"temp_k": 280.5, "city": "Rome"}, {"city": "Bern"}]
    df = create_dataframe(spark, rows, "city string, temp_k double")
    assert_rows(df, [("Oslo", 271.0), ("Rome", 280.5), ("Bern", None)])
    assert create_dataframe(spark, [], "city string").dtypes == [("city", "string")]


def test_csv_round_trip_preserves_edge_case_strings_in_any_column(spark, tmp_path):
    strings = [
        *EDGE_CASE_STRINGS,
        '"',
        '""',
        '",',
        "\r",
        "\n",
        "\t",
        '\0"',
        "\ufeffx",
        "x" * 200_000,
    ]
    rows = [(text, i, text) for i, text in enumerate(strings)] + [(None, None, None)]
    df = create_dataframe(spark, rows, "first string, number int, last string")
    write_csv(df, str(tmp_path))
    assert_rows(read_csv(spark, str(tmp_path), df.schema), rows)


@pytest.mark.parametrize("line_breaks", [False, True])
def test_large_csv_is_split_only_when_multiline_is_disabled(
    spark, tmp_path, line_breaks
):
    strings = [*EDGE_CASE_STRINGS, '"', '""', '",', "\r", '"\n"']
    strings = [text for text in strings if line_breaks or "\n" not in (text or "")]
    rows = [(text, i, text) for i, text in enumerate(strings * 20)] + [
        (None, None, None)
    ]
    source_df = create_dataframe(spark, rows, "first string, number int, last string")
    write_csv(source_df.coalesce(1), str(tmp_path))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        result_df = CsvSource(source_df.schema, line_breaks=line_breaks).read(
            spark, str(tmp_path)
        )
        assert_rows(result_df.drop(UNREADABLE_CELLS_COLUMN), rows)
        assert (
            result_df.select(spark_partition_id()).distinct().count() == 1
        ) == line_breaks


@pytest.mark.parametrize(
    ("header", "lines", "rows"),
    [
        (b"n,a\n", b"1,x\n   \n2,y\n", [("1", "x"), ("   ", None), ("2", "y")]),
        (b"n,a\r\n", b"1,a\rb\r\n", [("1", "a\rb")]),
        (b"n,b,a,c\n", b'1,5" mug,"two\nlines",7" pot\n', [("1", "two\nlines")]),
    ],
)
def test_csv_parsing_is_independent_of_file_size(spark, tmp_path, header, lines, rows):
    for copies in (1, 5_000):
        (tmp_path / "a.csv").write_bytes(header + lines * copies)
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            assert_rows(
                read_csv(spark, str(tmp_path), "n string, a string"), rows * copies
            )


def test_csv_columns_are_matched_by_header_name(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_bytes(
        b"\xef\xbb\xbfUnitPrice,Extra,Unnamed: 0,Name\r\n2.5,x,0,Ann\r\nfree,y,1,\r\n"
    )
    schema = "row_index int, name string, unit_price double, absent date"
    df = read_csv(spark, str(csv_path), schema, {"row_index": "Unnamed: 0"})
    assert df.dtypes == create_dataframe(spark, [], schema).dtypes
    assert_rows(df, [(0, "Ann", 2.5, None), (1, None, None, None)])


def test_csv_types_are_inferred_from_all_cells_of_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id,price,note,zip,open,day,at,void\n1,2,3,01234,true,2025-01-02,2025-01-02,\n2,,,,,,,\n"
    )
    (tmp_path / "b.csv").write_text("at,note,price\n2025-01-02 03:04:05,x,1.0E-4\n")
    df = read_csv(spark, str(tmp_path), None)
    expected_types = "bigint double string string boolean date timestamp_ntz string"
    assert [dtype for _, dtype in df.dtypes] == expected_types.split()
    assert_rows(
        df["id", "price", "note"], [(1, 2.0, "3"), (2, None, None), (None, 1e-4, "x")]
    )


def test_type_inference_handles_mixed_blank_and_duplicate_values(spark, tmp_path):
    # The invalid dates and times are synthetic test data.
    columns = [
        ("bigint", "+5", " -7 ", None),
        ("bigint", "1", "", "  "),
        ("double", "1", "2.5", "1e3"),
        ("boolean", "TRUE", "false", None),
        ("date", "2025-01-02", " ", None),
        ("timestamp_ntz", "2025-01-02", "2025-01-02T03:04", None),
        ("string", None, "", " "),
        ("string", "1", "007", None),
        ("string", "1", "2.5", "true"),
        ("string", "2.5", "true", None),
        ("string", "true", "2025-01-02", None),
        ("string", "2025", "2025-01-02", None),
        ("string", "2025-01-02", "2025-02-30", None),
        ("string", "2025-01-02 03:04", "2025-01-02 25:00", None),
    ]
    expected_types, *rows = zip(*columns)
    rows = [*rows, (None,) * len(expected_types)] * 2
    schema = ", ".join(f"column_{i} string" for i in range(len(expected_types)))
    write_csv(create_dataframe(spark, rows, schema), str(tmp_path))
    df = read_csv(spark, str(tmp_path), None)
    assert tuple(dtype for _, dtype in df.dtypes) == expected_types
    assert df.count() == len(rows)


@pytest.mark.parametrize(
    ("lines", "kinds"), [("", ["string", "string"]), ("1,x\n2\n", ["string", "bigint"])]
)
def test_type_inference_handles_partition_columns_and_header_only_files(
    spark, tmp_path, lines, kinds
):
    (tmp_path / "load=7").mkdir()
    (tmp_path / "load=7" / "a.csv").write_text("id,note\n" + lines)
    df = CsvSource("id int", keep_undeclared=True).read(spark, str(tmp_path))
    assert [dtype for _, dtype in df["note", "load"].dtypes] == kinds


@pytest.mark.parametrize("line_breaks", [False, True])
def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path, line_breaks):
    (tmp_path / "a [1].csv").write_text("low,high\n1,2\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"High,Low\r\n4,3\r\n"))
    (tmp_path / "c.csv").write_text("low\n5\n")
    (tmp_path / "d.csv").write_text("high\n6\n")
    (tmp_path / "e.csv").write_text("")
    source = CsvSource("low int, high int", required=["low"], line_breaks=line_breaks)
    df, rejected_files = source.read_acceptable(spark, str(tmp_path))
    assert_rows(df.drop(UNREADABLE_CELLS_COLUMN), [(1, 2), (3, 4), (5, None)])
    assert [(Path(file).name, missing) for file, missing in rejected_files.items()] == [
        ("d.csv", ["low"])
    ]
    with pytest.raises(UsageError, match="d.csv lacks low"):
        source.read(spark, str(tmp_path))
    with pytest.raises(UsageError, match="lacks other"):
        read_csv(spark, str(tmp_path), "other int")


def test_malformed_csv_cells_are_preserved_and_counted(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,miles\n17850.0,abc\n1.5,n/a\n, \n")
    df = CsvSource("id bigint, miles double").read(spark, str(tmp_path))
    assert_rows(
        df,
        [
            (17850, None, '{"miles":"abc"}'),
            (None, None, '{"id":"1.5","miles":"n/a"}'),
            (None,) * 3,
        ],
    )
    assert report_unreadable_cells(df, "a.csv") == {"id": 1, "miles": 2}


def test_lines_are_ordered_by_arrival_time_then_file_name_then_position(
    spark, tmp_path
):
    files = {
        "batch_10.json": ("c\nd\n", 100),
        "batch_9.json": ("b\n", 100),
        "z.json": ("a\n", 50),
    }
    for name, (text, mtime) in files.items():
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (mtime, mtime))
    lines = read_lines(spark, str(tmp_path)).orderBy("arrived_at", "line_id")
    assert [row.raw_line for row in lines.collect()] == list("abcd")


@pytest.mark.parametrize("slice_bytes", [100, 10**9])
def test_feed_replay_preserves_order_when_files_are_split(
    spark, tmp_path, monkeypatch, slice_bytes
):
    monkeypatch.setattr(json_lines, "_SLICE_BYTES", slice_bytes)
    feed = [
        (n * 37 % 1000, "f", datetime(2025, 2, 3 + n % 2, n % 3), str(n))
        for n in range(1000)
    ]
    replay_feed(create_dataframe(spark, feed, ORDER_FEED), str(tmp_path))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = (
            read_lines(spark, str(tmp_path)).orderBy("arrived_at", "line_id").collect()
        )
    sorted_feed = sorted(feed, key=lambda line: (line[2], line[0]))
    assert [row.raw_line for row in lines] == [line[3] for line in sorted_feed]


def test_round_trip_preserves_partition_values(spark, tmp_path):
    rows = [("007", 1), ("A/B, ü ", 2), ("50%=x", 3), (None, 4)]
    df = create_dataframe(spark, rows, "country string, id int")
    assert_rows(write_table(df, str(tmp_path), ["country"]), rows)
    assert len(list(tmp_path.glob("country=*/*.parquet"))) == 4
    assert_rows(write_table(df.filter("id = 1"), str(tmp_path), ["country"]), rows[:1])


def test_appending_same_partition_is_idempotent(spark, tmp_path):
    for run_id in ("first", "2025-02-10T00:00:00+00:00", "first"):
        append_part(spark.range(1), str(tmp_path), "run", run_id)
    assert_rows(
        spark.read.parquet(str(tmp_path)),
        [(0, "first"), (0, "2025-02-10T00:00:00+00:00")],
    )


def test_partially_written_table_is_treated_as_missing(spark, tmp_path):
    failing_df = spark.range(8).select(
        when(col("id") == 7, raise_error("lost")).cast("int")
    )
    with pytest.raises(Exception, match="lost"):
        write_table(failing_df.toDF("id"), str(tmp_path))
    with pytest.raises(MissingInputError):
        read_table(spark, str(tmp_path))


def test_scratch_folders_are_unique_and_created_in_shared_folder(spark):
    first = folders.create_scratch_folder(spark)
    second = folders.create_scratch_folder(spark)
    assert first != second
    assert Path(first).parent == Path(folders.get_shared_folder(spark))


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_kafka_rows_convert_to_topic_records_with_utc_timestamps(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        records = from_kafka_columns(
            spark.sql(
                "SELECT 3 AS `partition`, 7L AS `offset`, binary('{}') AS value,"
                " timestamp_seconds(1739145600) AS `timestamp`"
            )
        )
        assert records.dtypes == create_dataframe(spark, [], TOPIC_RECORDS).dtypes
        assert_rows(records, [(3, 7, datetime(2025, 2, 10), b"{}")])


def test_generated_orders_are_deterministic_and_within_range(spark):
    orders = synthetic.generate_orders(spark, 2000)
    assert orders.schema.simpleString() == to_struct_type(ORDER_JSON).simpleString()
    rows = orders.collect()
    assert [row.order_id for row in rows[4:6]] == ["ORD-0-4", "ORD-1-0"]
    assert {row.quantity for row in rows} == set(range(1, 11))
    assert {row.product for row in rows} == set(synthetic.PRODUCTS)
    assert all(
        10 <= row.price <= 500 and row.price == round(row.price, 2) for row in rows
    )
    assert rows == synthetic.generate_orders(spark, 2000).collect()
    assert rows != synthetic.generate_orders(spark, 2000, seed=1).collect()
