"""Test column expressions against hand-computed expected values."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from cupel.functions import cells, temperature, text, times
from cupel.sources.tables import create_dataframe
from tests.support import session_settings


@pytest.fixture
def check(spark):
    def assert_outputs(column_func, dtype: str, expected: dict) -> None:
        input_df = create_dataframe(
            spark, [(value,) for value in expected], f"value {dtype}"
        )
        assert (
            dict(input_df.select("value", column_func(col("value"))).collect())
            == expected
        )

    return assert_outputs


def test_celsius_rounds_half_away_from_zero(check):
    expected = {
        273.1: -0.1,
        273.2: 0.1,
        29.6: -243.6,
        300.0: 26.9,
        1e30: 1e30,
        None: None,
    }
    check(temperature.celsius_rounded, "double", expected)


def test_celsius_is_formatted_with_one_decimal_and_no_negative_zero(check):
    expected = {273.14: "0.0", 283.15: "10.0", 0.0: "-273.2", 1e21: f"{10**21}.0"}
    check(temperature.celsius_text, "double", expected)


def test_numbers_are_formatted_in_plain_decimal_notation(check):
    expected = {
        4.0: "4",
        6.12: "6.12",
        -0.0: "0",
        1e7: "10000000",
        2.5e-7: "0.00000025",
    }
    check(text.plain_number, "double", {**expected, 0.1 + 0.2: "0.30000000000000004"})


def test_padding_counts_code_points_and_never_truncates(check):
    check(
        lambda city: text.pad_right(city, 4),
        "string",
        {"🎵é": "🎵é  ", "Lisbon": "Lisbon"},
    )


def test_case_mapping_supports_full_unicode(check):
    check(
        text.upper_case, "string", {" straße ié": " STRASSE IÉ", "ёж": "ЁЖ", None: None}
    )
    check(text.lower_case, "string", {"IÉ Ж": "ié ж"})


def test_only_plain_positive_decimals_are_valid_amounts(check):
    valid = dict.fromkeys(["1", " 0.5 ", "000000007", "999999999.999"], True)
    invalid = dict.fromkeys(
        [None, "", "0", "-1", "+1", "1.", ".5", "1e3", "1\n", "1234567890"], False
    )
    check(cells.is_positive_amount, "string", valid | invalid)


def test_timestamp_parsing_requires_valid_format_and_datetime(check):
    valid = {
        "3/7/2024 9:05": datetime(2024, 3, 7, 9, 5),
        " 02/29/2024 00:00": datetime(2024, 2, 29),
    }
    invalid = [
        "2/29/2023 9:00",
        "13/1/2024 9:00",
        "1/1/2024 24:00",
        "1/1/24 9:00",
        "1/1/2024 9:5",
    ]
    check(cells.as_time, "string", valid | dict.fromkeys(invalid))


def test_infers_one_type_per_cell(check):
    expected = {
        " ": "missing",
        "-12": "integer",
        "1.50": "decimal",
        "1/1/2024 0:00": "time",
    }
    check(
        cells.cell_kind,
        "string",
        {**expected, "1" * 19: "other", "2/30/2024 0:00": "other"},
    )


def test_timestamps_are_floored_to_window_start(check):
    check(
        lambda ts: times.floor_seconds(ts, 600),
        "bigint",
        {0: 0, 599: 0, 600: 600, -1: -600},
    )


def test_daylight_saving_time_does_not_affect_duration_or_hour_truncation(spark):
    start = datetime(2025, 3, 9, 2, 30)
    end = datetime(2025, 3, 9, 3, 15, 30)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        trip_df = create_dataframe(
            spark, [(start, end)], "start timestamp_ntz, end timestamp_ntz"
        )
        actual = trip_df.select(
            times.minutes_between("start", "end"), times.start_of_hour("start")
        )
        assert tuple(actual.first()) == (45.5, datetime(2025, 3, 9, 2))
