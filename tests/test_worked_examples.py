"""Small test cases with expected results calculated by hand, independently of any SQL."""

import json
from datetime import datetime, timedelta

from cupel.plans.retail.queries import retail_line_reconciliation
from cupel.plans.shop.queries import shop_orphan_orders, shop_tier_revenue_restated
from cupel.plans.trips.queries import trips_rule_overlap
from cupel.plans.trips.rules import DROPOFF, PICKUP
from cupel.plans.weather.queries import (
    weather_bronze,
    weather_city_freshness,
    weather_feed_cross_check,
)
from cupel.streaming.queries import orders_stream_quality_gate
from tests.support import assert_rows, write_inputs

EPOCH = datetime(1970, 1, 1)


def make_message(offset: int, measured_at: int, sent_at: int = 0, **overrides) -> tuple:
    reading = {
        "city": "Oslo",
        "temp_k": 280,
        "humidity": 50,
        "wind_speed": 1,
        "weather": "fog",
    }
    value = json.dumps(reading | {"timestamp": measured_at} | overrides).encode()
    return 0, offset, EPOCH + timedelta(seconds=sent_at), value


def test_rule_overlap_groups_trips_by_failed_rules(spark, tmp_path):
    valid_trip = {
        PICKUP: datetime(2025, 1, 1, 9),
        DROPOFF: datetime(2025, 1, 1, 10),
        "total_amount": 5,
    }
    overrides = [
        {},
        {"trip_distance": 0.0},
        {"trip_distance": -1.0, "total_amount": None},
    ]
    overrides.append({"trip_distance": 0.0, "total_amount": -2.0})
    assert_rows(
        trips_rule_overlap(
            spark,
            write_inputs(tmp_path, taxi_trips=[valid_trip | o for o in overrides]),
        ),
        [
            ("zero_trip_distance", 2, 5.0),
            ("negative_total_amount,zero_trip_distance", 1, -2.0),
        ],
    )


def test_reconciliation_classifies_retail_lines(spark, tmp_path):
    rows = [
        ("2.9", " 1.5", 1),
        ("n/a", "1", 1),
        ("-1", "0", 1),
        ("3", "0", 1),
        ("1", "4", None),
    ]
    lines = [dict(zip(("quantity", "unit_price", "customer_id"), row)) for row in rows]
    sf_dir = write_inputs(tmp_path, retail_lines=lines)
    assert_rows(
        retail_line_reconciliation(spark, sf_dir).drop("country"),
        [
            ("clean", 1, 3.0),
            ("unreadable", 1, None),
            ("not_sold", 1, 0.0),
            ("not_charged", 1, 0.0),
            ("guest", 1, 4.0),
        ],
    )


def test_city_freshness_reports_gaps_and_latency(spark, tmp_path):
    messages = [
        make_message(1, 100, 130),
        make_message(2, 100, 900),
        make_message(3, 400, 410),
    ]
    messages += [make_message(4, 90_000, 90_070), make_message(5, 0, city="")]
    freshness_df = weather_city_freshness(
        spark, write_inputs(tmp_path, weather_messages=messages)
    )
    assert_rows(freshness_df, [("Oslo", 4, 3, 90_000, 89_600, 70)])


def test_orphan_orders_and_restated_tier_revenue(spark, tmp_path):
    sf_dir = write_inputs(
        tmp_path,
        shop_countries=[(1, "Aurelia")],
        shop_customers=[(1, "Ann", 0), (2, "Bo", 1)],
        customer_updates=[(1, 1, 1, "Ann", 1), (2, 1, 3, "Cy", 2)],
        shop_orders=[(1, 1, 1, 10.0), (2, 2, 1, 5.0), (3, 3, 1, 7.0), (4, 1, 9, 1.0)],
    )
    expected_orphans = [(3, 3, 1, 7.0, True, False), (4, 1, 9, 1.0, False, True)]
    assert_rows(shop_orphan_orders(spark, sf_dir), expected_orphans)
    assert_rows(
        shop_tier_revenue_restated(spark, sf_dir).drop("country_name"),
        [(0, 1, 10.0, 0, 0.0), (1, 1, 5.0, 2, 15.0), (2, 0, 0.0, 1, 7.0)],
    )


def test_cross_check_matches_nearest_message_within_ten_minutes(spark, tmp_path):
    def make_response(measured_at: int) -> tuple:
        body = {
            "name": "Oslo",
            "main": {"temp": 281.5, "humidity": 40},
            "wind": {"speed": 1},
        }
        body |= {"weather": [{"description": "fog"}], "dt": measured_at}
        return measured_at, 1, EPOCH, "Oslo", json.dumps(body)

    responses = map(make_response, [-701, -700, 400, 401, 1500, 1501])
    messages = [
        make_message(7, -100),
        make_message(3, 900),
        make_message(2, 900),
        make_message(1, 400, temp_k=1),
    ]
    sf_dir = write_inputs(
        tmp_path, weather_responses=responses, weather_messages=messages
    )
    cross_check_df = weather_feed_cross_check(spark, sf_dir)
    assert_rows(
        cross_check_df["dt", "message_offset"],
        [(-701, None), (-700, 7), (400, 7), (401, 2), (1500, 2), (1501, None)],
    )
    assert_rows(
        cross_check_df.filter("dt = 400"),
        [(400, "Oslo", 400, 0, 7, -100, 1.5, -10.0, 0.0)],
    )


def test_bronze_parses_description_despite_duplicate_unknown_json_keys(spark, tmp_path):
    body = '{"weather": [{"id": 1, "id": {"a": 1, "a": 2}, "description": "fog"}], "name": "Oslo"}'
    sf_dir = write_inputs(tmp_path, weather_responses=[{"body": body}])
    assert_rows(weather_bronze(spark, sf_dir)["city", "weather"], [("Oslo", "fog")])


def test_quality_gate_quarantines_file_only_above_error_threshold(spark, tmp_path):
    valid_line = '{"quantity": 2, "price": 1.5}'
    files = {
        "at 5%/ü+.json": [valid_line] * 19 + ["cut {", " "],
        "": [valid_line] * 18 + ["{}"],
        "blank": [""],
    }
    feed_rows = [
        (0, name, EPOCH, line) for name, lines in files.items() for line in lines
    ]
    assert_rows(
        orders_stream_quality_gate(spark, write_inputs(tmp_path, order_feed=feed_rows)),
        [
            ("at 5%/ü+.json", 20, 1, 5.0, False, 19, 57.0),
            ("", 19, 1, 5.2632, True, 0, 0.0),
        ],
    )
