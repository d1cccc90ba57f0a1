"""Test that approximate results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pyarrow.parquet as pq

from cupel.plans.retail import sql as retail_sql
from cupel.plans.retail.queries import retail_distinct_customers
from cupel.plans.retail.transforms import estimate_distinct_customers
from cupel.plans.trips import sql as trips_sql
from cupel.plans.trips.queries import trips_fare_quantiles, trips_sampled_gate_estimate
from tests.support import connect_duckdb, session_settings


def test_quantiles_are_observed_values_within_rank_tolerance(spark, any_tables):
    amounts_by_hour = dict(
        connect_duckdb(any_tables)
        .sql(
            f"SELECT hour_of_day, list_sort(list(total_amount)) FROM ({trips_sql.SILVER})"
            " WHERE total_amount IS NOT NULL GROUP BY ALL"
        )
        .fetchall()
    )
    hourly_quantiles = trips_fare_quantiles(spark, any_tables).collect()
    assert sorted(row.hour_of_day for row in hourly_quantiles) == sorted(
        amounts_by_hour
    )
    for row in hourly_quantiles:
        amounts = amounts_by_hour[row.hour_of_day]
        assert row.trip_count == len(amounts)
        for probability, quantile in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert quantile in amounts
            assert bisect_left(amounts, quantile) / len(amounts) <= probability + 0.001
            assert bisect_right(amounts, quantile) / len(amounts) >= probability - 0.001


def test_distinct_customer_count_is_within_five_percent_at_every_grain(
    spark, any_tables
):
    exact = (
        connect_duckdb(any_tables).sql(retail_sql.EXACT_DISTINCT_CUSTOMERS).fetchall()
    )
    estimates = {
        row[:4]: row[4]
        for row in retail_distinct_customers(spark, any_tables).collect()
    }
    assert estimates.keys() == {row[:4] for row in exact}
    assert all(
        abs(estimates[row[:4]] - row[4]) <= max(2, 0.05 * row[4]) for row in exact
    )


def test_customers_are_counted_once_across_months_at_high_cardinality(spark):
    clean_df = spark.range(600_000).selectExpr(
        "id % 200003 AS customer_id",
        "string(id % 2) AS country",
        "make_timestamp_ntz(2024, 1 + id % 3, 1, 0, 0, 0) AS invoice_time",
    )
    overall = estimate_distinct_customers(clean_df).filter("grain = 'all'").first()
    assert abs(overall.approx_customers / 200_003 - 1) <= 0.05


def test_ten_percent_sample_is_reproducible_and_estimates_failure_rate(spark, medium):
    [(total_rows, valid_rows)] = (
        connect_duckdb(medium)
        .sql(
            f"SELECT (SELECT count(*) FROM taxi_trips), count(*) FROM ({trips_sql.SILVER})"
        )
        .fetchall()
    )
    true_rate = 1 - valid_rows / total_rows
    size, bad_rows, estimate = sample_stats = trips_sampled_gate_estimate(
        spark, medium
    ).first()
    assert abs(size - total_rows / 10) <= 1.5 * math.sqrt(total_rows)
    assert estimate == bad_rows / size
    assert (
        abs(estimate - true_rate)
        <= 5 * math.sqrt(true_rate * (1 - true_rate) / size) + 3 / size
    )
    assert sample_stats == trips_sampled_gate_estimate(spark, medium).first()
    assert sample_stats != trips_sampled_gate_estimate(spark, medium, seed=1).first()


def test_seeded_sample_is_independent_of_input_partitioning(spark, medium, tmp_path):
    trips = pq.read_table(f"{medium}/taxi_trips.parquet")
    pq.write_table(trips, tmp_path / "taxi_trips.parquet", row_group_size=1000)
    baseline = trips_sampled_gate_estimate(spark, str(tmp_path)).first()
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        assert trips_sampled_gate_estimate(spark, str(tmp_path)).first() == baseline


def test_empty_sample_has_null_failure_rate(spark, no_rows):
    assert tuple(trips_sampled_gate_estimate(spark, no_rows).first()) == (0, 0, None)
