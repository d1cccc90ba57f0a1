"""DuckDB reference queries for testing trip results, written independently of the Spark code."""

from cupel.quality.sql import (
    REPORT_FROM_COUNTS,
    ROUNDED_PERCENT,
    STATUS_AT_FIVE_PERCENT,
)

_DURATION_SECONDS = "date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)"
_RULES = {
    "negative_total_amount": "total_amount <= 0",
    "zero_trip_distance": "trip_distance <= 0",
    "invalid_passenger_count": "passenger_count <= 0",
    "negative_trip_duration": f"{_DURATION_SECONDS} <= 0",
    "null_pickup_datetime": "tpep_pickup_datetime IS NULL",
    "null_dropoff_datetime": "tpep_dropoff_datetime IS NULL",
    "extreme_trip_duration": f"{_DURATION_SECONDS} > 300 * 60",
    "extreme_fare": "fare_amount > 500",
}
_MEASURES = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)
_IS_BAD = f"coalesce({' OR '.join(_RULES.values())}, false)"
_RULE_COUNTS = ", ".join(
    f"count(*) FILTER ({predicate}) AS {name}" for name, predicate in _RULES.items()
)
_RULE_NAMES = ", ".join(
    f"CASE WHEN {predicate} THEN '{name}' END" for name, predicate in _RULES.items()
)

BRONZE = "SELECT * FROM taxi_trips"

SILVER = f"""
    SELECT *, {_DURATION_SECONDS} / 60 AS trip_duration_min,
           hour(tpep_pickup_datetime)::INT AS hour_of_day,
           dayofweek(tpep_pickup_datetime)::INT + 1 AS day_of_week
    FROM taxi_trips WHERE NOT {_IS_BAD}
"""

HOURLY_REVENUE = f"""
    SELECT hour_of_day, sum(total_amount) AS total_revenue, count(*) AS trip_count
    FROM ({SILVER}) GROUP BY ALL
"""

WEEKDAY_DISTANCE_TIP = f"""
    SELECT day_of_week, avg(trip_distance) AS avg_distance, avg(tip_amount) AS avg_tip
    FROM ({SILVER}) GROUP BY ALL
"""

MOST_EXPENSIVE = f"""
    SELECT * FROM ({SILVER})
    ORDER BY total_amount DESC NULLS LAST, {", ".join(f"{n} NULLS FIRST" for n in range(1, 13))}
    LIMIT 10
"""

QUALITY_AUDIT = f"""
    WITH counts AS (SELECT count(*) AS total_rows, {_RULE_COUNTS} FROM taxi_trips)
    {REPORT_FROM_COUNTS}
"""

EXTENDED_AUDIT = f"""
    WITH counts AS (
        SELECT count(*) AS total_rows,
            count(*) FILTER ({_DURATION_SECONDS} > 0 AND trip_distance::DECIMAL(30, 9) * 30 > {_DURATION_SECONDS})
                AS impossible_speed,
            count(*) FILTER (tip_amount > 0 AND payment_type <> 1) AS tip_without_card,
            count(*) FILTER (store_and_fwd_flag NOT IN ('Y', 'N')) AS invalid_store_and_fwd_flag,
            count(pickup_zone_id) - count(p.zone_id) AS unknown_pickup_zone,
            count(dropoff_zone_id) - count(d.zone_id) AS unknown_dropoff_zone
        FROM taxi_trips
        LEFT JOIN taxi_zones p ON p.zone_id = pickup_zone_id
        LEFT JOIN taxi_zones d ON d.zone_id = dropoff_zone_id
    )
    {REPORT_FROM_COUNTS}
"""

TIP_AUDIT = """
    WITH counts AS (
        SELECT count(*) AS total_rows,
            count(*) FILTER (tip_amount IS NULL OR tip_amount < 0) AS tip_missing_or_negative,
            count(*) FILTER (2 * tip_amount > fare_amount) AS tip_over_half_fare,
            count(*) FILTER (tip_amount IS NULL OR tip_amount < 0 OR 2 * tip_amount > fare_amount)
                AS tip_amount
        FROM taxi_trips
    )
    SELECT check_name, bad_row_count, 100 * bad_row_count / greatest(total_rows, 1) AS bad_row_pct,
           CASE WHEN bad_row_count = 0 THEN 'OK'
                WHEN 20 * bad_row_count < total_rows THEN 'WARN' ELSE 'FAIL' END AS status
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE bad_row_count)
"""

QUALITY_TREND = f"""
    WITH counts AS (
        SELECT file_date, count(*) AS total_rows, {_RULE_COUNTS},
               count(*) FILTER ({_IS_BAD}) AS any_rule
        FROM taxi_trips GROUP BY file_date
    ), audits AS (
        SELECT file_date, check_name, total_rows, bad_row_count,
               {ROUNDED_PERCENT}, {STATUS_AT_FIVE_PERCENT}
        FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (file_date, total_rows))
              INTO NAME check_name VALUE bad_row_count)
    )
    SELECT *, lag(bad_row_pct) OVER (PARTITION BY check_name ORDER BY file_date) AS previous_pct
    FROM audits
"""

QUARANTINE = f"""
    SELECT *, concat_ws(',', {_RULE_NAMES}) AS failed_rules FROM taxi_trips WHERE {_IS_BAD}
"""

HOURS_AFTER_RELEASE = f"""
    SELECT hour(tpep_pickup_datetime)::INT AS hour_of_day, count(*) FILTER (NOT held) AS trip_count,
           sum(total_amount) FILTER (NOT held) AS total_revenue,
           count(*) FILTER ({_IS_BAD} AND NOT held) AS released_rows,
           count(*) FILTER (held) AS quarantined_rows
    FROM (SELECT *, {_IS_BAD.replace("distance <= 0", "distance < 0")} AS held FROM taxi_trips)
    GROUP BY ALL
"""

RULE_OVERLAP = f"""
    SELECT failed_rules, count(*) AS trip_count, sum(total_amount) AS held_back_revenue
    FROM ({QUARANTINE}) GROUP BY ALL
"""

TABLE_TOTALS = f"""
    SELECT * FROM (
        SELECT 'bronze' AS table_name, count(*) AS row_count, sum(total_amount) AS control_total
        FROM taxi_trips
        UNION ALL SELECT 'audit', count(*), sum(bad_row_count) FROM ({QUALITY_AUDIT})
        UNION ALL SELECT 'silver', count(*), sum(trip_duration_min) FROM ({SILVER})
        UNION ALL SELECT 'daily_income', count(*), sum(total_revenue) FROM ({HOURLY_REVENUE})
        UNION ALL SELECT 'avg_distance', count(*), sum(avg_distance) FROM ({WEEKDAY_DISTANCE_TIP})
        UNION ALL SELECT 'top_10_income', count(*), sum(total_amount) FROM ({MOST_EXPENSIVE})
    )
    WHERE table_name IN ('bronze', 'audit')
       OR (SELECT 20 * count(*) FILTER ({_IS_BAD}) <= count(*) FROM taxi_trips)
"""

GATE_OUTCOMES = f"""
    WITH runs AS (
        SELECT run_no, percent / 100 AS threshold,
               (SELECT count(*) FROM taxi_trips) AS total_rows,
               (SELECT count(*) FROM taxi_trips WHERE {_IS_BAD}) AS bad_rows, percent
        FROM (VALUES (1, 0), (2, 5), (3, 0)) AS settings(run_no, percent)
    ), verdicts AS (
        SELECT * EXCLUDE percent, 100 * bad_rows > percent * total_rows AS stopped FROM runs
    )
    SELECT *, 8 * run_no::BIGINT AS audit_rows,
           CASE WHEN NOT bool_and(stopped) OVER (ORDER BY run_no) THEN total_rows - bad_rows END
               AS silver_rows
    FROM verdicts
"""

DAILY_SUMMARY_AFTER_BACKFILL = f"""
    SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS trip_count,
           sum(total_amount) AS total_revenue,
           count(*) FILTER (file_date > DATE '2025-01-24') AS added_trips
    FROM ({SILVER}) GROUP BY ALL
"""

DISTRICT_FLOWS = f"""
    SELECT p.district AS pickup_district, d.district AS dropoff_district, count(*) AS trip_count,
           sum(total_amount) AS total_revenue, avg(trip_duration_min) AS avg_duration_min
    FROM ({SILVER})
    LEFT JOIN taxi_zones p ON p.zone_id = pickup_zone_id
    LEFT JOIN taxi_zones d ON d.zone_id = dropoff_zone_id
    GROUP BY ALL
"""

ZONE_RUNNING_REVENUE = f"""
    SELECT pickup_zone_id, tpep_pickup_datetime, total_amount,
           sum(total_amount) OVER (PARTITION BY pickup_zone_id
               ORDER BY tpep_pickup_datetime, total_amount ROWS UNBOUNDED PRECEDING)
               AS running_revenue
    FROM ({SILVER}) WHERE total_amount IS NOT NULL
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({name} = 0) AS zero_count,
           count(*) FILTER ({name} < 0) AS negative_count,
           count(DISTINCT {name}) AS distinct_count, min({name})::DOUBLE AS min_value,
           max({name})::DOUBLE AS max_value, avg({name}) AS mean_value
    FROM taxi_trips
    """ for name in _MEASURES)

DELIVERY_DRIFT = " UNION ALL ".join(f"""(
    WITH counted AS (
        SELECT file_date, (sign({name}) * ceil(4 * ln(1 + abs({name}::DOUBLE))))::INT AS bin,
               count(*) AS cells
        FROM taxi_trips GROUP BY ALL
    ), sides AS (
        SELECT own.file_date, bin,
               sum(if(counted.file_date = own.file_date, cells, 0)) AS here,
               sum(if(counted.file_date = own.file_date, 0, cells)) AS elsewhere
        FROM (SELECT DISTINCT file_date FROM taxi_trips) AS own, counted GROUP BY ALL
    )
    SELECT file_date, '{name}' AS column_name, sum(here)::BIGINT AS row_count, sum(gap) / 2 AS drift
    FROM (
        SELECT *, abs(here / sum(here) OVER file - elsewhere / nullif(sum(elsewhere) OVER file, 0))
            AS gap
        FROM sides WINDOW file AS (PARTITION BY file_date)
    )
    GROUP BY ALL
    )""" for name in _MEASURES)

FARE_QUANTILES = f"""
    SELECT hour_of_day, len(totals) AS trip_count, totals[(50 * len(totals) + 99) // 100] AS p50,
           totals[(90 * len(totals) + 99) // 100] AS p90,
           totals[(99 * len(totals) + 99) // 100] AS p99
    FROM (SELECT hour_of_day, list(total_amount ORDER BY total_amount) AS totals
          FROM ({SILVER}) WHERE total_amount IS NOT NULL GROUP BY ALL)
"""

FREQUENT_ROUTES = f"""
    SELECT pickup_zone_id, dropoff_zone_id, count(*) AS approx_trips
    FROM ({SILVER}) WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL
    GROUP BY 1, 2 QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
"""

FARE_LIMITS = """
    WITH RECURSIVE clipped AS (
        SELECT pickup_zone_id, count(*) AS fare_count, list(fare_amount) AS fares, 0 AS rounds
        FROM taxi_trips WHERE fare_amount > 0 GROUP BY pickup_zone_id
        UNION ALL
        SELECT pickup_zone_id, fare_count, kept, rounds + 1
        FROM (
            SELECT *, list_filter(fares, lambda f: abs(f - centre) <= reach) AS kept
            FROM (SELECT *, list_avg(fares) AS centre, 3 * list_stddev_pop(fares) + 1e-6 AS reach
                  FROM clipped)
        )
        WHERE len(kept) < len(fares)
    )
    SELECT pickup_zone_id, fare_count, len(fares) AS kept_count, rounds,
           list_avg(fares) AS mean_fare, list_min(fares) AS lower_limit,
           list_max(fares) AS upper_limit
    FROM clipped QUALIFY rounds = max(rounds) OVER (PARTITION BY pickup_zone_id)
"""
