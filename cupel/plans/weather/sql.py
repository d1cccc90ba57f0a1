"""DuckDB reference queries for the weather tests, written independently of the Spark code."""

from cupel.operators.sql import json_number, json_object, json_text
from cupel.quality.sql import ROUNDED_PERCENT

_PARSED_RESPONSES = f"""
    SELECT *, {json_text("name")} AS city, {json_number("main.temp")} AS temp_k,
           {json_number("main.humidity")} AS humidity, {json_number("wind.speed")} AS wind_speed,
           {json_text("weather[0].description")} AS weather,
           {json_number("dt", "BIGINT")} AS "timestamp", {json_text("cod")} AS cod
    FROM (SELECT *, {json_object("body")} AS doc FROM weather_responses)
"""

IS_VALID_READING = """
    coalesce(city <> '' AND weather IS NOT NULL AND temp_k BETWEEN 180 AND 340
             AND humidity BETWEEN 0 AND 100 AND wind_speed BETWEEN 0 AND 113, false)
"""

ROUNDED_CELSIUS = "round(temp_k::VARCHAR::DECIMAL(37, 17) - 273.15, 1)"

DECODED_MESSAGES = f"""
    SELECT *, {json_text("city")} AS city, {json_number("temp_k")} AS temp_k,
           {json_number("humidity")} AS humidity, {json_number("wind_speed")} AS wind_speed,
           {json_text("weather")} AS weather, {json_number("timestamp", "BIGINT")} AS "timestamp"
    FROM (
        SELECT *, {json_object("content")} AS doc
        FROM (SELECT *, try(decode(value)) AS content FROM weather_messages)
    )
"""

BRONZE = f"""
    SELECT response_id, poll_id, polled_at, city, temp_k, humidity, wind_speed, weather
    FROM ({_PARSED_RESPONSES})
"""

SILVER = f"""
    SELECT *, temp_k - 273.15 AS temperature_c FROM ({BRONZE})
    QUALIFY bool_and({IS_VALID_READING}) OVER (PARTITION BY poll_id)
"""

WINDY_CITIES = f"SELECT * FROM ({SILVER}) WHERE wind_speed > 5"

CITY_RANKS = f"""
    SELECT response_id, poll_id, city, weather, temperature_c, wind_speed,
           rank() OVER (PARTITION BY poll_id ORDER BY temp_k DESC)::INT AS temp_rank,
           rank() OVER (PARTITION BY poll_id ORDER BY wind_speed DESC)::INT AS wind_rank
    FROM ({SILVER})
"""

CITY_DAILY_SUMMARY = f"""
    SELECT city, polled_at::DATE AS poll_date, count(*) AS reading_count,
           count(*) FILTER (wind_speed > 5) AS windy_count,
           min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c,
           avg(humidity) AS avg_humidity, max(wind_speed) AS max_wind_speed
    FROM ({SILVER}) GROUP BY ALL
"""

QUALITY_AUDIT = f"""
    WITH counts AS (
        SELECT poll_id, count(*) AS total_rows,
            count(*) FILTER (coalesce(city, '') = '') AS missing_city,
            count(*) - count(temp_k) AS missing_temp_k,
            count(*) - count(humidity) AS missing_humidity,
            count(*) - count(wind_speed) AS missing_wind_speed,
            count(*) - count(weather) AS missing_weather,
            count(*) FILTER (temp_k NOT BETWEEN 180 AND 340) AS range_temp_k,
            count(*) FILTER (humidity NOT BETWEEN 0 AND 100) AS range_humidity,
            count(*) FILTER (wind_speed NOT BETWEEN 0 AND 113) AS range_wind_speed,
            count(*) FILTER (temp_k = 0 AND humidity = 0) AS empty_response
        FROM ({BRONZE}) GROUP BY poll_id
    )
    SELECT poll_id, check_name, bad_row_count, {ROUNDED_PERCENT},
           if(bad_row_count > 0, 'FAIL', 'OK') AS status,
           bool_or(bad_row_count > 0) OVER (PARTITION BY poll_id) AS poll_stopped
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (poll_id, total_rows))
          INTO NAME check_name VALUE bad_row_count)
"""

TABLE_TOTALS = f"""
    WITH silver AS ({SILVER})
    SELECT 'bronze' AS table_name, count(*) AS row_count, sum(temp_k) AS control_total
    FROM ({BRONZE})
    UNION ALL SELECT 'audit', count(*), sum(bad_row_count) FROM ({QUALITY_AUDIT})
    UNION ALL SELECT 'silver', count(*), sum(temperature_c) FROM silver
    UNION ALL SELECT 'temp_comparison', count(*), sum(temperature_c) FROM silver
    UNION ALL SELECT 'wind_comparison', count(*), sum(wind_speed) FROM silver
    UNION ALL SELECT 'windy_cities', count(*), sum(wind_speed) FROM silver WHERE wind_speed > 5
"""

LAYER_CALL_OUTCOMES = f"""
    SELECT call_no::INT AS call_no,
           CASE call_no WHEN 1 THEN 'missing_input' WHEN 3 THEN 'unknown_layer' ELSE 'done' END
               AS outcome,
           CASE WHEN call_no >= 2 THEN (SELECT count(*) FROM weather_responses) END AS bronze_rows,
           CASE WHEN call_no >= 4 THEN (SELECT count(*) FROM ({SILVER})) END AS silver_rows,
           CASE WHEN call_no >= 5 THEN (SELECT count(*) FROM ({WINDY_CITIES})) END AS windy_rows
    FROM range(1, 7) AS calls(call_no)
"""

REJECTED_RESPONSES = f"""
    SELECT response_id, poll_id, requested_city,
           CASE WHEN trim(coalesce(body, ''), ' ') = '' THEN 'no_body'
                WHEN doc IS NULL THEN 'malformed' ELSE 'error_status' END AS reason,
           cod, {json_text("message")} AS error_message
    FROM ({_PARSED_RESPONSES}) WHERE cod IS DISTINCT FROM '200'
"""

# Message fields only: the payload bytes are omitted because their exact serialization may vary.
PUBLISHED_FIELDS = f"""
    SELECT response_id, city, temp_k, humidity, wind_speed, weather, "timestamp"
    FROM ({_PARSED_RESPONSES}) WHERE cod = '200'
"""

DISPLAY_LINES = rf"""
    SELECT partition_id, message_offset, concat_ws(' | ',
        city || repeat(' ', 12 - length(city)),
        {ROUNDED_CELSIUS} || '°C',
        'Влажность: ' || regexp_replace((humidity + 0)::VARCHAR, '\.0$', '') || '%',
        'Ветер: ' || regexp_replace((wind_speed + 0)::VARCHAR, '\.0$', '') || ' м/с',
        weather) AS display_line
    FROM ({DECODED_MESSAGES})
    WHERE city || weather IS NOT NULL AND temp_k + humidity + wind_speed IS NOT NULL
"""

CITY_FRESHNESS = f"""
    SELECT city, sum(messages)::BIGINT AS message_count, count(*) AS measurement_count,
           max(measured) AS last_measured, max(gap) AS longest_gap, max(delay) AS longest_delay
    FROM (
        SELECT city, "timestamp" AS measured, count(*) AS messages,
               try_cast(epoch_us(min(sent_at)) // 1000000 - measured::HUGEINT AS BIGINT) AS delay,
               try_cast(measured::HUGEINT - lag("timestamp") OVER in_order AS BIGINT) AS gap
        FROM ({DECODED_MESSAGES}) WHERE city <> '' AND "timestamp" IS NOT NULL
        GROUP BY city, "timestamp" WINDOW in_order AS (PARTITION BY city ORDER BY "timestamp")
    )
    GROUP BY city
"""

FEED_DIFFERENCES = f"""
    SELECT response_id, a.city, a."timestamp" AS dt, partition_id, message_offset, m."timestamp",
           a.temp_k - m.temp_k AS temp_diff, a.humidity - m.humidity AS humidity_diff,
           a.wind_speed - m.wind_speed AS wind_diff
    FROM (FROM ({_PARSED_RESPONSES}) WHERE {IS_VALID_READING} AND "timestamp" IS NOT NULL) a
    LEFT JOIN (FROM ({DECODED_MESSAGES}) WHERE {IS_VALID_READING}) m
        ON a.city = m.city AND abs(a."timestamp"::HUGEINT - m."timestamp") <= 600
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY
        abs(a."timestamp"::HUGEINT - m."timestamp"), m."timestamp", partition_id, message_offset
    ) = 1
"""
