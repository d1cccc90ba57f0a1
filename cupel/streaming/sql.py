"""DuckDB batch queries giving the expected final output of each stream, for use in tests."""

from cupel.plans.customers.sql import LATEST_STATES
from cupel.plans.orders.sql import DECODED_LINES, FIELDS
from cupel.plans.trips.sql import SILVER as VALID_TRIPS
from cupel.plans.weather.sql import DECODED_MESSAGES, IS_VALID_READING, ROUNDED_CELSIUS
from cupel.quality.sql import ROUNDED_PERCENT

_MESSAGE_COLUMNS = 'city, temp_k, humidity, wind_speed, weather, "timestamp"'
_TIMESTAMPED_READINGS = f"""
    SELECT * FROM ({DECODED_MESSAGES}) WHERE {IS_VALID_READING} AND "timestamp" IS NOT NULL
"""

INGESTED_REVENUE = f"""
    SELECT country, count(*) AS line_count, sum(total_amount) AS total_revenue
    FROM ({DECODED_LINES}) GROUP BY ALL
"""

ORDERS_BY_RUN = f"""
    SELECT {FIELDS}, total_amount, if(arrived_at < TIMESTAMP '2025-02-06', 1, 3) AS run_no
    FROM ({DECODED_LINES})
"""

PRODUCT_TOTALS = f"""
    SELECT product, count(*) AS line_count, sum(quantity)::BIGINT AS units,
           sum(total_amount) AS total_revenue
    FROM ({DECODED_LINES}) WHERE is_sale GROUP BY ALL
"""

DAILY_ORDER_REVENUE = f"""
    SELECT arrived_at::DATE AS arrival_date, country, count(*) AS order_count,
           sum(total_amount) AS total_revenue
    FROM ({DECODED_LINES}) WHERE is_first AND is_sale GROUP BY ALL
"""

FILE_VALIDATION_RESULTS = f"""
    SELECT file_name, total_rows AS line_count, bad_row_count, {ROUNDED_PERCENT},
           20 * bad_row_count > total_rows AS held,
           if(held, 0, total_rows - bad_row_count) AS silver_lines,
           if(held, 0, revenue) AS silver_revenue
    FROM (
        SELECT file_name, count(*) AS total_rows, count(*) FILTER (NOT is_sale) AS bad_row_count,
               sum(total_amount) FILTER (is_sale) AS revenue
        FROM ({DECODED_LINES}) GROUP BY ALL
    )
"""

# File counts and sizes are omitted because they are allowed to vary.
RECORDS_BY_DATE = f"""
    SELECT sent_at::DATE AS sent_date, count(*) AS row_count, count(*) AS record_count,
           sum(temp_k) AS control_total
    FROM ({DECODED_MESSAGES}) GROUP BY ALL
"""

INGESTED_READINGS = f"""
    SELECT partition_id, message_offset, {_MESSAGE_COLUMNS}, {ROUNDED_CELSIUS}::DOUBLE AS temp_c
    FROM ({DECODED_MESSAGES})
"""

PARTITION_COUNTS = f"""
    SELECT partition_id, count(*) AS row_count, count(DISTINCT message_offset) AS offset_count,
           min(message_offset) AS first_offset, max(message_offset) AS last_offset,
           count(*) FILTER (coalesce(city, weather) IS NULL
               AND coalesce(temp_k, humidity, wind_speed, "timestamp") IS NULL) AS undecoded_count
    FROM ({DECODED_MESSAGES}) GROUP BY ALL
"""

MESSAGE_DESTINATIONS = f"""
    SELECT partition_id, message_offset,
           if({IS_VALID_READING}, 'silver', 'quarantine') AS destination,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN nullif(city, '') || weather IS NULL OR temp_k + humidity + wind_speed IS NULL
                    THEN 'missing_field'
                WHEN temp_k = 0 AND humidity = 0 THEN 'empty_response'
                WHEN NOT {IS_VALID_READING} THEN 'out_of_range' END AS reason
    FROM ({DECODED_MESSAGES})
"""

LATEST_BY_CITY = f"""
    SELECT {_MESSAGE_COLUMNS}, temp_k - 273.15 AS temperature_c FROM ({_TIMESTAMPED_READINGS})
    QUALIFY row_number() OVER (PARTITION BY city
        ORDER BY "timestamp" DESC, sent_at DESC, partition_id DESC, message_offset DESC) = 1
"""

WINDOW_STATS = f"""
    SELECT city, "timestamp" - ("timestamp" % 600 + 600) % 600 AS window_start,
           count(*) AS reading_count, avg(temp_k) AS avg_temp_k, min(temp_k) AS min_temp_k,
           max(temp_k) AS max_temp_k, max(wind_speed) AS max_wind_speed
    FROM (SELECT DISTINCT {_MESSAGE_COLUMNS} FROM ({_TIMESTAMPED_READINGS})) GROUP BY ALL
"""

WIND_SESSIONS = f"""
    WITH moments AS (
        SELECT city, "timestamp" AS moment, max(wind_speed) AS wind
        FROM ({_TIMESTAMPED_READINGS}) WHERE wind_speed > 5 GROUP BY ALL
    ), pauses AS (
        SELECT *, moment::HUGEINT - lag(moment) OVER (PARTITION BY city ORDER BY moment) AS pause
        FROM moments
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > 600) OVER (PARTITION BY city ORDER BY moment) AS spell
        FROM pauses
    )
    SELECT city, min(moment) AS spell_start, max(moment) AS spell_end, count(*) AS reading_count,
           max(wind) AS max_wind_speed
    FROM numbered GROUP BY city, spell
"""

DISTRICT_HOURS = f"""
    SELECT district, date_trunc('hour', tpep_pickup_datetime) AS pickup_hour,
           count(*) AS trip_count, sum(total_amount) AS total_revenue
    FROM ({VALID_TRIPS}) LEFT JOIN taxi_zones ON zone_id = pickup_zone_id GROUP BY ALL
"""

CURRENT_CUSTOMERS = f"""
    SELECT customer_id, name, tier, update_id AS last_update_id FROM ({LATEST_STATES})
"""
