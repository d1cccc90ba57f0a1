"""Explicit schemas for the raw inputs, which avoid an inference pass and keep types stable."""

TAXI_TRIPS = """
    file_date date, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count int, trip_distance double, store_and_fwd_flag string,
    pickup_zone_id bigint, dropoff_zone_id bigint, payment_type int,
    fare_amount double, tip_amount double, tolls_amount double, total_amount double
"""
TRACKS = """
    row_index bigint, artist_name string, track_name string, track_id string,
    popularity int, year int, genre string,
    danceability double, energy double, valence double, duration_ms double
"""
RETAIL_LINES = """
    invoice_no string, stock_code string, description string, quantity string,
    invoice_date string, unit_price string, customer_id bigint, country string
"""
ORDER_FEED = (
    "line_id bigint, file_name string, arrived_at timestamp_ntz, raw_line string"
)
WEATHER_RESPONSES = """
    response_id bigint, poll_id bigint, polled_at timestamp_ntz, requested_city string, body string
"""
TOPIC_RECORDS = (
    "partition_id bigint, message_offset bigint, sent_at timestamp_ntz, value binary"
)
CUSTOMERS = "customer_id bigint, name string, tier bigint"
CUSTOMER_UPDATES = f"update_id bigint, batch_no int, {CUSTOMERS}"

INPUT_TABLES = {
    "taxi_trips": TAXI_TRIPS,
    "taxi_zones": "zone_id bigint, zone_name string, district string",
    "tracks": TRACKS,
    "retail_lines": RETAIL_LINES,
    "order_feed": ORDER_FEED,
    "weather_responses": WEATHER_RESPONSES,
    "weather_messages": TOPIC_RECORDS,
    "shop_orders": "order_id bigint, customer_id bigint, country_id bigint, amount double",
    "shop_customers": CUSTOMERS,
    "shop_countries": "country_id bigint, country_name string",
    "customer_updates": CUSTOMER_UPDATES,
    "employees": "id bigint, name string, department string, salary bigint",
}

# JSON payload schemas for order lines, weather responses and weather messages.
ORDER_JSON = """
    order_id string, product string, quantity int, price double, country string, customer_id string
"""
WEATHER_RESPONSE_JSON = """
    name string, main struct<temp: double, humidity: double>, wind struct<speed: double>,
    dt bigint, cod string, message string
"""
WEATHER_MESSAGE_JSON = """
    city string, temp_k double, humidity double, wind_speed double, weather string, timestamp bigint
"""
