"""Parse weather API responses into readings and build city comparisons from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    to_date,
    when,
)

from cupel.functions.temperature import kelvin_to_celsius
from cupel.functions.text import is_blank
from cupel.operators.decoding import decode_json, extract_json_text
from cupel.operators.filters import exclude_groups
from cupel.operators.windows import rank_within_groups
from cupel.plans.weather.rules import GATE_RULES
from cupel.sources import schemas

READING_COLUMNS = ("city", "temp_k", "humidity", "wind_speed", "weather")
SUCCESS_STATUS = "200"
WINDY_THRESHOLD_MPS = 5


def is_windy() -> Column:
    """Return whether the wind speed exceeds ``WINDY_THRESHOLD_MPS``."""
    return col("wind_speed") > WINDY_THRESHOLD_MPS


def is_success() -> Column:
    """Return whether a flattened response has a success status. Never null."""
    return col("cod").eqNullSafe(SUCCESS_STATUS)


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Parse each JSON response body into top-level columns.

    Adds the reading columns, ``timestamp``, ``cod``, ``error_message`` and ``malformed``.
    """
    decoded = decode_json(
        responses, col("body"), schemas.WEATHER_RESPONSE_JSON, "answer"
    )
    description = when(
        isnotnull("answer"), extract_json_text(col("body"), "$.weather[0].description")
    )
    return decoded.withColumn("weather", explode(array(description))).selectExpr(
        *responses.columns,
        "answer.name AS city",
        "answer.main.temp AS temp_k",
        "answer.main.humidity AS humidity",
        "answer.wind.speed AS wind_speed",
        "weather",
        "answer.dt AS timestamp",
        "answer.cod AS cod",
        "answer.message AS error_message",
        "answer IS NULL AS malformed",
    )


def to_readings(responses: DataFrame) -> DataFrame:
    """Return one reading per response, with nulls for missing fields."""
    return flatten_responses(responses).select(
        "response_id", "poll_id", "polled_at", *READING_COLUMNS
    )


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return unsuccessful responses with their rejection reason and raw body."""
    reason = (
        when(is_blank("body"), "no_body")
        .when(col("malformed"), "malformed")
        .otherwise("error_status")
    )
    request_columns = ("response_id", "poll_id", "requested_city")
    return (
        flatten_responses(responses)
        .filter(~is_success())
        .select(
            *request_columns, reason.alias("reason"), "cod", "error_message", "body"
        )
    )


def filter_valid_polls(readings: DataFrame) -> DataFrame:
    """Keep only readings from polls with no rule violations."""
    return exclude_groups(
        readings, readings.filter(GATE_RULES.any_broken()), ["poll_id"]
    )


def with_celsius(readings: DataFrame) -> DataFrame:
    """Add the unrounded ``temperature_c`` column."""
    return readings.withColumn("temperature_c", kelvin_to_celsius(col("temp_k")))


def temp_comparison(silver: DataFrame) -> DataFrame:
    """Sort the cities in each poll by descending temperature."""
    return _sort_descending(silver, "temperature_c")


def wind_comparison(silver: DataFrame) -> DataFrame:
    """Sort the cities in each poll by descending wind speed."""
    return _sort_descending(silver, "wind_speed")


def windy_cities(silver: DataFrame) -> DataFrame:
    """Return readings with a wind speed above ``WINDY_THRESHOLD_MPS``."""
    return silver.filter(is_windy())


def rank_cities(silver: DataFrame) -> DataFrame:
    """Rank the readings within each poll by temperature and by wind speed."""
    output_columns = [
        "response_id",
        "poll_id",
        "city",
        "weather",
        "temperature_c",
        "wind_speed",
    ]
    ranks = {"temp_rank": "temp_k", "wind_rank": "wind_speed"}
    return rank_within_groups(
        silver.select(*output_columns, "temp_k"), ["poll_id"], ranks
    ).drop("temp_k")


def compute_city_daily_summary(silver: DataFrame) -> DataFrame:
    """Aggregate temperature, humidity and wind metrics by city and day."""
    return silver.groupBy("city", to_date("polled_at").alias("poll_date")).agg(
        count("*").alias("reading_count"),
        count_if(is_windy()).alias("windy_count"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        avg("humidity").alias("avg_humidity"),
        F.max("wind_speed").alias("max_wind_speed"),
    )


def _sort_descending(silver: DataFrame, metric_column: str) -> DataFrame:
    # Including the unique ID lets the sort split tied readings across partitions, avoiding skew.
    sorted_df = silver.orderBy("poll_id", desc(metric_column), "response_id")
    return sorted_df.select("poll_id", "city", metric_column, "weather")
