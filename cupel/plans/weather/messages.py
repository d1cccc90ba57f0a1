"""Weather messages, each holding one reading and its measurement timestamp as UTF-8 JSON."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    greatest,
    lag,
    lit,
    pmod,
    struct,
    to_json,
    try_subtract,
    try_validate_utf8,
)

from cupel.functions.temperature import celsius_text
from cupel.functions.text import pad_right, plain_number
from cupel.functions.times import SECONDS_PER_DAY, epoch_seconds, floor_seconds
from cupel.operators.decoding import decode_json
from cupel.operators.dedup import first_per_key
from cupel.operators.intervals import nearest_in_time
from cupel.plans.weather.rules import GATE_RULES
from cupel.plans.weather.transforms import (
    READING_COLUMNS,
    flatten_responses,
    is_success,
)
from cupel.sources import schemas
from cupel.sources.tables import materialize
from cupel.sources.topics import Topic

log = logging.getLogger(__name__)

MESSAGE_COLUMNS = (*READING_COLUMNS, "timestamp")
RECORD_ID_COLUMNS = ("partition_id", "message_offset")

# Console output format: city, temperature, humidity, wind and description, with Russian labels.
DISPLAY_FORMAT = "%s | %s°C | Влажность: %s%% | Ветер: %s м/с | %s"
CITY_WIDTH = 12
# Number of hash partitions for messages in a folder topic.
FOLDER_PARTITIONS = 64


class PublishCounts(NamedTuple):
    """Counts of published and skipped responses."""

    sent: int
    skipped: int


def publish_responses(responses: DataFrame, topic: Topic) -> PublishCounts:
    """Publish a message for each successful response and return the sent and skipped counts.

    A folder topic uses the response ID as the offset, so publishing is idempotent. A broker
    assigns a new offset on every publish.
    """
    observation = Observation()
    topic.publish(
        flatten_responses(responses)
        .observe(
            observation,
            count_if(is_success()).alias("sent"),
            count_if(~is_success()).alias("skipped"),
        )
        .filter(is_success())
        .select(
            pmod(F.hash("response_id"), lit(FOLDER_PARTITIONS)).alias("partition_id"),
            col("response_id").alias("message_offset"),
            col("polled_at").alias("sent_at"),
            to_json(struct(*MESSAGE_COLUMNS)).cast("binary").alias("value"),
        )
    )
    counts = PublishCounts(**observation.get)
    log.log(
        logging.WARNING if counts.skipped else logging.INFO,
        "sent %d weather messages and skipped %d unsuccessful answers",
        *counts,
    )
    return counts


def decode_messages(records: DataFrame) -> DataFrame:
    """Parse each record's ``value`` and add the six message fields and a ``malformed`` flag."""
    payload = try_validate_utf8(col("value").cast("string"))
    return decode_json(
        records, payload, schemas.WEATHER_MESSAGE_JSON, "message"
    ).selectExpr(*records.columns, "message.*", "message IS NULL AS malformed")


def filter_valid_timestamped_readings(readings: DataFrame) -> DataFrame:
    """Return readings that pass all quality gate rules and have a non-null timestamp."""
    return GATE_RULES.passed(readings).dropna(subset="timestamp")


def reconcile_readings(
    responses: DataFrame, records: DataFrame, tolerance_seconds: int = 600
) -> DataFrame:
    """Compare each valid polled reading with the nearest-in-time streamed reading for its city.

    Ties are broken by earliest timestamp, then by lowest partition and offset.
    """
    diff_cols = {
        "temp_k": "temp_diff",
        "humidity": "humidity_diff",
        "wind_speed": "wind_diff",
    }
    key_cols = ["city", "timestamp"]
    polled = filter_valid_timestamped_readings(flatten_responses(responses)).select(
        "response_id", *key_cols, *diff_cols
    )
    streamed = filter_valid_timestamped_readings(decode_messages(records)).select(
        *key_cols, *RECORD_ID_COLUMNS, *diff_cols
    )
    deduplicated = first_per_key(streamed, key_cols, RECORD_ID_COLUMNS)
    # Materialize so that detecting skewed city keys doesn't parse every response a second time.
    matched = nearest_in_time(
        materialize(polled), deduplicated, ["city"], "timestamp", tolerance_seconds
    )
    return matched.selectExpr(
        "response_id",
        "city",
        "timestamp AS dt",
        *(f"nearest.{name}" for name in (*RECORD_ID_COLUMNS, "timestamp")),
        *(
            f"{name} - nearest.{name} AS {diff_col}"
            for name, diff_col in diff_cols.items()
        ),
    )


def format_display_lines(records: DataFrame) -> DataFrame:
    """Format each message that has a complete reading as a human-readable line."""
    line = format_string(
        DISPLAY_FORMAT,
        pad_right("city", CITY_WIDTH),
        celsius_text(col("temp_k")),
        plain_number(col("humidity")),
        plain_number(col("wind_speed")),
        "weather",
    )
    return (
        decode_messages(records)
        .dropna(subset=READING_COLUMNS)
        .select("partition_id", "message_offset", line.alias("display_line"))
    )


def compute_city_freshness(records: DataFrame) -> DataFrame:
    """Compute message volume, measurement gaps and publish latency for each city.

    ``longest_gap`` is the maximum time between consecutive measurements, and ``longest_delay`` is
    the maximum time from a measurement to its first message, both in seconds. Gaps are computed
    within each day and then across days, so regardless of skew, a window partition holds at most
    one row per second of a day, or one row per day.
    """
    measurements = (
        decode_messages(records)
        .filter("city <> '' AND timestamp IS NOT NULL")
        .groupBy("city", "timestamp")
        .agg(
            count("*").alias("messages"),
            F.min(epoch_seconds("sent_at")).alias("first_sent"),
        )
        .withColumn("day", floor_seconds("timestamp", SECONDS_PER_DAY))
    )
    city_day_window = Window.partitionBy("city", "day").orderBy("timestamp")
    daily_stats = (
        measurements.withColumn("previous", lag("timestamp").over(city_day_window))
        .groupBy("city", "day")
        .agg(
            F.sum("messages").alias("messages"),
            count("*").alias("measurements"),
            F.min("timestamp").alias("earliest"),
            F.max("timestamp").alias("latest"),
            F.max(try_subtract("timestamp", "previous")).alias("gap"),
            F.max(try_subtract("first_sent", "timestamp")).alias("delay"),
        )
    )
    city_window = Window.partitionBy("city").orderBy("earliest")
    return (
        daily_stats.withColumn("previous", lag("latest").over(city_window))
        .groupBy("city")
        .agg(
            F.sum("messages").alias("message_count"),
            F.sum("measurements").alias("measurement_count"),
            F.max("latest").alias("last_measured"),
            F.max(greatest("gap", try_subtract("earliest", "previous"))).alias(
                "longest_gap"
            ),
            F.max("delay").alias("longest_delay"),
        )
    )
