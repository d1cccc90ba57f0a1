"""CLI commands for publishing to topics and running streaming jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from cupel.cli.commands import command, option, required
from cupel.plans.weather.messages import publish_responses
from cupel.sources import schemas
from cupel.sources.file_streams import stream_folder
from cupel.sources.json_lines import stream_lines_with_file_name, stream_lines
from cupel.sources.tables import read_parquet
from cupel.sources.topics import FolderTopic, KafkaTopic, Topic
from cupel.streaming import customers, orders, trips, weather
from cupel.streaming.order_gate import THRESHOLD, GatedOrders
from cupel.streaming.order_layers import (
    stream_order_layers_from_files,
    stream_order_layers,
)
from cupel.streaming.runner import Pace

_STREAM_OPTIONS = (
    required("--folder", "for the stream's tables and checkpoint"),
    option("--every", "seconds between batches; else drain once", type=float),
    option("--duration", "seconds after which to stop", type=float),
)
_TOPIC_OPTIONS = (
    required("--topic", "a folder of records, or with --kafka the name of a topic"),
    option("--kafka", "bootstrap servers"),
)
_WEATHER_JOBS = {
    "ingest": weather.ingest_messages,
    "compacted": weather.keep_compacted,
    "quality": weather.split_by_quality,
    "latest": weather.keep_latest_by_city,
    "windows": weather.keep_window_stats,
    "spells": weather.keep_wind_spells,
    "display": weather.keep_display_lines,
}


@command(required("--source", "Parquet answers"), *_TOPIC_OPTIONS)
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish successful weather API responses to a topic."""
    publish_responses(
        read_parquet(spark, args.source, schemas.WEATHER_RESPONSES),
        _topic_from_args(args),
    )


@command(
    option("job", "what to keep current", choices=_WEATHER_JOBS),
    *_TOPIC_OPTIONS,
    *_STREAM_OPTIONS,
)
def stream_weather(spark: SparkSession, args: Namespace) -> DataFrame:
    """Consume weather messages from a topic."""
    return _WEATHER_JOBS[args.job](
        _topic_from_args(args).subscribe(spark), args.folder, _trigger_from_args(args)
    )


@command(
    option(
        "job", "what to keep current", choices=["ingest", "totals", "gate", "layers"]
    ),
    required(
        "--source",
        "folder of JSON-lines files; layers also takes a feed named *.parquet",
    ),
    option(
        "--threshold", "the gate's share of bad lines", type=float, default=THRESHOLD
    ),
    *_STREAM_OPTIONS,
)
def stream_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    """Process incoming order files as a stream."""
    if args.job == "layers" and args.source.rstrip("/").endswith(".parquet"):
        feed = stream_folder(spark, args.source, schemas.ORDER_FEED)
        return stream_order_layers(feed, args.folder, _trigger_from_args(args))
    if args.job == "layers":
        return stream_order_layers_from_files(
            spark, args.source, args.folder, _trigger_from_args(args)
        )
    if args.job == "gate":
        tables = GatedOrders(spark, args.folder, args.threshold)
        tables.follow(
            stream_lines_with_file_name(spark, args.source), _trigger_from_args(args)
        )
        return tables.report()
    lines = stream_lines(spark, args.source)
    if args.job == "totals":
        return orders.stream_product_totals(
            lines, args.folder, _trigger_from_args(args)
        )
    return orders.build_revenue_report(
        orders.ingest_orders(lines, args.folder, _trigger_from_args(args))
    )


@command(
    required("--source", "Parquet trips"),
    required("--zones", "Parquet zones"),
    *_STREAM_OPTIONS,
)
def stream_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain trip counts and revenue by district and hour."""
    trip_stream = stream_folder(spark, args.source, schemas.TAXI_TRIPS)
    zones = read_parquet(spark, args.zones)
    return trips.maintain_district_hourly_totals(
        trip_stream, zones, args.folder, _trigger_from_args(args)
    )


@command(
    required("--source", "folder of Parquet updates"),
    required("--load", "Parquet customers to start from"),
    *_STREAM_OPTIONS,
)
def stream_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert streaming updates into the customer table."""
    updates = stream_folder(spark, args.source, schemas.CUSTOMER_UPDATES)
    initial_snapshot = read_parquet(spark, args.load, schemas.CUSTOMERS)
    return customers.upsert_customer_stream(
        updates, initial_snapshot, args.folder, _trigger_from_args(args)
    )


def _topic_from_args(args: Namespace) -> Topic:
    return KafkaTopic(args.kafka, args.topic) if args.kafka else FolderTopic(args.topic)


def _trigger_from_args(args: Namespace) -> Pace:
    return Pace(args.every, args.duration)


COMMANDS = (publish, stream_weather, stream_orders, stream_trips, stream_customers)
