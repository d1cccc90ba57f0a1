"""Streaming jobs that process all available raw input in ``sf_dir`` and then stop."""

import logging
from datetime import date

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    to_date,
)

from cupel.operators.joins import join_on
from cupel.operators.sizing import spread
from cupel.plans.weather.messages import MESSAGE_COLUMNS, RECORD_ID_COLUMNS
from cupel.session import get_shuffle_partitions
from cupel.sources.file_streams import stream_input
from cupel.sources.folders import resolve_output_folder, create_scratch_folder
from cupel.sources.json_lines import (
    append_lines,
    replay_files,
    stream_lines_with_file_name,
    stream_lines,
)
from cupel.sources.tables import INGESTED_AT, read_input
from cupel.sources.topics import FolderTopic
from cupel.streaming import customers, order_gate, orders, trips, weather
from cupel.streaming.compaction import TARGET_BYTES
from cupel.streaming.order_layers import stream_order_layers

log = logging.getLogger(__name__)


def orders_stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append incoming JSON Lines files to a table and report revenue by country."""
    landing_dir = create_scratch_folder(spark)
    append_lines(spread(read_input(spark, sf_dir, "order_feed")), landing_dir)
    ingested_df = orders.ingest_orders(
        stream_lines(spark, landing_dir), create_scratch_folder(spark)
    )
    return orders.build_revenue_report(ingested_df)


def orders_stream_restart(
    spark: SparkSession, sf_dir: str, pause_before: date = date(2025, 2, 6)
) -> DataFrame:
    """Simulate order stream restarts: run with the early files, no new files, then the rest."""
    feed = spread(read_input(spark, sf_dir, "order_feed"))
    is_early = to_date("arrived_at") < pause_before
    landing_dir = create_scratch_folder(spark)
    folder = create_scratch_folder(spark)
    for run_no, run_filter in enumerate((is_early, None, ~is_early), start=1):
        if run_filter is not None:
            append_lines(feed.filter(run_filter), landing_dir)
        lines = stream_lines(spark, landing_dir)
        ingested_df = orders.ingest_orders(lines, folder, labels={"run_no": run_no})
    return ingested_df.drop(INGESTED_AT)


def orders_stream_product_totals(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain a complete table of units and revenue per product from the order stream."""
    folder = resolve_output_folder(spark, root, "stream_product_totals")
    return orders.stream_product_totals(_stream_feed(spark, sf_dir), folder)


def orders_stream_lakehouse(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Stream the order feed into bronze, deduplicated silver and daily gold revenue tables."""
    return stream_order_layers(
        _stream_feed(spark, sf_dir), resolve_output_folder(spark, root, "stream_orders")
    )


def orders_stream_quality_gate(
    spark: SparkSession, sf_dir: str, threshold: float = order_gate.THRESHOLD
) -> DataFrame:
    """Validate incoming order files, quarantine those that fail, and return a per-file report."""
    landing_dir = create_scratch_folder(spark)
    replay_files(read_input(spark, sf_dir, "order_feed"), landing_dir)
    tables = order_gate.GatedOrders(spark, create_scratch_folder(spark), threshold)
    tables.follow(stream_lines_with_file_name(spark, landing_dir))
    return tables.report()


def weather_stream_ingest(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Decode the topic from the earliest offset, add Celsius values and append to a table."""
    folder = resolve_output_folder(spark, root, "stream_weather")
    ingested_df = weather.ingest_messages(_stream_messages(spark, sf_dir), folder)
    log.info("%s holds %d readings", folder, ingested_df.count())
    return ingested_df.drop(INGESTED_AT)


def weather_stream_crash_recovery(
    spark: SparkSession, sf_dir: str, batches: int = 3
) -> DataFrame:
    """Simulate a crash between a batch's write and commit; restart and report partition counts."""
    files_per_batch = get_shuffle_partitions(spark)
    topic = FolderTopic(create_scratch_folder(spark), files_per_batch)
    folder = create_scratch_folder(spark)
    records = read_input(spark, sf_dir, "weather_messages")
    topic.publish(records.repartition(batches * files_per_batch, *RECORD_ID_COLUMNS))

    crashed_batch_ids = []

    def simulate_crash(batch_id: int) -> None:
        crashed_batch_ids.append(batch_id)
        raise RuntimeError(f"rehearsed crash after storing batch {batch_id}")

    try:
        weather.ingest_messages(
            topic.subscribe(spark), folder, after_batch=simulate_crash
        )
    except StreamingQueryException:
        if not crashed_batch_ids:
            raise
    is_undecoded = " AND ".join(f"{field} IS NULL" for field in MESSAGE_COLUMNS)
    return (
        weather.ingest_messages(topic.subscribe(spark), folder)
        .groupBy("partition_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("message_offset").alias("offset_count"),
            F.min("message_offset").alias("first_offset"),
            F.max("message_offset").alias("last_offset"),
            count_if(expr(is_undecoded)).alias("undecoded_count"),
        )
    )


def weather_stream_compaction(
    spark: SparkSession,
    sf_dir: str,
    target_bytes: int = TARGET_BYTES,
    pause_at: str = "2025-02-11 12:00",
    batches: int = 3,
) -> DataFrame:
    """Run the stream twice, compacting after each run; return row and file counts per date."""
    files_per_batch = get_shuffle_partitions(spark)
    topic = FolderTopic(create_scratch_folder(spark), files_per_batch)
    table = weather.get_readings_table(spark, create_scratch_folder(spark))
    is_early = col("sent_at") < lit(pause_at).cast("timestamp_ntz")
    for run_filter in (is_early, ~is_early):
        records = read_input(spark, sf_dir, "weather_messages").filter(run_filter)
        repartitioned_df = records.repartition(
            batches * files_per_batch, *RECORD_ID_COLUMNS
        )
        repartitioned_df.write.parquet(topic.path, "append")
        weather.ingest_by_date(topic.subscribe(spark), table)
        table.compact(target_bytes)
    by_date = table.read().groupBy("sent_date")
    daily_stats = by_date.agg(
        count("*").alias("row_count"),
        count_distinct(*RECORD_ID_COLUMNS).alias("record_count"),
        F.sum("temp_k").alias("control_total"),
    )
    return join_on(
        daily_stats, table.file_report(), ["sent_date"], "inner", null_safe=True
    )


def weather_stream_quality_split(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Route the topic's valid readings to silver and all other records to quarantine."""
    folder = resolve_output_folder(spark, root, "stream_weather_quality")
    return weather.split_by_quality(_stream_messages(spark, sf_dir), folder)


def weather_stream_window_stats(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain ten-minute temperature and wind stats per city, handling duplicates and late data."""
    folder = resolve_output_folder(spark, root, "stream_weather_windows")
    return weather.keep_window_stats(_stream_messages(spark, sf_dir), folder)


def weather_stream_latest_by_city(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain a table of the latest weather conditions for each city."""
    folder = resolve_output_folder(spark, root, "stream_weather_latest")
    return weather.keep_latest_by_city(_stream_messages(spark, sf_dir), folder)


def weather_stream_wind_spells(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain one alert for each continuous windy period in a city."""
    folder = resolve_output_folder(spark, root, "stream_wind_spells")
    return weather.keep_wind_spells(_stream_messages(spark, sf_dir), folder)


def trips_stream_district_hours(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain hourly trip counts and revenue per district as trip files arrive."""
    return trips.maintain_district_hourly_totals(
        stream_input(spark, sf_dir, "taxi_trips"),
        read_input(spark, sf_dir, "taxi_zones"),
        resolve_output_folder(spark, root, "stream_district_hours"),
    )


def customers_stream_merge(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert a stream of possibly out-of-order updates into the customer table."""
    return customers.upsert_customer_stream(
        stream_input(spark, sf_dir, "customer_updates"),
        read_input(spark, sf_dir, "shop_customers"),
        resolve_output_folder(spark, root, "stream_customers"),
    )


def _stream_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    lines = stream_input(spark, sf_dir, "order_feed")
    return spread(lines, sized_like=read_input(spark, sf_dir, "order_feed"))


def _stream_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    records = stream_input(spark, sf_dir, "weather_messages")
    return spread(records, sized_like=read_input(spark, sf_dir, "weather_messages"))
