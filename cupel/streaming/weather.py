"""Streaming jobs for weather messages. Each job consumes records from a topic."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    current_timestamp,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from cupel.functions.temperature import celsius_rounded
from cupel.functions.times import floor_seconds, shift_seconds
from cupel.operators.dedup import first_per_key
from cupel.operators.intervals import merge_intervals
from cupel.plans.weather.messages import (
    MESSAGE_COLUMNS,
    RECORD_ID_COLUMNS,
    decode_messages,
    format_display_lines,
    filter_valid_timestamped_readings,
)
from cupel.plans.weather.rules import rejection_reason
from cupel.plans.weather.transforms import is_windy, with_celsius
from cupel.sources import schemas
from cupel.sources.tables import computed_once, read_or_empty, with_ingested_at
from cupel.sources.versioned import TOMBSTONE_COLUMN, VersionedTable
from cupel.streaming.compaction import DatePartitionedTable
from cupel.streaming.runner import AVAILABLE_NOW, Pace, run_streams
from cupel.streaming.sinks import append_batch, write_versioned_batches
from cupel.streaming.state import IS_NEW, aggregate_with_new_key_flag

WINDOW_SECONDS = 600
SESSION_GAP_SECONDS = 600
COMPACT_EVERY_BATCHES = 100


def ingest_messages(
    records: DataFrame,
    folder: str,
    pace: Pace = AVAILABLE_NOW,
    after_batch: Callable[[int], None] | None = None,
) -> DataFrame:
    """Append one decoded row per record, adding ``temp_c``. Malformed messages produce nulls.

    ``after_batch`` is called with the batch ID after the write, before Spark commits the batch.
    """
    readings_df = _to_ingested_readings(records)
    table_path = f"{folder}/readings"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch({table_path: batch_df}, batch_id)
        if after_batch is not None:
            after_batch(batch_id)

    writer = readings_df.writeStream.foreachBatch(write_batch)
    run_streams(records.sparkSession, folder, {"readings": writer}, pace)
    return read_or_empty(records.sparkSession, table_path, readings_df.schema)


def get_readings_table(spark: SparkSession, folder: str) -> DatePartitionedTable:
    """Return the table that ``ingest_by_date`` writes to in a stream's folder."""
    schema = f"""
        partition_id bigint, message_offset bigint, {schemas.WEATHER_MESSAGE_JSON}, temp_c double,
        sent_date date, ingested_at timestamp
    """
    return DatePartitionedTable(spark, folder, schema, "sent_date")


def ingest_by_date(
    records: DataFrame,
    table: DatePartitionedTable,
    pace: Pace = AVAILABLE_NOW,
    compact_every: int | None = None,
) -> DataFrame:
    """Like ``ingest_messages``, but partition by ``sent_date``, with optional periodic compaction."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact()

    readings_df = _to_ingested_readings(records, to_date("sent_at").alias("sent_date"))
    run_streams(
        table.spark,
        table.path,
        {"dated": readings_df.writeStream.foreachBatch(write_batch)},
        pace,
    )
    return table.read()


def keep_compacted(
    records: DataFrame, folder: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Ingest by date, compacting the table periodically and when the stream ends."""
    table = get_readings_table(records.sparkSession, folder)
    ingest_by_date(records, table, pace, COMPACT_EVERY_BATCHES)
    table.compact()
    return table.read()


def split_by_quality(
    records: DataFrame, folder: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Route valid readings to silver and invalid records, with their raw payload, to quarantine.

    Each batch's counts per reason are written to an audit table. Returns each record's destination.
    """
    spark = records.sparkSession
    validated_df = (
        decode_messages(records)
        .withColumn("reason", rejection_reason())
        .withColumn("value", when(isnotnull("reason"), col("value")))
    )

    def split_by_destination(df: DataFrame) -> dict[str, DataFrame]:
        return {
            "silver": with_celsius(
                df.filter("reason IS NULL").select(*RECORD_ID_COLUMNS, *MESSAGE_COLUMNS)
            ),
            "quarantine": df.filter("reason IS NOT NULL").select(
                *records.columns, "reason"
            ),
        }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        audit_df = batch_df.groupBy("reason").agg(
            count("*").alias("record_count"), current_timestamp().alias("checked_at")
        )
        tables = {**split_by_destination(batch_df), "audit": audit_df}
        batch_df.persist()
        try:
            append_batch(
                {f"{folder}/{name}": df for name, df in tables.items()}, batch_id
            )
        finally:
            batch_df.unpersist()

    run_streams(
        spark,
        folder,
        {"split": validated_df.writeStream.foreachBatch(write_batch)},
        pace,
    )
    silver_df, quarantine_df = (
        read_or_empty(spark, f"{folder}/{name}", df.schema).withColumn(
            "destination", lit(name)
        )
        for name, df in split_by_destination(validated_df).items()
    )
    return silver_df.unionByName(quarantine_df, allowMissingColumns=True).select(
        *RECORD_ID_COLUMNS, "destination", "reason"
    )


def keep_latest_by_city(
    records: DataFrame, folder: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain each city's latest valid reading by event time. Older readings never overwrite it."""
    order_columns = ("timestamp", "sent_at", *RECORD_ID_COLUMNS)
    table = VersionedTable(
        records.sparkSession,
        f"{folder}/latest",
        ["city"],
        f"{schemas.WEATHER_MESSAGE_JSON}, temperature_c double,"
        "sent_at timestamp_ntz, partition_id bigint, message_offset bigint",
    )
    readings_df = with_celsius(_decode_valid_readings(records))
    latest_reading = max_by(struct(*table.schema.names), struct(*order_columns))
    latest_df = (
        readings_df.groupBy("city")
        .agg(latest_reading.alias("reading"))
        .select("reading.*")
    )
    run_streams(
        records.sparkSession,
        folder,
        {"latest": write_versioned_batches(latest_df, table)},
        pace,
    )
    return table.read().select(*MESSAGE_COLUMNS, "temperature_c")


def keep_window_stats(
    records: DataFrame, folder: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain statistics of deduplicated readings per city and ten-minute event-time window."""
    table = VersionedTable(
        records.sparkSession,
        f"{folder}/windows",
        ["city", "window_start"],
        "city string, window_start bigint, reading_count bigint, avg_temp_k double,"
        "min_temp_k double, max_temp_k double, max_wind_speed double",
    )
    merge_aggregates = [
        F.sum("reading_count").alias("reading_count"),
        expr("sum(avg_temp_k * reading_count) / sum(reading_count)").alias(
            "avg_temp_k"
        ),
        F.min("min_temp_k").alias("min_temp_k"),
        F.max("max_temp_k").alias("max_temp_k"),
        F.max("max_wind_speed").alias("max_wind_speed"),
    ]

    def upsert_stats(version: int, readings_df: DataFrame) -> None:
        window_start = floor_seconds("timestamp", WINDOW_SECONDS).alias("window_start")
        stats_df = readings_df.groupBy("city", window_start).agg(
            count("*").alias("reading_count"),
            avg("temp_k").alias("avg_temp_k"),
            F.min("temp_k").alias("min_temp_k"),
            F.max("temp_k").alias("max_temp_k"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
        table.accumulate(version, stats_df, merge_aggregates)

    new_readings_df = aggregate_with_new_key_flag(
        _decode_valid_readings(records), MESSAGE_COLUMNS
    ).filter(IS_NEW)
    writer = write_versioned_batches(new_readings_df, table, upsert_stats)
    run_streams(records.sparkSession, folder, {"windows": writer}, pace)
    return table.read()


def keep_wind_spells(
    records: DataFrame, folder: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Sessionize windy readings by city, maintaining one row per session.

    Each batch's windy readings are merged with nearby stored sessions. A late reading can bridge
    two sessions; rows that no longer mark a session start are deleted in the same commit.
    """
    table = VersionedTable(
        records.sparkSession,
        f"{folder}/spells",
        ["city", "spell_start"],
        "city string, spell_start bigint, spell_end bigint, reading_count bigint,"
        "max_wind_speed double",
    )
    max_wind_speed = F.max("wind_speed").alias("max_wind_speed")
    windy_df = _decode_valid_readings(records).filter(is_windy())
    events_df = aggregate_with_new_key_flag(
        windy_df, ["city", "timestamp"], max_wind_speed
    ).selectExpr(
        "city",
        "timestamp AS spell_start",
        "timestamp AS spell_end",
        f"bigint({IS_NEW}) AS reading_count",
        "max_wind_speed",
    )

    def commit_sessions(version: int, batch_df: DataFrame) -> None:
        with computed_once(_merge_sessions(batch_df)) as sessions_df:
            table.commit(version, compute_session_changes(table.read(), sessions_df))

    writer = write_versioned_batches(events_df, table, commit_sessions)
    run_streams(records.sparkSession, folder, {"spells": writer}, pace)
    return table.read()


def compute_session_changes(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the upserts and deletes needed to merge new sessions with nearby stored ones."""
    bounds_df = new_df.groupBy("city").agg(
        shift_seconds(F.min("spell_start"), -SESSION_GAP_SECONDS).alias("earliest"),
        shift_seconds(F.max("spell_end"), SESSION_GAP_SECONDS).alias("latest"),
    )
    # The lower bound across all cities is pushed down to the scan to avoid reading old sessions.
    nearby_df = (
        stored_df.filter(
            col("spell_end") >= bounds_df.select(F.min("earliest")).scalar()
        )
        .join(bounds_df, "city")
        .filter("spell_end >= earliest AND spell_start <= latest")
        .select(new_df.columns)
    )
    upserts_df = _merge_sessions(nearby_df.unionByName(new_df)).withColumn(
        TOMBSTONE_COLUMN, lit(False)
    )
    deletes_df = nearby_df.withColumn(TOMBSTONE_COLUMN, lit(True))
    return first_per_key(
        upserts_df.unionByName(deletes_df), ["city", "spell_start"], [TOMBSTONE_COLUMN]
    )


def keep_display_lines(
    records: DataFrame, folder: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Append a human-readable line for each complete message, for monitoring the topic."""
    lines_df = format_display_lines(records)
    table_path = f"{folder}/lines"
    writer = lines_df.writeStream.format("parquet").option("path", table_path)
    run_streams(records.sparkSession, folder, {"lines": writer}, pace)
    return read_or_empty(records.sparkSession, table_path, lines_df.schema)


def _to_ingested_readings(records: DataFrame, *extra_columns: Column) -> DataFrame:
    temp_c = celsius_rounded(col("temp_k")).alias("temp_c")
    return with_ingested_at(
        decode_messages(records).select(
            *RECORD_ID_COLUMNS, *MESSAGE_COLUMNS, temp_c, *extra_columns
        )
    )


def _decode_valid_readings(records: DataFrame) -> DataFrame:
    return filter_valid_timestamped_readings(decode_messages(records))


def _merge_sessions(spells: DataFrame) -> DataFrame:
    merge_aggregates = [
        F.sum("reading_count").alias("reading_count"),
        F.max("max_wind_speed").alias("max_wind_speed"),
    ]
    return merge_intervals(
        spells,
        ["city"],
        "spell_start",
        "spell_end",
        SESSION_GAP_SECONDS,
        merge_aggregates,
    )
