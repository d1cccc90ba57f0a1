"""Queries over the ``weather_responses`` and ``weather_messages`` tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.errors import MissingInputError, UnknownLayerError
from cupel.operators.sizing import spread
from cupel.plans.weather import messages, transforms
from cupel.plans.weather.job import WeatherJob
from cupel.plans.weather.rules import GATE_RULES, THRESHOLD
from cupel.quality import REPORT_COLUMNS, audit, record_audit
from cupel.session import run_concurrently
from cupel.sources import schemas
from cupel.sources.folders import resolve_output_folder
from cupel.sources.tables import (
    INGESTED_AT,
    create_dataframe,
    input_path,
    materialize,
    new_run_id,
    publish,
    read_input,
    read_or_empty,
    write_tables,
)
from cupel.sources.topics import FolderTopic


def weather_lakehouse(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Run the full weather job and return each output table's row count and control total."""
    return _create_job(spark, sf_dir, root).run_and_count()


def weather_bronze(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Flatten each API response into a bronze reading."""
    job = _create_job(spark, sf_dir, root)
    job.run("bronze")
    return job.read("bronze").drop(INGESTED_AT)


def weather_silver(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write readings from polls with no invalid rows, adding the temperature in Celsius."""
    return publish(_build_silver(spark, sf_dir), root, "weather_silver")


def weather_city_comparison(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write city temperature and wind comparisons for each valid poll and return both ranks."""
    silver = materialize(_build_silver(spark, sf_dir))
    folder = resolve_output_folder(spark, root, "weather_comparisons")
    write_tables(
        {
            f"{folder}/temp_comparison": transforms.temp_comparison(silver),
            f"{folder}/wind_comparison": transforms.wind_comparison(silver),
        }
    )
    return transforms.rank_cities(silver)


def weather_windy_cities(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write readings from valid polls where the wind speed exceeds 5 m/s."""
    return publish(
        transforms.windy_cities(_build_silver(spark, sf_dir)), root, "windy_cities"
    )


def weather_city_daily_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each city's daily temperature range, humidity and wind speed from valid polls."""
    return transforms.compute_city_daily_summary(_build_silver(spark, sf_dir))


def weather_quality_audit(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Audit each poll against the quality gate rules and append the results to the audit table."""
    readings = transforms.to_readings(_read_responses(spark, sf_dir))
    audit_results = audit(
        readings, GATE_RULES, THRESHOLD, by=["poll_id"], time="polled_at"
    )
    return record_audit(audit_results, root, "weather_audit", by=["poll_id"]).select(
        "poll_id", *REPORT_COLUMNS, col("stopped").alias("poll_stopped")
    )


def weather_rejected_responses(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write unsuccessful responses with their bodies and return the rejection reasons."""
    rejected = transforms.get_rejected_responses(_read_responses(spark, sf_dir))
    return publish(rejected, root, "weather_rejects").drop("body")


def weather_publish_messages(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Publish successful responses to a folder topic and return its decoded messages."""
    topic = FolderTopic(resolve_output_folder(spark, root, "weather_topic"))
    messages.publish_responses(_read_responses(spark, sf_dir), topic)
    records = read_or_empty(spark, topic.path, schemas.TOPIC_RECORDS)
    return messages.decode_messages(records).select(
        col("message_offset").alias("response_id"), *messages.MESSAGE_COLUMNS, "value"
    )


def weather_display_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each complete message as a human-readable line."""
    return messages.format_display_lines(_read_records(spark, sf_dir))


def weather_city_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each city's maximum measurement gap and publish latency to find failing stations."""
    return messages.compute_city_freshness(_read_records(spark, sf_dir))


def weather_feed_cross_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each valid polled reading with its city's nearest-in-time streamed reading."""
    return messages.reconcile_readings(
        _read_responses(spark, sf_dir), _read_records(spark, sf_dir)
    )


def weather_run_by_layer(
    spark: SparkSession,
    sf_dir: str,
    calls: tuple[str | None, ...] = (
        "gold",
        "bronze",
        "platinum",
        "silver",
        "gold",
        None,
    ),
) -> DataFrame:
    """Simulate scheduler calls, including out-of-order and unknown layers; report each result."""
    job = _create_job(spark, sf_dir, None)
    run_id = new_run_id()
    count_fns = [
        partial(job.count, table) for table in ("bronze", "silver", "windy_cities")
    ]
    outcomes = []
    for call_no, layer in enumerate(calls, start=1):
        try:
            job.run(layer, run_id)
            outcome = "done"
        except UnknownLayerError:
            outcome = "unknown_layer"
        except MissingInputError:
            outcome = "missing_input"
        outcomes.append((call_no, outcome, *run_concurrently(spark, count_fns)))
    return create_dataframe(
        spark,
        outcomes,
        "call_no int, outcome string, bronze_rows bigint, silver_rows bigint, windy_rows bigint",
    )


def _create_job(spark: SparkSession, sf_dir: str, root: str | None) -> WeatherJob:
    return WeatherJob(spark, root, input_path(sf_dir, "weather_responses"))


def _read_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_input(spark, sf_dir, "weather_responses"))


def _read_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_input(spark, sf_dir, "weather_messages"))


def _build_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build silver, materializing readings so validation and filtering don't parse them twice."""
    readings = materialize(transforms.to_readings(_read_responses(spark, sf_dir)))
    return transforms.with_celsius(transforms.filter_valid_polls(readings))
