"""Queries over the quality audits of ``taxi_trips``, ``tracks`` and ``weather_responses``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cupel.plans.audits.reports import report_on_jobs
from cupel.plans.tracks.job import TracksJob
from cupel.plans.trips.job import TripsJob
from cupel.plans.weather.job import WeatherJob
from cupel.quality import history
from cupel.session import run_concurrently
from cupel.sources.folders import create_scratch_folder
from cupel.sources.tables import input_path, read_input


def quality_audit_history(
    spark: SparkSession,
    sf_dir: str,
    root: str | None = None,
    catalogue_run: str = "catalogue",
) -> DataFrame:
    """Audit each trip file, the track catalogue and each weather poll; report all logged runs."""
    root = root or create_scratch_folder(spark)

    def audit_trips() -> None:
        quality_gate = TripsJob(spark, root).gate
        trips = read_input(spark, sf_dir, "taxi_trips")
        check_results = quality_gate.record(trips, by=["file_date"], time="file_date")
        [first_date] = check_results.select(F.min("file_date")).first()
        retry_df = trips.filter(col("file_date") == first_date)
        quality_gate.record(retry_df, by=["file_date"], time="file_date")

    def audit_tracks() -> None:
        tracks = read_input(spark, sf_dir, "tracks")
        if not tracks.isEmpty():
            TracksJob(spark, root).gate.record(tracks, catalogue_run)

    def audit_polls() -> None:
        job = WeatherJob(spark, root, input_path(sf_dir, "weather_responses"))
        job.gate.record(job.extract(), by=["poll_id"], time="polled_at")

    run_concurrently(spark, [audit_trips, audit_tracks, audit_polls])
    return report_on_jobs(spark, root, history)
