"""Queries over the ``tracks`` table."""

from pyspark.sql import DataFrame, SparkSession

from cupel.models.clustering import train_clusters
from cupel.operators.dedup import duplicate_keys
from cupel.operators.sizing import spread
from cupel.plans.tracks import models, transforms
from cupel.plans.tracks.job import CSV_HEADERS, TracksJob
from cupel.plans.tracks.rules import GATE_RULES, AUDIO_FEATURES, THRESHOLD
from cupel.quality import REPORT_COLUMNS, audit, record_audit
from cupel.sources.csv_files import UNREADABLE_CELLS_COLUMN, write_csv
from cupel.sources.folders import resolve_output_folder
from cupel.sources.tables import INGESTED_AT, materialize, publish, read_input


def tracks_lakehouse(
    spark: SparkSession,
    sf_dir: str,
    root: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Run the full music job on CSV files and return each table's row count and control total."""
    return TracksJob(
        spark, root, _export_to_csv(spark, sf_dir), threshold
    ).run_and_count()


def tracks_bronze(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Load the catalogue CSV into bronze, handling quoted and multi-line titles."""
    job = TracksJob(spark, root, _export_to_csv(spark, sf_dir))
    job.run("bronze")
    return job.read("bronze").drop(UNREADABLE_CELLS_COLUMN, INGESTED_AT)


def tracks_silver(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write the first valid row of each track, with its duration in minutes."""
    return publish(_build_silver(spark, sf_dir), root, "tracks_silver")


def tracks_top_artists(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write the 20 most popular artists among those with at least 10 tracks."""
    return publish(
        transforms.top_artists(_build_silver(spark, sf_dir)), root, "top_artists"
    )


def tracks_genre_stats(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write the mean danceability, energy and valence of each genre."""
    return publish(
        transforms.genre_stats(_build_silver(spark, sf_dir)), root, "genre_stats"
    )


def tracks_yearly_trends(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write the mean popularity of each release year."""
    return publish(
        transforms.yearly_trends(_build_silver(spark, sf_dir)), root, "yearly_trends"
    )


def tracks_top_artists_per_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the artists in the top three popularity ranks of each genre."""
    return transforms.get_top_artists_per_genre(_build_silver(spark, sf_dir))


def tracks_quality_audit(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Audit the catalogue against the quality rules and append the results to the audit table."""
    audit_results = audit(_read_tracks(spark, sf_dir), GATE_RULES, THRESHOLD)
    return record_audit(audit_results, root, "tracks_audit").select(*REPORT_COLUMNS)


def tracks_duplicate_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report duplicate track ids and whether their rows conflict."""
    return duplicate_keys(_read_tracks(spark, sf_dir), ["track_id"], "row_index")


def tracks_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group duplicate songs, linked transitively by track id or by artist and title."""
    return transforms.group_duplicate_songs(_read_tracks(spark, sf_dir))


def tracks_popularity_model(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Train and save the popularity model, then score the holdout set."""
    silver = materialize(_build_silver(spark, sf_dir).drop("track_name"))
    model_folder = resolve_output_folder(spark, root, "popularity_model")
    models.POPULARITY_MODEL.train(silver.filter(~models.is_held_out()), model_folder)
    return models.expected_popularity(silver.filter(models.is_held_out()), model_folder)


def tracks_genre_fill(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Train and save the genre classifier, then predict genres for unlabelled and holdout rows."""
    tracks = _read_tracks(spark, sf_dir).withColumn("role", models.assign_genre_split())
    model_folder = resolve_output_folder(spark, root, "genre_model")
    models.GENRE_MODEL.train(tracks.filter("role IS NULL"), model_folder)
    predictions = models.with_likely_genre(
        tracks.filter("role IS NOT NULL"), model_folder
    )
    return predictions.select("row_index", "role", "genre", "predicted_genre")


def tracks_sound_clusters(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Cluster tracks into eight moods by their audio features and save the centroids."""
    features = materialize(
        _build_silver(spark, sf_dir).select("track_id", *AUDIO_FEATURES).dropna()
    )
    model_folder = resolve_output_folder(spark, root, "moods")
    train_clusters(
        features, AUDIO_FEATURES, model_folder, clusters=models.NUM_MOOD_CLUSTERS
    )
    return models.moods(features, model_folder)


def _read_tracks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "tracks")


def _build_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    return transforms.to_silver(GATE_RULES.passed(_read_tracks(spark, sf_dir)))


def _export_to_csv(spark: SparkSession, sf_dir: str) -> str:
    """Export the table unchanged in the job's CSV input format and return the folder path."""
    csv_folder = resolve_output_folder(spark, None, "tracks_csv")
    write_csv(spread(_read_tracks(spark, sf_dir)), csv_folder, CSV_HEADERS)
    return csv_folder
