"""Transforms that build the silver table and its aggregates from valid catalogue rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, trim

from cupel.functions.text import lower_case
from cupel.operators.components import linked_groups
from cupel.operators.dedup import first_per_key
from cupel.operators.windows import top_ranks
from cupel.plans.tracks.rules import AUDIO_FEATURES

# With fewer tracks than this, a single hit would dominate an artist's mean popularity.
MIN_TRACKS = 10


def to_silver(valid_tracks: DataFrame) -> DataFrame:
    """Deduplicate to the first row per track, drop ``row_index`` and add ``duration_min``."""
    return first_per_key(valid_tracks, ["track_id"], ["row_index"]).selectExpr(
        "track_id",
        "* EXCEPT (track_id, row_index, duration_ms)",
        "int(duration_ms) AS duration_ms",
        "int(duration_ms) / 60000 AS duration_min",
    )


def top_artists(silver: DataFrame, count: int = 20) -> DataFrame:
    """Return the top artists by mean popularity, breaking ties by name.

    Artists with fewer than ``MIN_TRACKS`` tracks are excluded.
    """
    artists = _aggregate_popularity(silver, "artist_name")
    return artists.orderBy(desc("avg_popularity"), "artist_name").limit(count)


def get_top_artists_per_genre(silver: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return each genre's top artists by mean popularity, up to ``max_rank``. Ties share a rank."""
    artists = _aggregate_popularity(silver, "genre", "artist_name")
    return top_ranks(
        artists, ["genre"], "avg_popularity", max_rank, "genre_rank"
    ).select("genre", "artist_name", "track_count", "avg_popularity", "genre_rank")


def genre_stats(silver: DataFrame) -> DataFrame:
    """Compute the mean of each audio feature by genre."""
    return silver.groupBy("genre").agg(
        *(avg(name).alias(f"avg_{name}") for name in AUDIO_FEATURES)
    )


def yearly_trends(silver: DataFrame) -> DataFrame:
    """Compute mean popularity by release year, sorted by year."""
    return (
        silver.groupBy("year")
        .agg(avg("popularity").alias("avg_popularity"))
        .orderBy("year")
    )


def group_duplicate_songs(tracks: DataFrame) -> DataFrame:
    """Group rows into connected components by track id or case-insensitive artist and title."""
    song_key = [lower_case(trim(name)) for name in ("artist_name", "track_name")]
    return linked_groups(tracks, "row_index", [[col("track_id")], song_key])


def _aggregate_popularity(silver: DataFrame, *keys: str) -> DataFrame:
    return (
        silver.groupBy(*keys)
        .agg(
            avg("popularity").alias("avg_popularity"), F.count("*").alias("track_count")
        )
        .filter(col("track_count") >= MIN_TRACKS)
    )
