"""Models for track popularity regression, genre classification and mood clustering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from cupel.models.classification import OwnerNaiveBayes
from cupel.models.clustering import assign_clusters
from cupel.models.regression import GroupedRegression
from cupel.plans.tracks.rules import AUDIO_FEATURES

NUM_MOOD_CLUSTERS = 8

# Missing durations and audio features are imputed with mid-range defaults.
POPULARITY_MODEL = GroupedRegression(
    label="popularity",
    measures=[
        "year - 2000",
        "pow(year - 2000, 2)",
        "ln(nvl(duration_min, 4))",
        *(f"nvl({feature}, 0.5)" for feature in AUDIO_FEATURES),
    ],
    groups={"genre": ["genre"], "artist": ["artist_name"]},
)

GENRE_MODEL = OwnerNaiveBayes(
    label="genre",
    owner="artist_name",
    measures={
        **{name: name for name in AUDIO_FEATURES},
        "recency": "(year - 1900D) / 130",
        "length": "duration_ms / 3600000",
    },
)


def is_held_out() -> Column:
    """Return whether a track is in the holdout set, i.e. its id ends in a digit."""
    return col("track_id").rlike(r"[0-9]\z")


def assign_genre_split() -> Column:
    """Return 'missing' for rows without a genre, 'held_out' for test rows and null for training."""
    return when(expr("nvl(genre, '') = ''"), "missing").when(is_held_out(), "held_out")


def expected_popularity(silver: DataFrame, model_folder: str) -> DataFrame:
    """Return each track's actual popularity and the saved model's prediction, clipped to 0-100."""
    return POPULARITY_MODEL.score(silver, model_folder, "estimate").selectExpr(
        "track_id",
        "popularity",
        "greatest(0, least(100, estimate)) AS predicted_popularity",
    )


def with_likely_genre(tracks: DataFrame, model_folder: str) -> DataFrame:
    """Add ``predicted_genre`` using the saved model. Accepts both valid and invalid rows."""
    return GENRE_MODEL.predict(tracks, model_folder, "predicted_genre")


def moods(silver: DataFrame, model_folder: str) -> DataFrame:
    """Assign the nearest saved mood cluster and its centroid to tracks with all audio features."""
    features = silver.select("track_id", *AUDIO_FEATURES).dropna(subset=AUDIO_FEATURES)
    return assign_clusters(features, AUDIO_FEATURES, model_folder).drop(*AUDIO_FEATURES)
