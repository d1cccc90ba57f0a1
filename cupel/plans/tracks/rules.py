"""Data quality rules for the music catalogue."""

from cupel.quality import BusinessRule, NotNull, Range, RuleSet, Unique

THRESHOLD = 0.05

# Each audio feature ranges from 0 to 1.
AUDIO_FEATURES = ("danceability", "energy", "valence")

# Quality gate rules, with their agreed names and limits.
GATE_RULES = RuleSet(
    [
        NotNull("missing_track_id", "track_id", nor_empty=True),
        NotNull("missing_artist_name", "artist_name", nor_empty=True),
        NotNull("missing_popularity", "popularity"),
        NotNull("missing_genre", "genre", nor_empty=True),
        NotNull("missing_year", "year"),
        Range("range_popularity", "popularity", 0, 100),
        Range("range_year", "year", 1900, 2024),
        Range("negative_duration", "duration_ms", low=0),
        Range("range_duration_ms", "duration_ms", 30_000, 3_600_000),
        *(Range(f"range_{feature}", feature, 0, 1) for feature in AUDIO_FEATURES),
        BusinessRule("duration_check", "duration_ms < bigint(popularity) * 1000"),
        Unique("UNIQUE track_id", ["track_id"]),
    ]
)
