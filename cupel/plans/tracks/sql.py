"""DuckDB reference queries for the catalogue tests, written independently of the Spark code."""

from cupel.quality.sql import REPORT_FROM_COUNTS

_VALID_TRACKS = """
    SELECT * FROM tracks
    WHERE track_id <> '' AND artist_name <> '' AND genre <> ''
      AND popularity BETWEEN 0 AND 100 AND year BETWEEN 1900 AND 2024
      AND coalesce(danceability, 0) BETWEEN 0 AND 1 AND coalesce(energy, 0) BETWEEN 0 AND 1
      AND coalesce(valence, 0) BETWEEN 0 AND 1
      AND (duration_ms IS NULL
           OR duration_ms BETWEEN greatest(30000, 1000 * popularity::BIGINT) AND 3600000)
"""

BRONZE = "SELECT * FROM tracks"

SILVER = f"""
    SELECT track_id, artist_name, track_name, popularity, year, genre, danceability, energy,
           valence, trunc(duration_ms)::INT AS duration_ms,
           trunc(duration_ms) / 60000 AS duration_min
    FROM ({_VALID_TRACKS}) QUALIFY row_index = min(row_index) OVER (PARTITION BY track_id)
"""

TOP_ARTISTS = f"""
    SELECT artist_name, sum(popularity) / count(*) AS avg_popularity, count(*) AS track_count
    FROM ({SILVER}) GROUP BY ALL HAVING count(*) >= 10 ORDER BY 2 DESC, 1 LIMIT 20
"""

TOP_ARTISTS_PER_GENRE = f"""
    SELECT *, dense_rank() OVER (PARTITION BY genre ORDER BY avg_popularity DESC)::INT AS genre_rank
    FROM (
        SELECT genre, artist_name, count(*) AS track_count,
               sum(popularity) / count(*) AS avg_popularity
        FROM ({SILVER}) GROUP BY ALL HAVING count(*) >= 10
    )
    QUALIFY genre_rank <= 3
"""

GENRE_STATS = f"""
    SELECT genre, avg(danceability) AS avg_danceability, avg(energy) AS avg_energy,
           avg(valence) AS avg_valence
    FROM ({SILVER}) GROUP BY ALL
"""

YEARLY_TRENDS = (
    f"SELECT year, avg(popularity) AS avg_popularity FROM ({SILVER}) GROUP BY ALL"
)

DUPLICATE_IDS = """
    SELECT track_id, count(*) AS row_count,
           count(DISTINCT (artist_name, track_name, popularity, year, genre, danceability, energy,
                           valence, duration_ms)) AS variant_count,
           min(row_index) AS first_row_index
    FROM tracks WHERE track_id IS NOT NULL GROUP BY track_id HAVING count(*) > 1
"""

QUALITY_AUDIT = f"""
    WITH counts AS (
        SELECT count(*) AS total_rows,
            count(*) FILTER (coalesce(track_id, '') = '') AS missing_track_id,
            count(*) FILTER (coalesce(artist_name, '') = '') AS missing_artist_name,
            count(*) FILTER (coalesce(genre, '') = '') AS missing_genre,
            count(*) - count(popularity) AS missing_popularity,
            count(*) - count(year) AS missing_year,
            count(*) FILTER (popularity NOT BETWEEN 0 AND 100) AS range_popularity,
            count(*) FILTER (year NOT BETWEEN 1900 AND 2024) AS range_year,
            count(*) FILTER (duration_ms < 0) AS negative_duration,
            count(*) FILTER (duration_ms NOT BETWEEN 30000 AND 3600000) AS range_duration_ms,
            count(*) FILTER (danceability NOT BETWEEN 0 AND 1) AS range_danceability,
            count(*) FILTER (energy NOT BETWEEN 0 AND 1) AS range_energy,
            count(*) FILTER (valence NOT BETWEEN 0 AND 1) AS range_valence,
            count(*) FILTER (duration_ms < 1000 * popularity::BIGINT) AS duration_check,
            (SELECT count(*) FROM ({DUPLICATE_IDS})) AS "UNIQUE track_id"
        FROM tracks
    )
    {REPORT_FROM_COUNTS}
"""

TABLE_TOTALS = f"""
    SELECT * FROM (
        SELECT 'bronze' AS table_name, count(*) AS row_count,
               sum(popularity)::DOUBLE AS control_total
        FROM tracks
        UNION ALL SELECT 'audit', count(*), sum(bad_row_count) FROM ({QUALITY_AUDIT})
        UNION ALL SELECT 'silver', count(*), sum(popularity) FROM ({SILVER})
        UNION ALL SELECT 'top_artists', count(*), sum(avg_popularity) FROM ({TOP_ARTISTS})
        UNION ALL SELECT 'genre_stats', count(*), sum(avg_energy) FROM ({GENRE_STATS})
        UNION ALL SELECT 'yearly_trends', count(*), sum(avg_popularity) FROM ({YEARLY_TRENDS})
    )
    WHERE table_name IN ('bronze', 'audit')
       OR 20 * (SELECT count(*) FROM ({_VALID_TRACKS})) >= 19 * (SELECT count(*) FROM tracks)
"""

SAME_SONG_GROUPS = """
    WITH RECURSIVE keyed AS (
        SELECT row_index, [track_id] AS link FROM tracks WHERE track_id <> ''
        UNION ALL
        SELECT row_index, [lower(trim(artist_name, ' ')), lower(trim(track_name, ' '))]
        FROM tracks WHERE trim(artist_name, ' ') <> '' AND trim(track_name, ' ') <> ''
    ), ties AS (
        SELECT row_index AS a, min(row_index) OVER (PARTITION BY link) AS b FROM keyed
    ), edges AS (
        SELECT a, b FROM ties UNION SELECT b, a FROM ties
    ), reached AS (
        SELECT row_index, row_index AS origin FROM tracks
        WHERE row_index NOT IN (SELECT a FROM ties WHERE b < a)
        UNION
        SELECT b, origin FROM reached JOIN edges ON a = row_index WHERE origin < b
    )
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT row_index, min(origin) AS group_id FROM reached GROUP BY ALL)
"""
