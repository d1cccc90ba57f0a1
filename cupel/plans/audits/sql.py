"""DuckDB reference SQL for testing the audit history, written independently of the Spark code."""

from cupel.plans.tracks.sql import QUALITY_AUDIT as CATALOGUE_AUDIT
from cupel.plans.trips.sql import QUALITY_TREND as DAILY_TRIP_AUDITS
from cupel.plans.weather.sql import QUALITY_AUDIT as POLL_AUDITS

_CHECK_RESULT_COLUMNS = "check_name, bad_row_count, bad_row_pct, status"

CHECK_HISTORY = f"""
    WITH runs AS (
        SELECT 'trips' AS job, dense_rank() OVER (ORDER BY file_date DESC) AS age, {_CHECK_RESULT_COLUMNS}
        FROM ({DAILY_TRIP_AUDITS}) WHERE check_name <> 'any_rule'
        UNION ALL
        SELECT 'tracks', 1, {_CHECK_RESULT_COLUMNS} FROM ({CATALOGUE_AUDIT}) WHERE EXISTS (FROM tracks)
        UNION ALL
        SELECT 'weather', dense_rank() OVER (ORDER BY began DESC, poll_id DESC), {_CHECK_RESULT_COLUMNS}
        FROM ({POLL_AUDITS})
        JOIN (SELECT poll_id, min(polled_at) AS began FROM weather_responses GROUP BY ALL)
        USING (poll_id)
    )
    SELECT job, check_name, count(*) AS run_count,
           count(*) FILTER (status = 'WARN') AS warn_runs,
           count(*) FILTER (status = 'FAIL') AS fail_runs,
           sum(bad_row_count)::BIGINT AS bad_rows, max(bad_row_pct) AS worst_pct,
           min_by(bad_row_pct, age) AS latest_pct, avg(bad_row_pct) FILTER (age > 1) AS earlier_pct,
           length(list_max(string_split(
               string_agg(if(status = 'FAIL', 'x', ' '), '' ORDER BY age), ' '
           ))) AS longest_fail_streak
    FROM runs GROUP BY job, check_name
"""
