"""Poll the weather API for the responses that feed the weather job and topic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from cupel.sources.tables import append_part
from cupel.sources.web import fetch_responses


def poll_cities(
    cities: DataFrame,
    url: str,
    path: str,
    started_at: datetime,
    num_tasks: int | None = None,
) -> DataFrame:
    """Fetch each ``requested_city`` and append the raw responses to the table at ``path``.

    The poll ID is ``started_at`` in epoch seconds, so a retry overwrites that poll's responses.
    Its partition directory, ``poll=<id>``, can also be read directly. Naive datetimes are treated
    as UTC. ``num_tasks`` caps parallelism to limit load on the API.
    """
    started_utc = (
        started_at.astimezone(UTC)
        if started_at.tzinfo
        else started_at.replace(tzinfo=UTC)
    )
    requested_cities = (
        cities.select("requested_city")
        .dropna()
        .distinct()
        .repartition(
            num_tasks or cities.sparkSession.sparkContext.defaultParallelism,
            "requested_city",
        )
    )
    poll_id = int(started_utc.timestamp())
    responses = fetch_responses(requested_cities, "requested_city", url, "body").select(
        xxhash64(lit(poll_id), "requested_city").alias("response_id"),
        lit(poll_id).cast("bigint").alias("poll_id"),
        lit(f"{started_utc:%Y-%m-%d %H:%M:%S}")
        .cast("timestamp_ntz")
        .alias("polled_at"),
        "requested_city",
        "body",
    )
    return append_part(responses, path, "poll", poll_id)
