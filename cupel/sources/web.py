"""Per-row HTTP requests, sent from the executors."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from cupel.errors import UsageError


def fetch_responses(
    rows: DataFrame,
    column: str,
    url: str,
    output_column: str,
    *,
    timeout: float = 10.0,
    threads_per_task: int = 8,
) -> DataFrame:
    """Fetch ``url`` for each row into ``output_column``, replacing ``{}`` with its ``column`` value.

    HTTP error bodies are kept like any other response; the result is null if none is received.
    The URL is not part of the query plan, so an API key in it does not leak into logs. Every
    action resends the requests, so materialize the result before using it.
    """
    if "{}" not in url:
        raise UsageError("the URL needs {} where the value goes")

    def fetch(value: str) -> str | None:
        return get_text(url.replace("{}", quote(value, safe="")), timeout)

    def with_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads_per_task) as pool:
            for batch in batches:
                responses = list(pool.map(fetch, batch[column].to_pylist()))
                yield batch.append_column(
                    output_column, pa.array(responses, pa.string())
                )

    return rows.mapInArrow(
        with_responses, rows.schema.toNullable().add(output_column, "string")
    )


def get_text(url: str, timeout: float) -> str | None:
    """Return the response body regardless of HTTP status, or ``None`` if there is no response."""
    try:
        try:
            response = urlopen(url, timeout=timeout)
        except HTTPError as error_response:
            response = error_response
        with response:
            return response.read().decode("utf-8", errors="replace")
    except (OSError, HTTPException):
        return None
