"""Check that every deterministic query matches its reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cupel.session import HOT_KEY_MIN_ROWS, STREAM_BATCH_BYTES
from tests.statements import REFERENCE_SQL
from tests.support import assert_matches_sql, session_settings

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)

# Disable broadcast joins, lower the hot key threshold to two rows, process one file per
# micro-batch, and use a time zone with daylight saving time.
STRESS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_MIN_ROWS: "1",
    STREAM_BATCH_BYTES: "1",
    "spark.sql.session.timeZone": "America/New_York",
}


def compare_all(spark, sf_dir: str) -> dict[object, Future]:
    """Compare each query with its reference SQL and return one future per query.

    Comparisons run concurrently because small queries spend most of their time waiting.
    """

    def check_query(query) -> None:
        assert_matches_sql(query(spark, sf_dir), sf_dir, REFERENCE_SQL[query])

    with ThreadPoolExecutor(6) as pool:
        return {query: pool.submit(check_query, query) for query in REFERENCE_SQL}


@pytest.fixture(scope="module")
def on_samples(spark, medium):
    return compare_all(spark, medium)


@pytest.fixture(scope="module")
def on_odd_rows(spark, odd_rows):
    with session_settings(spark, STRESS_CONF):
        return compare_all(spark, odd_rows)


@pytest.fixture(scope="module")
def on_no_rows(spark, no_rows):
    return compare_all(spark, no_rows)


@parametrize_queries
def test_matches_sql_on_sample_tables(on_samples, query):
    on_samples[query].result()


@parametrize_queries
def test_matches_sql_on_edge_cases_using_large_data_code_paths(on_odd_rows, query):
    on_odd_rows[query].result()


@parametrize_queries
def test_matches_sql_on_empty_tables(on_no_rows, query):
    on_no_rows[query].result()
