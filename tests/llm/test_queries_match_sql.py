"""Test that corpus queries with a SQL equivalent match its results in DuckDB."""

import duckdb
import pytest

from cupel.llm import queries, sql
from cupel.sources.tables import input_path
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_rows


@pytest.fixture(scope="module", params=["samples", "odd rows", "no rows"])
def corpus(request, spark, small, tmp_path_factory) -> str:
    if request.param == "samples":
        return small
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = [text for _, text in EDGE_CASE_TEXTS] if request.param == "odd rows" else []
    docs_df = make_documents_df(spark, enumerate(texts, start=-3))
    docs_df.write.parquet(input_path(data_dir, "documents"))
    pages_df = docs_df.selectExpr(
        "doc_id AS page_id", "string(NULL) AS url", "text AS html"
    )
    pages_df.write.parquet(input_path(data_dir, "pages"))
    return data_dir


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.rule_verdicts, sql.BASE_MEASUREMENTS_SQL),
        (queries.repeated_bytes, sql.REPEATED_BYTES_SQL),
        (queries.archived_pages, sql.ARCHIVE_RECORDS_SQL),
    ],
    ids=["rules", "repeats", "archives"],
)
def test_query_matches_reference_sql(spark, corpus, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.register(
                name, queries.read_corpus_table(spark, corpus, name).toArrow()
            )
        expected = conn.sql(statement)
        assert_rows(query(spark, corpus).select(expected.columns), expected.fetchall())
