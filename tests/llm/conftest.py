"""Small corpus fixtures for the operator tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, EDGE_CASE_TEXTS)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, [])
