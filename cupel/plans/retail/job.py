"""Retail job: read CSV files and write the top customers' invoice lines, partitioned by country."""

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.retail.transforms import get_top_customer_lines
from cupel.sources import schemas
from cupel.sources.csv_files import CsvSource, report_unreadable_cells
from cupel.sources.tables import computed_once, publish

_INVOICE_SOURCE = CsvSource(
    schemas.RETAIL_LINES, required=("quantity", "unit_price", "customer_id")
)


def publish_top_customers(
    spark: SparkSession, source: str, root: str | None, count: int = 5
) -> DataFrame:
    """Overwrite the ``top_customers`` table and read it back. An empty country is read as null.

    The files are parsed once. Selecting the top customers then reads only three of the
    materialized columns.
    """
    with computed_once(_INVOICE_SOURCE.read(spark, source)) as lines:
        report_unreadable_cells(lines, source)
        return publish(
            get_top_customer_lines(lines, count), root, "top_customers", "country"
        )
