"""Queries over the ``retail_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.profiling import infer_column_types
from cupel.operators.sizing import spread
from cupel.plans.retail import models, transforms
from cupel.plans.retail.job import publish_top_customers
from cupel.sources.csv_files import write_csv
from cupel.sources.folders import resolve_output_folder
from cupel.sources.tables import read_input


def retail_top_customers(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Run the retail CSV job to write the top five customers' lines, partitioned by country."""
    csv_folder = resolve_output_folder(spark, None, "retail_csv")
    write_csv(spread(_read_retail_lines(spark, sf_dir)), csv_folder)
    return publish_top_customers(spark, csv_folder, root)


def retail_clean_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return paid invoice lines that have a customer ID, with typed columns and line totals."""
    return transforms.clean_lines(_read_retail_lines(spark, sf_dir))


def retail_line_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the line counts and amounts kept and dropped during cleaning, by country."""
    return transforms.reconcile_lines(_read_retail_lines(spark, sf_dir))


def retail_infer_column_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each column's data type and report the values that prevent a narrower type."""
    return infer_column_types(spread(_read_retail_lines(spark, sf_dir)))


def retail_customer_rank_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's dense rank by spend within each country."""
    return transforms.rank_by_country(_read_retail_lines(spark, sf_dir))


def retail_customer_running_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's daily and cumulative spend."""
    return transforms.compute_daily_running_spend(retail_clean_lines(spark, sf_dir))


def retail_distinct_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate distinct customer counts by country and month, by country and overall."""
    return transforms.estimate_distinct_customers(retail_clean_lines(spark, sf_dir))


def retail_frequent_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return frequent product itemsets with a minimum support of 0.5% of baskets."""
    return transforms.find_frequent_itemsets(_read_retail_lines(spark, sf_dir))


def retail_product_recommendations(
    spark: SparkSession, sf_dir: str, root: str | None = None, count: int = 10
) -> DataFrame:
    """Train and save a recommender, then recommend ``count`` unpurchased products per customer."""
    model_folder = resolve_output_folder(spark, root, "taste_model")
    return models.offers(
        _read_retail_lines(spark, sf_dir), model_folder, count, train=True
    )


def _read_retail_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_input(spark, sf_dir, "retail_lines")
