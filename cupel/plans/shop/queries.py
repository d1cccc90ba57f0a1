"""Queries over the ``shop_orders``, ``shop_customers`` and ``shop_countries`` tables."""

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.customers.merging import apply_updates
from cupel.plans.shop import transforms
from cupel.sources.tables import publish, read_input


def shop_star_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute revenue by country and order count by tier for orders matching both dimensions."""
    return transforms.compute_star_metrics(*_read_star_tables(spark, sf_dir))


def shop_enriched_orders(
    spark: SparkSession, sf_dir: str, root: str | None = None
) -> DataFrame:
    """Write orders enriched with customer and country attributes, partitioned by country."""
    enriched = transforms.enrich_orders(*_read_star_tables(spark, sf_dir))
    return publish(enriched, root, "enriched_orders", "country_name")


def shop_orphan_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return orders whose customer or country is missing from its dimension table."""
    return transforms.find_orphan_orders(*_read_star_tables(spark, sf_dir))


def shop_tier_revenue_restated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute order count and revenue by country and tier, before and after customer updates."""
    orders, customers, countries = _read_star_tables(spark, sf_dir)
    updated_customers = apply_updates(
        customers, read_input(spark, sf_dir, "customer_updates")
    )
    return transforms.restate_by_tier(orders, countries, customers, updated_customers)


def _read_star_tables(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    table_names = ("shop_orders", "shop_customers", "shop_countries")
    return [read_input(spark, sf_dir, name) for name in table_names]
