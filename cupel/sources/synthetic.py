"""Synthetic data of any size for trying out and load-testing the order and star schema jobs.

Every value is derived deterministically from the row ID, so a retried task writes the same rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, element_at, expr, lit, pmod, xxhash64

from cupel.sources.tables import create_dataframe

# Products and countries for a fictional assay supply shop.
PRODUCTS = ("Crucible", "Tongs", "Bellows", "Scale", "Touchstone", "Mould")
COUNTRIES = ("Aurelia", "Argentia", "Cupria", "Ferria", "Stannia")


def generate_orders(
    spark: SparkSession,
    num_rows: int,
    batch_size: int = 5,
    num_customers: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Generate orders with IDs ``ORD-<batch>-<n>``, quantities 1-10 and prices 10.00-500.00."""

    def random_int(field: str, low: int, high: int) -> Column:
        hash_value = xxhash64("id", lit(f"{field}/{seed}"))
        return (low + pmod(hash_value, high - low + 1)).cast("int")

    def random_choice(field: str, choices: Sequence[str]) -> Column:
        return element_at(lit(list(choices)), random_int(field, 1, len(choices)))

    return spark.range(num_rows).select(
        expr(f"concat('ORD-', id DIV {batch_size}, '-', id % {batch_size})").alias(
            "order_id"
        ),
        random_choice("product", PRODUCTS).alias("product"),
        random_int("quantity", 1, 10).alias("quantity"),
        (random_int("cents", 1_000, 50_000) / 100).alias("price"),
        random_choice("country", COUNTRIES).alias("country"),
        concat(lit("CUST-"), random_int("customer", 1, num_customers)).alias(
            "customer_id"
        ),
    )


def generate_star_schema(
    spark: SparkSession, num_orders: int, num_customers: int = 100
) -> dict[str, DataFrame]:
    """Generate the shop's three star schema tables by name, assigning foreign keys round-robin."""
    return {
        "shop_orders": spark.range(num_orders).selectExpr(
            "id AS order_id",
            f"id % {num_customers} AS customer_id",
            f"id % {len(COUNTRIES)} AS country_id",
            "double(id % 10) AS amount",
        ),
        "shop_customers": spark.range(num_customers).selectExpr(
            "id AS customer_id", "concat('Customer_', id) AS name", "id % 3 AS tier"
        ),
        "shop_countries": create_dataframe(
            spark, enumerate(COUNTRIES), "country_id bigint, country_name string"
        ),
    }
