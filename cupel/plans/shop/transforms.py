"""Transforms that join orders to the country and customer dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, grouping

from cupel.operators.joins import lookup, flag_unmatched
from cupel.operators.sizing import fits_broadcast


def enrich_orders(
    orders: DataFrame, customers: DataFrame, countries: DataFrame
) -> DataFrame:
    """Add customer and country attributes to orders, keeping only orders that match both."""
    with_customer = lookup(orders, customers, ["customer_id"], "inner")
    return lookup(with_customer, countries, ["country_id"], "inner", key_source=orders)


def find_orphan_orders(
    orders: DataFrame, customers: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return orders referencing an unknown customer or country. Null keys are not flagged."""
    flagged = flag_unmatched(
        orders, "customer_id", customers, "customer_id", "unknown_customer"
    )
    flagged = flag_unmatched(
        flagged, "country_id", countries, "country_id", "unknown_country"
    )
    return flagged.filter("unknown_customer OR unknown_country")


def compute_star_metrics(
    orders: DataFrame, customers: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute revenue by country and order count by tier in one pass, to avoid caching the join."""
    return (
        _compute_order_metrics(orders, countries, summed=not fits_broadcast(customers))
        .join(customers, "customer_id")
        .groupingSets([["country_name"], ["tier"]], "country_name", "tier")
        .agg(
            (grouping("tier") == 1).alias("by_country"),
            F.sum("revenue").alias("revenue"),
            F.sum("orders").alias("orders"),
        )
        .selectExpr(
            "if(by_country, 'revenue_by_country', 'orders_by_tier') AS metric",
            "if(by_country, country_name, string(tier)) AS group_key",
            "if(by_country, revenue, NULL) AS total_revenue",
            "if(by_country, NULL, orders) AS total_orders",
        )
    )


def restate_by_tier(
    orders: DataFrame, countries: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Compute order count and revenue by country and tier for two customer table snapshots.

    The tier is wrapped in a struct to distinguish a null tier from a missing customer.
    """
    return (
        _compute_order_metrics(
            orders, countries, summed=not all(map(fits_broadcast, (before, after)))
        )
        .join(
            before.selectExpr("customer_id", "struct(tier) AS before"),
            "customer_id",
            "left",
        )
        .join(
            after.selectExpr("customer_id", "struct(tier) AS after"),
            "customer_id",
            "left",
        )
        .unpivot(
            ["country_name", "orders", "revenue"],
            ["before", "after"],
            "state",
            "customer",
        )
        .filter("customer IS NOT NULL")
        .groupBy("country_name", col("customer.tier").alias("tier"))
        .agg(
            *(
                expr(
                    f"nvl(sum(if(state = '{state}', {metric}, 0)), 0) AS {metric}_{state}"
                )
                for state in ("before", "after")
                for metric in ("orders", "revenue")
            )
        )
    )


def _compute_order_metrics(
    orders: DataFrame, countries: DataFrame, *, summed: bool
) -> DataFrame:
    """Return ``orders`` and ``revenue`` for known countries, ready to join to customers.

    Set ``summed`` when that join needs a shuffle. It pre-aggregates to one row per customer and
    country, so high-volume customers don't skew the join.
    """
    with_country = lookup(orders, countries, ["country_id"], "inner")
    if not summed:
        return with_country.selectExpr(
            "customer_id", "country_name", "1 AS orders", "amount AS revenue"
        )
    return with_country.groupBy("customer_id", "country_name").agg(
        count("*").alias("orders"), F.sum("amount").alias("revenue")
    )
