"""DuckDB reference queries for the shop tests, written independently of the Spark code."""

from cupel.plans.customers.sql import LATEST_STATES

ENRICHED_ORDERS = """
    SELECT order_id, customer_id, country_id, amount, name, tier, country_name
    FROM shop_orders JOIN shop_customers USING (customer_id) JOIN shop_countries USING (country_id)
"""

STAR_METRICS = f"""
    WITH matched AS ({ENRICHED_ORDERS})
    SELECT 'revenue_by_country' AS metric, country_name AS group_key,
           sum(amount) AS total_revenue, NULL::BIGINT AS total_orders
    FROM matched GROUP BY country_name
    UNION ALL SELECT 'orders_by_tier', tier::VARCHAR, NULL, count(*) FROM matched GROUP BY tier
"""

ORPHAN_ORDERS = """
    SELECT o.*, o.customer_id IS NOT NULL AND c.customer_id IS NULL AS unknown_customer,
           o.country_id IS NOT NULL AND n.country_id IS NULL AS unknown_country
    FROM shop_orders o
    LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
    LEFT JOIN shop_countries n ON n.country_id = o.country_id
    WHERE unknown_customer OR unknown_country
"""

TIER_REVENUE_RESTATED = f"""
    SELECT country_name, tier, count(*) FILTER (NOT merged) AS orders_before,
           coalesce(sum(amount) FILTER (NOT merged), 0) AS revenue_before,
           count(*) FILTER (merged) AS orders_after,
           coalesce(sum(amount) FILTER (merged), 0) AS revenue_after
    FROM shop_orders
    JOIN shop_countries USING (country_id)
    JOIN (SELECT customer_id, tier, false AS merged FROM shop_customers
          UNION ALL SELECT customer_id, tier, true FROM ({LATEST_STATES})) USING (customer_id)
    GROUP BY ALL
"""
