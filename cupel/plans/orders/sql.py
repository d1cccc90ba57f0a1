"""DuckDB reference SQL for testing the order queries, independent of the Spark code."""

from cupel.operators.sql import json_number, json_object, json_text

FIELDS = "order_id, product, quantity, price, country, customer_id"

DECODED_LINES = f"""
    SELECT *, quantity * price AS total_amount,
           coalesce(quantity > 0 AND price > 0, false) AS is_sale,
           row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, line_id) = 1 AS is_first
    FROM (
        SELECT *, {json_text("order_id")} AS order_id, {json_text("product")} AS product,
               {json_number("quantity", "INT")} AS quantity, {json_number("price")} AS price,
               {json_text("country")} AS country, {json_text("customer_id")} AS customer_id
        FROM (SELECT *, {json_object("raw_line")} AS doc FROM order_feed)
        WHERE trim(raw_line, ' ') <> ''
    )
"""

BRONZE = f"SELECT {FIELDS} FROM ({DECODED_LINES})"

SILVER = (
    f"SELECT {FIELDS}, total_amount FROM ({DECODED_LINES}) WHERE is_first AND is_sale"
)

TOP_PRODUCTS = f"""
    SELECT product, sum(total_amount) AS total_revenue FROM ({SILVER}) GROUP BY ALL
    ORDER BY round(sum(total_amount), 2) DESC, product NULLS FIRST LIMIT 10
"""

COUNTRY_REVENUE = f"""
    SELECT country, sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order
    FROM ({SILVER}) GROUP BY ALL
"""

TABLE_TOTALS = f"""
    WITH countries AS ({COUNTRY_REVENUE})
    SELECT 'bronze' AS table_name, count(*) AS row_count, sum(quantity)::DOUBLE AS control_total
    FROM ({BRONZE})
    UNION ALL SELECT 'silver', count(*), sum(total_amount) FROM ({SILVER})
    UNION ALL SELECT 'top_products', count(*), sum(total_revenue) FROM ({TOP_PRODUCTS})
    UNION ALL SELECT 'revenue_by_country', count(*), sum(total_revenue) FROM countries
    UNION ALL SELECT 'avg_order_by_country', count(*), sum(avg_order) FROM countries
"""

FORMAT_VIOLATIONS = f"""
    WITH decoded AS ({DECODED_LINES})
    SELECT line_id, 'malformed_line' AS check_name, file_name, raw_line AS bad_value
    FROM decoded WHERE doc IS NULL
    UNION ALL SELECT line_id, 'order_id_format', file_name, order_id
    FROM decoded WHERE NOT regexp_full_match(order_id, 'ORD-[0-9]+-[0-9]+')
    UNION ALL SELECT line_id, 'customer_id_format', file_name, customer_id
    FROM decoded WHERE NOT regexp_full_match(customer_id, 'CUST-[0-9]+')
"""

LINE_RECONCILIATION = f"""
    WITH fates AS (
        SELECT feed.file_name, total_amount,
               CASE WHEN decoded.line_id IS NULL THEN 'blank' WHEN doc IS NULL THEN 'malformed'
                    WHEN NOT is_first THEN 'duplicate' WHEN NOT is_sale THEN 'invalid'
                    ELSE 'silver' END AS fate
        FROM order_feed feed LEFT JOIN ({DECODED_LINES}) decoded ON decoded.line_id = feed.line_id
    )
    SELECT file_name, count(*) AS line_count,
           count(*) FILTER (fate = 'blank') AS blank_lines,
           count(*) FILTER (fate = 'malformed') AS malformed_lines,
           count(*) FILTER (fate = 'duplicate') AS duplicate_lines,
           count(*) FILTER (fate = 'invalid') AS invalid_lines,
           count(*) FILTER (fate = 'silver') AS silver_lines,
           coalesce(sum(total_amount) FILTER (fate = 'silver'), 0) AS silver_revenue
    FROM fates GROUP BY ALL
"""

CURRENT_ORDERS = f"""
    SELECT {FIELDS}, total_amount,
           min(arrived_at::DATE) OVER (PARTITION BY order_id) AS first_load,
           arrived_at::DATE AS last_load
    FROM ({DECODED_LINES}) WHERE order_id <> '' AND is_sale
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, line_id DESC) = 1
"""
