"""DuckDB reference queries for the retail tests, written independently of the Spark code."""

_INVOICE_TIME = """
    CASE WHEN regexp_full_match(cell, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
              AND cell NOT LIKE '%/0000 %'
         THEN try_strptime(cell, '%m/%d/%Y %H:%M') END
"""

_PARSED_LINES = r"""
    SELECT *, trim(invoice_date, ' ') AS cell,
           nullif(regexp_extract(quantity, '^ *(-?[0-9]{1,9}(\.[0-9]+)?) *$', 1), '')
               ::DECIMAL(38, 28) AS units,
           nullif(regexp_extract(unit_price, '^ *(-?[0-9]{1,9}(\.[0-9]+)?) *$', 1), '') AS price
    FROM retail_lines
"""

_CLEAN_WITH_EXACT_TOTAL = f"""
    SELECT invoice_no, stock_code, description, trunc(units)::INT AS quantity,
           {_INVOICE_TIME} AS invoice_time, price::DOUBLE AS unit_price, customer_id, country,
           trunc(units)::INT * price::DOUBLE AS total_price,
           trunc(units)::INT * price::DECIMAL(27, 18) AS exact_total
    FROM ({_PARSED_LINES}) WHERE units > 0 AND price::DOUBLE > 0 AND customer_id IS NOT NULL
"""

CLEAN_LINES = f"SELECT * EXCLUDE exact_total FROM ({_CLEAN_WITH_EXACT_TOTAL})"

LINE_RECONCILIATION = f"""
    SELECT country, 'clean' AS outcome, count(*) AS line_count, sum(total_price) AS total_price
    FROM ({CLEAN_LINES}) GROUP BY country
    UNION ALL
    SELECT country,
           CASE WHEN units IS NULL OR price IS NULL THEN 'unreadable'
                WHEN units <= 0 THEN 'not_sold' WHEN price::DOUBLE <= 0 THEN 'not_charged'
                WHEN customer_id IS NULL THEN 'guest' END AS outcome,
           count(*), sum(trunc(units)::INT * price::DOUBLE)
    FROM ({_PARSED_LINES}) WHERE outcome IS NOT NULL GROUP BY ALL
"""

TOP_CUSTOMER_LINES = f"""
    WITH clean AS ({_CLEAN_WITH_EXACT_TOTAL})
    SELECT customer_id, invoice_no, stock_code, description, quantity, invoice_time, unit_price,
           total_price,
           sum(total_price) OVER (PARTITION BY customer_id
               ORDER BY invoice_time NULLS FIRST, invoice_no NULLS FIRST, stock_code NULLS FIRST,
                        description NULLS FIRST, quantity, unit_price, clean.country NULLS FIRST
               ROWS UNBOUNDED PRECEDING) AS cumulative_sum,
           nullif(country, '') AS country
    FROM clean
    WHERE customer_id IN (
        SELECT customer_id FROM clean GROUP BY 1 ORDER BY sum(exact_total) DESC, 1 LIMIT 5
    )
"""

RANK_BY_COUNTRY = f"""
    SELECT country, customer_id, sum(exact_total)::DOUBLE AS total_spend,
           dense_rank() OVER (PARTITION BY country ORDER BY sum(exact_total) DESC)::INT
               AS spend_rank
    FROM ({_CLEAN_WITH_EXACT_TOTAL}) GROUP BY country, customer_id
"""

DAILY_RUNNING_SPEND = f"""
    SELECT *, sum(day_spend) OVER (PARTITION BY customer_id ORDER BY invoice_day)
        AS cumulative_spend
    FROM (
        SELECT customer_id, invoice_time::DATE AS invoice_day, count(*) AS line_count,
               sum(total_price) AS day_spend
        FROM ({CLEAN_LINES}) WHERE invoice_time IS NOT NULL GROUP BY ALL
    )
"""

# Exact distinct counts for validating the HyperLogLog estimates.
EXACT_DISTINCT_CUSTOMERS = f"""
    SELECT CASE grouping(country, invoice_month) WHEN 0 THEN 'country_month' WHEN 1 THEN 'country'
                ELSE 'all' END AS grain,
           country, invoice_month, count(*) AS line_count, count(DISTINCT customer_id) AS customers
    FROM (SELECT *, date_trunc('month', invoice_time)::DATE AS invoice_month FROM ({CLEAN_LINES}))
    GROUP BY ROLLUP (country, invoice_month) HAVING count(*) > 0
"""

COLUMN_TYPES = " UNION ALL ".join(
    rf"""
    SELECT '{column}' AS column_name,
           CASE WHEN bool_and(kind = 'integer') THEN 'bigint'
                WHEN bool_and(kind IN ('integer', 'decimal')) THEN 'double'
                WHEN bool_and(kind = 'time') THEN 'timestamp' ELSE 'string' END AS inferred_type,
           count(*) - count(kind) AS missing_cells,
           count(*) FILTER (kind = 'integer') AS integer_cells,
           count(*) FILTER (kind = 'decimal') AS decimal_cells,
           count(*) FILTER (kind = 'time') AS time_cells,
           count(*) FILTER (kind = 'other') AS other_cells
    FROM (
        SELECT CASE WHEN regexp_full_match(cell, '-?[0-9]{{1,18}}') THEN 'integer'
                    WHEN regexp_full_match(cell, '-?[0-9]{{1,18}}\.[0-9]+') THEN 'decimal'
                    WHEN {_INVOICE_TIME} IS NOT NULL THEN 'time' WHEN cell <> '' THEN 'other' END AS kind
        FROM (SELECT trim({column}::VARCHAR, ' ') AS cell FROM retail_lines)
    )
    """
    for column in (
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
        "country",
    )
)

FREQUENT_BASKETS = f"""
    WITH RECURSIVE contents AS (
        SELECT DISTINCT invoice_no, stock_code FROM ({CLEAN_LINES})
        WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
    ), total AS (
        SELECT count(DISTINCT invoice_no) AS baskets FROM contents
    ), holders AS (
        SELECT invoice_no, [stock_code] AS codes FROM contents
        UNION ALL
        SELECT * FROM (
            SELECT invoice_no, list_append(codes, stock_code) AS longer
            FROM holders JOIN contents USING (invoice_no) WHERE stock_code > codes[-1]
        )
        QUALIFY 200 * count(*) OVER (PARTITION BY longer)
            >= (SELECT greatest(baskets, 1000) FROM total)
    )
    SELECT array_to_string(codes, ',') AS stock_codes, len(codes)::INT AS set_size,
           count(*) AS basket_count, count(*) / (SELECT baskets FROM total) AS support
    FROM holders WHERE len(codes) > 1 GROUP BY codes
"""
