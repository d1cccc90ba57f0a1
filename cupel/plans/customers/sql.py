"""DuckDB reference SQL for testing the customer queries, independent of the Spark code."""

from cupel.quality.sql import REPORT_FROM_COUNTS

_STATES = """
    SELECT customer_id, name, tier, 0 AS batch_no, NULL::BIGINT AS update_id FROM shop_customers
    UNION ALL
    SELECT customer_id, name, tier, batch_no, update_id FROM customer_updates
    WHERE customer_id IS NOT NULL
"""
_IS_LATEST = """
    row_number() OVER (PARTITION BY customer_id ORDER BY batch_no DESC, update_id DESC) = 1
"""

LATEST_STATES = f"SELECT * FROM ({_STATES}) QUALIFY {_IS_LATEST}"

MERGED = (
    f"SELECT customer_id, name, tier, batch_no AS last_batch FROM ({LATEST_STATES})"
)

AS_OF_VERSION_3 = f"""
    SELECT customer_id, name, tier FROM ({_STATES}) WHERE batch_no <= 3 QUALIFY {_IS_LATEST}
"""

CHANGES_SINCE_VERSION_2 = f"""
    SELECT n.customer_id, if(o.customer_id IS NULL, 'inserted', 'updated') AS change,
           o.name AS old_name, o.tier AS old_tier, n.name AS new_name, n.tier AS new_tier
    FROM ({LATEST_STATES}) n
    LEFT JOIN (SELECT * FROM ({_STATES}) WHERE batch_no <= 2 QUALIFY {_IS_LATEST}) o
        ON o.customer_id = n.customer_id
    WHERE o.customer_id IS NULL OR o.name IS DISTINCT FROM n.name OR o.tier IS DISTINCT FROM n.tier
"""

RESTORE_STAGES = f"""
    WITH numbers AS (
        SELECT coalesce(max(batch_no), 0) AS latest,
               count(DISTINCT batch_no) FILTER (batch_no > 4)::INT AS merged_again
        FROM customer_updates
    )
    SELECT 'before' AS stage, customer_id, latest AS version_no, name, tier
    FROM ({LATEST_STATES}), numbers
    UNION ALL
    SELECT 'restored', customer_id, latest + 1, name, tier FROM ({AS_OF_VERSION_3}), numbers
    UNION ALL
    SELECT 'current', customer_id, latest + 1 + merged_again, name, tier
    FROM ({_STATES}), numbers WHERE batch_no <> 4 QUALIFY {_IS_LATEST}
"""

DELETION_OUTCOMES = f"""
    WITH later AS (SELECT * FROM ({_STATES}) WHERE batch_no > 3 QUALIFY {_IS_LATEST})
    SELECT customer_id,
           CASE WHEN o.customer_id IS NULL THEN 'new'
                WHEN buyer IS NOT NULL THEN 'kept'
                WHEN n.customer_id IS NULL THEN 'deleted' ELSE 'returned' END AS outcome,
           o.name AS old_name, o.tier AS old_tier,
           if(n.customer_id IS NULL AND outcome = 'kept', o.name, n.name) AS new_name,
           if(n.customer_id IS NULL AND outcome = 'kept', o.tier, n.tier) AS new_tier
    FROM ({AS_OF_VERSION_3}) o FULL JOIN later n USING (customer_id)
    LEFT JOIN (SELECT DISTINCT customer_id AS buyer FROM shop_orders) ON buyer = o.customer_id
"""

STATE_TIMELINE = f"""
    SELECT customer_id, name, tier, batch_no AS valid_from,
           lead(batch_no) OVER (PARTITION BY customer_id ORDER BY batch_no) AS valid_to
    FROM (
        SELECT * FROM (
            SELECT * FROM ({_STATES})
            QUALIFY rank() OVER (PARTITION BY customer_id, batch_no ORDER BY update_id DESC) = 1
        )
        WINDOW earlier AS (PARTITION BY customer_id ORDER BY batch_no)
        QUALIFY row_number() OVER earlier = 1 OR name IS DISTINCT FROM lag(name) OVER earlier
             OR tier IS DISTINCT FROM lag(tier) OVER earlier
    )
"""

TABLE_HISTORY = """
    WITH offered AS (
        SELECT *, min(batch_no) OVER (PARTITION BY customer_id) AS first_batch
        FROM (SELECT customer_id, 0 AS batch_no FROM shop_customers
              UNION ALL SELECT customer_id, batch_no FROM customer_updates)
    ), versions AS (
        SELECT batch_no AS version_no, if(batch_no = 0, 'WRITE', 'MERGE') AS operation,
               count(first_batch) AS source_rows,
               count(first_batch) - count(customer_id) AS rejected_rows,
               count(DISTINCT customer_id) FILTER (first_batch = batch_no) AS inserted_rows,
               count(DISTINCT customer_id) FILTER (first_batch < batch_no) AS updated_rows
        FROM (SELECT * FROM offered UNION ALL SELECT NULL, 0, NULL) GROUP BY batch_no
    )
    SELECT *, sum(inserted_rows) OVER (ORDER BY version_no)::BIGINT AS table_rows FROM versions
"""

UPDATE_AUDIT = f"""
    WITH judged AS (
        SELECT customer_id IS NULL AS no_id, tier NOT BETWEEN 0 AND 2 AS bad_tier,
               customer_id IS NOT NULL
                   AND customer_id NOT IN (SELECT customer_id FROM shop_customers) AS stranger,
               tier > 0 AND name IS NULL AS nameless,
               name = '' OR name <> trim(name, ' ') AS untidy
        FROM customer_updates
    ), counts AS (
        SELECT count(*) AS total_rows, count(*) FILTER (no_id) AS not_null,
               count(*) FILTER (bad_tier) AS "range", count(*) FILTER (stranger) AS referential,
               count(*) FILTER (nameless) AS business_logic, count(*) FILTER (untidy) AS format,
               count(*) FILTER (no_id OR bad_tier OR stranger OR nameless OR untidy) AS any_rule,
               (SELECT count(*) FROM (
                    SELECT 1 FROM customer_updates GROUP BY batch_no, customer_id
                    HAVING count(customer_id) > 1)) AS uniqueness
        FROM judged
    )
    {REPORT_FROM_COUNTS}
"""
