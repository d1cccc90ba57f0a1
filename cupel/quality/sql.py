"""DuckDB reference SQL for audit percentages and statuses, used by the tests."""

# SELECT expressions over bad_row_count and total_rows, using exact integer arithmetic.
ROUNDED_PERCENT = """
    ((2000000 * bad_row_count + total_rows) // (2 * greatest(total_rows, 1))) / 10000 AS bad_row_pct
"""
STATUS_AT_FIVE_PERCENT = """
    CASE WHEN 20 * bad_row_count > total_rows THEN 'FAIL'
         WHEN bad_row_count > 0 THEN 'WARN' ELSE 'OK' END AS status
"""

# Unpivot the single-row `counts` table (total_rows plus one column per check) into the report.
REPORT_FROM_COUNTS = f"""
    SELECT check_name, bad_row_count, {ROUNDED_PERCENT}, {STATUS_AT_FIVE_PERCENT}
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE total_rows) INTO NAME check_name VALUE bad_row_count)
"""
