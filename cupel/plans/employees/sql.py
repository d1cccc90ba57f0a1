"""DuckDB reference SQL for testing the employee query, independent of the Spark code."""

# DuckDB's upper() maps characters one to one, so replace the sharp s with "ss" first.
ABOVE_AVERAGE = """
    SELECT *, upper(replace(name, 'ß', 'ss')) AS name_upper FROM employees
    QUALIFY salary::HUGEINT * count(salary) OVER () > sum(salary) OVER ()
"""
