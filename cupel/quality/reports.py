"""Data quality reports across runs. Each takes the result of ``AuditLog.runs``.

Each window partition holds one row per run of a check, regardless of the audited data volume.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    lead,
    max_by,
    row_number,
    substring_index,
    when,
    zeroifnull,
)


def trend(runs: DataFrame) -> DataFrame:
    """Add ``previous_pct``, the bad row percentage from the previous run of the same check."""
    return runs.withColumn(
        "previous_pct", lag("bad_row_pct").over(_build_run_order_window())
    )


def history(runs: DataFrame) -> DataFrame:
    """Summarize each check's runs by status, bad rows, failure rates and longest failure streak.

    ``latest_pct`` is the latest run's bad row percentage; ``earlier_pct`` averages all other runs.
    """
    is_failed = col("status") == "FAIL"
    bad_pct = col("bad_row_pct")
    run_window = _build_run_order_window()
    last_passing_position = F.max(when(~is_failed, col("place"))).over(run_window)
    return (
        runs.withColumn("place", row_number().over(run_window).cast("bigint"))
        .withColumns(
            {
                "streak": col("place") - zeroifnull(last_passing_position),
                "is_latest": lead("place").over(run_window).isNull(),
            }
        )
        .groupBy("check_name")
        .agg(
            count("*").alias("run_count"),
            count_if(col("status") == "WARN").alias("warn_runs"),
            count_if(is_failed).alias("fail_runs"),
            F.sum("bad_row_count").alias("bad_rows"),
            F.max(bad_pct).alias("worst_pct"),
            max_by(bad_pct, "place").alias("latest_pct"),
            avg(when(~col("is_latest"), bad_pct)).alias("earlier_pct"),
            F.max("streak").alias("longest_fail_streak"),
        )
    )


def _build_run_order_window() -> WindowSpec:
    """Order each check's runs by time, then by key, with ``poll_id=9`` before ``poll_id=10``."""
    numeric_suffix = substring_index("run_key", "=", -1).try_cast("bigint")
    return Window.partitionBy("check_name").orderBy("run_at", numeric_suffix, "run_key")
