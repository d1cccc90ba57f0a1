"""Sigma clipping: iteratively remove each group's outliers until none remain.

Values are pre-aggregated into counts, so duplicates add no cost. Only one row per group is stored
between passes, since a group's bounds identify its retained values. Each pass is one aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    stddev_pop,
)

from cupel.operators.joins import lookup
from cupel.sources.tables import computed_once, latest_only, materialize

_STAT_COLUMNS = ("value_count", "kept_count", "passes", "mean", "lowest", "highest")


def clip_outliers(
    df: DataFrame, key: str, value: str, *, sigma: float = 3.0, tolerance: float = 1e-6
) -> DataFrame:
    """Sigma-clip each key's non-null values and summarize the rest. Null keys form one group.

    Each pass removes values farther from the current mean than ``sigma`` population standard
    deviations plus ``tolerance``. The result has ``value_count``, ``kept_count``, the number of
    ``passes`` that removed values, and the ``mean``, ``lowest`` and ``highest`` retained value.
    """
    if sigma < 1:
        raise ValueError("fewer than one deviation could discard a whole group")
    values_df = df.filter(isnotnull(value)).select(
        col(key).alias("key"), col(value).cast("double").alias("value")
    )
    threshold = col("deviation") * sigma + tolerance
    has_outliers = F.expr("greatest(highest - mean, mean - lowest)") > threshold
    needs_clipping = has_outliers & F.expr("lowest < highest")

    with computed_once(
        values_df.groupBy("key", "value").count()
    ) as counts_df, latest_only() as checkpoint:
        stats_df = checkpoint(_initial_stats(values_df))
        while not stats_df.filter(needs_clipping).isEmpty():
            inliers_df = (
                lookup(
                    counts_df,
                    stats_df.filter(needs_clipping),
                    ["key"],
                    "inner",
                    null_safe=True,
                )
                .filter("value BETWEEN lowest AND highest")
                .filter(F.expr("abs(value - mean)") <= threshold)
            )
            stats_df = checkpoint(
                _inlier_stats(inliers_df).unionByName(stats_df.filter(~needs_clipping))
            )
        return materialize(stats_df.select(col("key").alias(key), *_STAT_COLUMNS))


def _initial_stats(values_df: DataFrame) -> DataFrame:
    return values_df.groupBy("key").agg(
        count("*").alias("value_count"),
        percentile_approx("value", 0.5, 100).alias("centre"),
        lit(0).alias("passes"),
        count("*").alias("kept_count"),
        avg("value").alias("mean"),
        stddev_pop("value").alias("deviation"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )


def _inlier_stats(inliers_df: DataFrame) -> DataFrame:
    """Recompute each group's statistics from its inliers.

    To avoid precision loss in the variance, values are shifted by the initial median, which is
    robust to outliers.
    """

    def weighted_mean(expr: str) -> str:
        return f"sum(({expr}) * count) / sum(count)"

    variance = f"{weighted_mean('pow(value - centre, 2)')} - pow({weighted_mean('value - centre')}, 2)"
    return inliers_df.groupBy("key", "value_count", "centre").agg(
        (F.max("passes") + 1).alias("passes"),
        F.sum("count").alias("kept_count"),
        F.expr(weighted_mean("value")).alias("mean"),
        F.expr(f"sqrt(greatest({variance}, 0))").alias("deviation"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
