"""Operations on time intervals, given in epoch seconds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    call_function,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    struct,
    transform,
    try_subtract,
    when,
)

from cupel.functions.times import floor_seconds, shift_seconds
from cupel.operators.joins import lookup


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
    aggs: Sequence[Column],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` seconds apart.

    ``aggs`` must be aggregates that can be reapplied to their own results, such as sum and max.
    Intervals that start in the same ``max_gap``-second bucket always merge and are pre-aggregated
    before the shuffle, so the window sees one row per key and bucket, even for hot keys.
    """
    merge_aggs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *aggs,
    ]
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, floor_seconds(start_col, max_gap))
        .agg(*merge_aggs)
        .withColumn(
            "_opens",
            when(try_subtract(start_col, prev_max_end) <= max_gap, 0).otherwise(1),
        )
        .withColumn("_number", F.sum("_opens").over(window))
        .groupBy(*keys, "_number")
        .agg(*merge_aggs)
        .drop("_number")
    )


def nearest_in_time(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
) -> DataFrame:
    """Add the struct ``nearest``: the ``lookup_df`` row with the same key and the closest time.

    It is null if no row is within ``tolerance`` seconds, and ties go to the earlier row.
    ``lookup_df`` must have at most one row per key and second. Time is bucketed, and each row is
    compared only with the candidates in range of its bucket, which are bounded even for hot keys.
    """

    def to_bucket(seconds: Column) -> Column:
        return call_function("div", seconds, lit(2 * tolerance + 1))

    def with_gap(candidate: Column) -> Column:
        return struct(
            F.abs(candidate[time_col] - col(time_col)).alias("gap"),
            candidate.alias("row"),
        )

    buckets = sequence(
        *(
            to_bucket(shift_seconds(col(time_col), offset))
            for offset in (-tolerance, tolerance)
        )
    )
    value_cols = [name for name in lookup_df.columns if name not in (*keys, time_col)]
    candidates_df = (
        lookup_df.withColumn("_stretch", explode(buckets))
        .groupBy(*keys, "_stretch")
        .agg(collect_list(struct(time_col, *value_cols)).alias("_nearby"))
    )
    return (
        lookup(
            df.withColumn("_stretch", to_bucket(col(time_col))),
            candidates_df,
            [*keys, "_stretch"],
        )
        .withColumn("_best", array_min(transform("_nearby", with_gap)))
        .select(
            *df.columns,
            expr(f"if(_best.gap <= {tolerance}, _best.row, NULL) AS nearest"),
        )
    )
