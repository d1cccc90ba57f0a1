"""Skew-aware running sums, ranks and quantiles within groups.

A window function processes each group in one task. That suits ordinary groups, which need one
shuffle here. Hot groups are range-partitioned into ordered buckets instead: the buckets are
summed in parallel, and each is then offset by the total of the preceding buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    expr,
    lit,
    spark_partition_id,
    when,
)

from cupel.operators.joins import join_on, lookup
from cupel.operators.sizing import materialize_for_stats
from cupel.operators.skew import hot_key_predicate
from cupel.session import get_shuffle_partitions
from cupel.sources.tables import materialize

Ordering = Sequence[Column | str]


def running_sum(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, value: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the running sum of ``value`` per group, including the current row.

    Rows that tie on ``order_by`` are accumulated one at a time. Null is a valid key.
    """
    window_sum = _cumulative_sum(value, keys, order_by)
    is_hot = hot_key_predicate(df, keys)
    if is_hot is None:
        return df.withColumn(output_col, window_sum)
    hot_sums = _bucketed_running_sum(
        df.filter(is_hot), keys, order_by, value, output_col
    )
    return df.filter(~is_hot).withColumn(output_col, window_sum).unionByName(hot_sums)


def rank_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    rank_cols: Mapping[str, str],
    *,
    dense: bool = False,
) -> DataFrame:
    """Rank each group's rows, highest first; ``rank_cols`` maps output columns to value columns.

    Ties share a rank and leave a gap after it, unless ``dense``. Nulls rank last.
    """
    rank = dense_rank() if dense else F.rank()
    rank_exprs = {
        output_col: _rank_descending(rank, keys, value)
        for output_col, value in rank_cols.items()
    }
    is_hot = hot_key_predicate(df, keys)
    if is_hot is None:
        return df.withColumns(rank_exprs)

    ranked_df = hot_df = df.filter(is_hot)
    rank_increment = F.max(lit(1)) if dense else count("*")
    for output_col, value in rank_cols.items():
        value_ranks = hot_df.groupBy(*keys, value).agg(rank_increment.alias("_places"))
        value_ranks = _bucketed_running_sum(
            value_ranks, keys, [desc(value)], "_places", "_taken"
        )
        value_ranks = value_ranks.select(
            *keys, value, expr("int(_taken - _places + 1)").alias(output_col)
        )
        ranked_df = lookup(
            ranked_df, value_ranks, [*keys, value], null_safe=True, key_source=hot_df
        )
    return df.filter(~is_hot).withColumns(rank_exprs).unionByName(ranked_df)


def top_ranks(
    df: DataFrame, keys: Sequence[str], value: str, max_rank: int, output_col: str
) -> DataFrame:
    """Keep the rows with each group's top ``max_rank`` distinct values, adding their dense rank.

    Spark applies the rank limit in every task before the shuffle, so hot groups need no bucketing.
    """
    ranked_df = df.withColumn(output_col, _rank_descending(dense_rank(), keys, value))
    return ranked_df.filter(col(output_col) <= max_rank)


def quantiles(
    df: DataFrame, keys: Sequence[str], value: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's ``value_count`` and a column for each named discrete percentile.

    A percentile is the lowest value whose cumulative count reaches that percentage. Values are
    counted first, so the result is exact and only distinct values are shuffled. Quantile sketches
    would all have to be merged in a single task per group.
    """
    value_counts = materialize(df.dropna(subset=value).groupBy(*keys, value).count())
    group_sizes = materialize_for_stats(
        value_counts.groupBy(*keys).agg(F.sum("count").alias("value_count"))
    )
    cumulative_counts = running_sum(value_counts, keys, [value], "count", "_reached")

    def compute_percentile(percent: int) -> Column:
        return F.min(
            when(expr(f"100 * _reached >= {percent} * value_count"), col(value))
        )

    return (
        lookup(
            cumulative_counts,
            group_sizes,
            keys,
            null_safe=True,
            key_source=value_counts,
        )
        .groupBy(*keys, "value_count")
        .agg(
            *(
                compute_percentile(percent).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )


def _rank_descending(rank: Column, keys: Sequence[str], value: str) -> Column:
    return rank.over(Window.partitionBy(*keys).orderBy(desc(value)))


def _cumulative_sum(
    value: str, keys: Sequence[str], order_by: Ordering, up_to: int = 0
) -> Column:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, up_to))


def _bucketed_running_sum(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, value: str, output_col: str
) -> DataFrame:
    # Breaking ties by source partition id lets a range boundary split a run of tied rows.
    # Spark resamples the boundaries on each evaluation, so materialize to fix them for both uses.
    bucketed_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *keys, *order_by, "_origin"
        )
        .select(*df.columns, spark_partition_id().alias("_slice"))
    )
    bucket_keys = [*keys, "_slice"]
    # One row per hot key plus one per boundary: fewer than twice the number of shuffle partitions.
    offsets = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(F.sum(value).alias("_total"))
        .select(
            *bucket_keys,
            _cumulative_sum("_total", keys, ["_slice"], up_to=-1).alias("_carried"),
        )
    )
    local_sums = bucketed_df.withColumn(
        "_within", _cumulative_sum(value, bucket_keys, order_by)
    )
    return join_on(
        local_sums, broadcast(offsets), bucket_keys, "left", null_safe=True
    ).select(
        *df.columns,
        expr("coalesce(_carried + _within, _carried, _within)").alias(output_col),
    )
