"""Frequent key detection and frequent itemset mining."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, size, sort_array, try_divide

from cupel.operators.joins import lookup
from cupel.operators.sizing import materialize_for_stats
from cupel.session import get_shuffle_partitions
from cupel.sources.tables import create_empty_dataframe, materialize


def frequent_keys(
    df: DataFrame, keys: Sequence[str], share: float, output_col: str
) -> DataFrame:
    """Return the keys that account for at least ``share`` of the rows, with their exact counts."""
    counts = df.groupBy(*keys).agg(count("*").alias(output_col))
    return counts.filter(
        try_divide(output_col, counts.select(F.sum(output_col)).scalar()) >= share
    )


def frequent_itemsets(
    df: DataFrame, basket_col: str, item_col: str, *, share: float, at_least: int
) -> DataFrame:
    """Return all frequent itemsets of two or more string items.

    ``share`` is the minimum support and ``at_least`` is the minimum basket count.

    The result has the sorted ``items``, their ``basket_count`` and ``support``. Parallel FP-growth
    finds the itemsets without enumerating each basket's pairs. Infrequent items are dropped before
    baskets are assembled, so basket size is bounded by the number of frequent items.
    """
    spark = df.sparkSession
    basket_items = materialize(df.select(basket_col, item_col).distinct())
    total_baskets = basket_items.select(basket_col).distinct().count()
    min_count = max(at_least, math.ceil(Fraction(str(share)) * total_baskets))

    frequent_items = (
        basket_items.groupBy(item_col)
        .count()
        .filter(col("count") >= min_count)
        .select(item_col)
    )
    candidate_baskets = materialize(
        lookup(basket_items, materialize_for_stats(frequent_items), [item_col], "semi")
        .groupBy(basket_col)
        .agg(collect_list(item_col).alias("items"))
        .filter(size("items") >= 2)
        .select("items")
    )
    candidate_count = candidate_baskets.count()
    if candidate_count < min_count:
        return create_empty_dataframe(
            spark, "items array<string>, basket_count bigint, support double"
        )
    # FP-growth rounds its support up to a count; subtracting 0.5 makes that exactly min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / candidate_count,
        numPartitions=get_shuffle_partitions(spark),
    )
    return (
        fp_growth.fit(candidate_baskets)
        .freqItemsets.filter(size("items") >= 2)
        .select(
            sort_array("items").alias("items"),
            col("freq").alias("basket_count"),
            (col("freq") / total_baskets).alias("support"),
        )
    )
