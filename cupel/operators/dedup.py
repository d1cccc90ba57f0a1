"""Deduplicate rows by key and report duplicate keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    count,
    first,
    lit,
    max_by,
    min_by,
    struct,
)
from pyspark.sql.types import IntegralType


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key. Null is a valid key, and sorts first.

    Partial aggregation keeps one row per key and task before the shuffle, avoiding hot key skew.
    """
    return _one_per_key(rows, keys, order_by, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like ``first_per_key``, but keep the row with the highest ``order_by``."""
    return _one_per_key(rows, keys, order_by, max_by)


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    grouped = rows.groupBy(*keys)
    value_cols = [name for name in rows.columns if name not in keys]
    if len(order_by) == 1 and isinstance(
        rows.schema[order_by[0]].dataType, IntegralType
    ):
        # Aggregate each column separately so unused ones are pruned from the scan and shuffle.
        # All aggregates make the same comparisons, so they select the same row.
        sort_key = coalesce(order_by[0], lit(-(2**63)))
        deduped_df = grouped.agg(
            *(agg_func(name, sort_key).alias(name) for name in value_cols)
        )
    else:
        # Use one struct, since separate aggregates would each shuffle the wider sort key.
        selected_row = agg_func(struct(*value_cols), struct(*order_by))
        deduped_df = grouped.agg(selected_row.alias("_row")).select(*keys, "_row.*")
    return deduped_df.select(rows.columns)


def assert_unique_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the same rows, failing at execution time on duplicate keys. Null is a valid key."""
    value_aggs = [first(name).alias(name) for name in rows.columns if name not in keys]
    error_message = concat(
        lit("more than one row has the key "), struct(*keys).cast("string")
    )
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"), *value_aggs)
        .filter(assert_true(col("_rows") == 1, error_message).isNull())
        .select(rows.columns)
    )


def duplicate_keys(
    rows: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Return the keys that occur more than once, ignoring keys that contain nulls.

    ``row_count`` counts a key's rows, ``variant_count`` counts its distinct rows ignoring
    ``position_col``, and ``first_<position_col>`` is the position of its first occurrence.
    """
    first_position_col = f"first_{position_col}"
    return (
        rows.dropna(subset=list(keys))
        .groupBy(*(name for name in rows.columns if name != position_col))
        .agg(count("*").alias("_copies"), F.min(position_col).alias(first_position_col))
        .groupBy(*keys)
        .agg(
            F.sum("_copies").alias("row_count"),
            count("*").alias("variant_count"),
            F.min(first_position_col).alias(first_position_col),
        )
        .filter("row_count > 1")
    )
