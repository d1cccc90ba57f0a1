"""Upserts, diffs and change history for keyed tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from cupel.operators.dedup import assert_unique_keys
from cupel.operators.joins import join_on


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matching target rows with ``changes``, nulls included, and insert the rest.

    Duplicate keys in ``changes`` are an error, as the result would be nondeterministic.
    Deduplicate with ``last_per_key`` first.
    """
    unchanged_df = join_on(target, changes.select(*keys), keys, "anti", null_safe=True)
    return unchanged_df.unionByName(assert_unique_keys(changes, keys))


def filter_newer_changes(
    changes: DataFrame, target: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the changes that have a new key or a higher ``order_by`` than their target row."""
    target_versions = target.select(*keys, struct(*order_by).alias("_standing"))
    return (
        join_on(changes, target_versions, keys, "left", null_safe=True)
        .filter(isnull("_standing") | (struct(*order_by) > col("_standing")))
        .drop("_standing")
    )


def checksum(*columns: str) -> Column:
    """Return an order-independent checksum aggregate, used to detect replays of the same rows."""
    return pmod(F.sum(xxhash64(*columns).cast("decimal(28,0)")), lit(2**62)).cast(
        "bigint"
    )


def table_diff(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed key, with ``change`` and each non-key column as old_ and new_.

    ``change`` is 'inserted', 'deleted' or 'updated'. Comparisons are null-safe.
    """
    value_cols = [name for name in new_df.columns if name not in keys]

    def to_key_value(df: DataFrame, side: str) -> DataFrame:
        return df.select(struct(*keys).alias("key"), struct(*value_cols).alias(side))

    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .otherwise("updated")
    )
    diff_cols = [
        col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in value_cols
    ]
    return (
        to_key_value(old_df, "old")
        .join(to_key_value(new_df, "new"), "key", "full")
        .filter(~equal_null("old", "new"))
        .select("key.*", change_type.alias("change"), *diff_cols)
    )


def timeline(snapshots: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Build an SCD Type 2 history by collapsing each key's consecutive identical snapshots.

    A row is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null for
    the current row. The input must have at most one row per key and version, which bounds the
    window partitions.
    """
    value_cols = [
        name for name in snapshots.columns if name not in (*keys, version_col)
    ]
    window = Window.partitionBy(*keys).orderBy(version_col)
    state = struct(*value_cols)
    return (
        snapshots.withColumn("_repeats", equal_null(state, lag(state).over(window)))
        .filter("NOT _repeats")
        .select(
            *keys,
            *value_cols,
            col(version_col).alias("valid_from"),
            lead(version_col).over(window).alias("valid_to"),
        )
    )
