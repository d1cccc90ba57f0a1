"""Many-to-one joins against lookup tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from cupel.operators.sizing import fits_broadcast
from cupel.operators.skew import hot_key_predicate
from cupel.session import get_shuffle_partitions

_LOOKUP_JOIN_TYPES = ("inner", "left", "semi", "anti")
_SALT_COLUMN = "_lookup_salt"
_SALTS_PER_TASK = 4


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join on columns of the same name, preserving the left side's column order.

    With ``null_safe``, null join keys match each other.
    """
    right_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    conditions = [
        equal_null(key, right_key) if null_safe else col(key) == col(right_key)
        for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per key.

    The lookup table is broadcast if it fits the threshold. Otherwise both sides are shuffled and
    hot keys are salted: their rows are salted by source partition, and their few lookup rows are
    replicated to every salt. ``key_source`` is a cheaper DataFrame with the same keys as ``df``,
    used to detect hot keys.
    """
    if how not in _LOOKUP_JOIN_TYPES:
        raise ValueError(
            f"a lookup is one of {', '.join(_LOOKUP_JOIN_TYPES)}, not {how!r}"
        )
    join = partial(join_on, how=how, null_safe=null_safe)
    if fits_broadcast(lookup_df):
        return join(df, broadcast(lookup_df), keys)
    key_types_match = all(
        df.schema[key].dataType == lookup_df.schema[key].dataType for key in keys
    )
    if df.isStreaming or not key_types_match:
        return join(df, lookup_df, keys)
    is_hot = hot_key_predicate(df if key_source is None else key_source, keys)
    if is_hot is None:
        return join(df, lookup_df, keys)

    # Unlike a random salt, one derived from the partition id is stable across task retries.
    num_salts = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    row_salt = when(
        is_hot, pmod(F.hash(spark_partition_id()), lit(num_salts))
    ).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    joined_df = join(
        df.withColumn(_SALT_COLUMN, row_salt),
        lookup_df.withColumn(_SALT_COLUMN, all_salts),
        [*keys, _SALT_COLUMN],
    )
    return joined_df.drop(_SALT_COLUMN)


def flag_unmatched(
    df: DataFrame,
    column: str,
    reference_df: DataFrame,
    reference_col: str,
    output_col: str,
) -> DataFrame:
    """Flag non-null ``column`` values missing from ``reference_df``. The flag is never null."""
    reference_keys = reference_df.select(
        col(reference_col).alias(column), lit(True).alias("_listed")
    )
    return (
        lookup(df, reference_keys.distinct(), [column])
        .withColumn(output_col, isnotnull(column) & isnull("_listed"))
        .drop("_listed")
    )
