"""Filters whose predicates depend on other rows of the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, call_function, col, desc, lit, nullif, pmod
from pyspark.sql.types import IntegralType

from cupel.operators.joins import lookup
from cupel.operators.sizing import materialize_for_stats


def above_average(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose value is strictly above the mean of all non-null values.

    The mean is computed in a scalar subquery. Integers are compared with its exact floor, which
    stays correct where a double would lose precision.
    """
    value = col(column)
    if isinstance(df.schema[column].dataType, IntegralType):
        total = F.sum(value.cast("decimal(28,0)"))
        count = nullif(F.count(value), lit(0))
        mean = call_function("div", total - pmod(total, count), count)
    else:
        mean = avg(value)
    return df.filter(value > df.select(mean).scalar())


def top_rows(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the top ``n`` rows by ``column``, nulls last; the other columns break ties in order.

    The cutoff value is computed first, from that column alone. Pushing it down as a filter lets
    the scan of the other columns skip nearly every file block.
    """
    top_values = [value for (value,) in df.select(column).orderBy(desc(column)).take(n)]
    if top_values and top_values[-1] is not None:
        df = df.filter(col(column) >= top_values[-1])
    tiebreaker_cols = [name for name in df.columns if name != column]
    return df.orderBy(desc(column), *tiebreaker_cols).limit(n)


def exclude_groups(
    df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the rows whose key appears in ``excluded_df``, using a null-safe anti join."""
    excluded_keys = materialize_for_stats(excluded_df.select(*keys).distinct())
    return lookup(df, excluded_keys, keys, "anti", null_safe=True)
