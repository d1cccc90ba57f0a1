"""Single-pass column profiling, as a basis for schemas and data quality rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    ln,
    sign,
    try_divide,
    when,
)

from cupel.functions.cells import CELL_TYPES, cell_kind
from cupel.functions.text import quoted


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return null, zero, negative and distinct counts, min, max and mean per numeric column."""
    value = col("value")
    return (
        _tally(df, columns, "double", value)
        .groupBy("column_name")
        .agg(
            F.sum("cells").alias("row_count"),
            _count_cells_where(value.isNull()).alias("null_count"),
            _count_cells_where(value == 0).alias("zero_count"),
            _count_cells_where(value < 0).alias("negative_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            try_divide(
                expr("sum(value * cells)"), _count_cells_where(value.isNotNull())
            ).alias("mean_value"),
        )
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Return the narrowest type that fits all cells of each column, with cell counts by type."""
    type_counts = [
        _count_cells_where(col("value") == kind).alias(f"{kind}_cells")
        for kind in CELL_TYPES
    ]
    inferred_type_sql = """
        CASE
            WHEN other_cells > 0 THEN 'string'
            WHEN time_cells > 0 THEN if(integer_cells + decimal_cells = 0, 'timestamp', 'string')
            WHEN decimal_cells > 0 THEN 'double'
            WHEN integer_cells > 0 THEN 'bigint'
            ELSE 'string'
        END AS inferred_type
    """
    return (
        _tally(df, df.columns, "string", cell_kind("value"))
        .groupBy("column_name")
        .agg(*type_counts)
        .selectExpr(
            "column_name", inferred_type_sql, *(f"{kind}_cells" for kind in CELL_TYPES)
        )
    )


def drift(df: DataFrame, batch_col: str, columns: Sequence[str]) -> DataFrame:
    """Measure the distribution drift of each batch against all other batches, per numeric column.

    ``drift`` is the total variation distance: the fraction of the batch's values that would have
    to change bins for the histograms to match. It is null if there is only one batch. Bin widths
    grow by 28% each, and nulls have their own bin. The windows run over the counts per batch and
    bin rather than the raw rows.
    """
    value, count = col("value"), col("count")
    log_bin = sign(value) * ceil(4 * ln(1 + F.abs(value)))
    histograms = (
        _unpivot(df, columns, "double", batch_col)
        .groupBy(batch_col, "column_name", log_bin.alias("bin"))
        .count()
    )

    def sum_counts(*partition_cols: str) -> Column:
        return F.sum(count).over(Window.partitionBy("column_name", *partition_cols))

    batch_size = sum_counts(batch_col)
    baseline_fraction = try_divide(sum_counts("bin") - count, sum_counts() - batch_size)
    return (
        histograms.withColumn("surplus", count / batch_size - baseline_fraction)
        .groupBy(batch_col, "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            expr("sum(if(surplus < 0, 0, surplus))").alias("drift"),
        )
    )


def _unpivot(
    df: DataFrame, columns: Sequence[str], data_type: str, *id_cols: str
) -> DataFrame:
    """Unpivot to one row per cell, with its ``column_name`` and ``value``."""
    cast_exprs = (
        f"CAST({name} AS {data_type}) AS {name}" for name in map(quoted, columns)
    )
    return df.selectExpr(*id_cols, *cast_exprs).unpivot(
        list(id_cols), None, "column_name", "value"
    )


def _tally(
    df: DataFrame, columns: Sequence[str], data_type: str, group_expr: Column
) -> DataFrame:
    """Count each column's cells by an expression of ``value``; empty input yields zero counts."""
    value_counts = (
        _unpivot(df, columns, data_type)
        .groupBy("column_name", group_expr.alias("value"))
        .agg(F.count("*").alias("cells"))
    )
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("cells")
    )
    return value_counts.unionByName(zero_counts, allowMissingColumns=True)


def _count_cells_where(condition: Column) -> Column:
    return F.sum(when(condition, col("cells")).otherwise(0))
