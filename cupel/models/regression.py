"""Regression on a few numeric features and high-cardinality categorical features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cupel.operators.joins import lookup
from cupel.sources.tables import create_dataframe, read_table, write_table

_ESTIMATE_COLUMN = "_estimate"
_WEIGHTS_SCHEMA = "weights array<double>"
# Keeps the normal equations solvable when features are constant or collinear.
_RIDGE_PENALTY = 1e-5


@dataclass(frozen=True)
class GroupedRegression:
    """A linear model of ``label`` with sequential per-group residual corrections.

    ``measures`` are SQL feature expressions whose values must be bounded and non-null. Each entry
    of ``groups`` lists key columns; for each key, the model fits an offset and slope of the
    residual against the current estimate. Corrections for rare keys are shrunk toward zero: a key
    needs ``prior_rows`` rows to retain half its offset, and ten times as many for half its slope.
    """

    label: str
    measures: Sequence[str]
    groups: Mapping[str, Sequence[str]]
    prior_rows: float = 2.0

    def train(self, df: DataFrame, model_dir: str) -> None:
        """Fit and save the model, using one pass for the linear part and one per grouping."""
        weights = self._fit_line(df)
        write_table(
            create_dataframe(df.sparkSession, [(weights,)], _WEIGHTS_SCHEMA),
            f"{model_dir}/line",
        )
        estimates_df = self._on_line(df, weights)
        residual = f"{self.label} - {_ESTIMATE_COLUMN}"
        slope = f"greatest(-1, least(1, nvl(regr_slope({residual}, {_ESTIMATE_COLUMN}), 0)))"
        for name, keys in self.groups.items():
            corrections_df = estimates_df.groupBy(*keys).agg(
                expr(f"avg({_ESTIMATE_COLUMN}) AS _centre"),
                expr(f"sum({residual}) / (count(*) + {self.prior_rows}D) AS _offset"),
                expr(
                    f"{slope} * count(*) / (count(*) + {10 * self.prior_rows}D) AS _slope"
                ),
            )
            saved_corrections_df = write_table(corrections_df, f"{model_dir}/by_{name}")
            estimates_df = _apply_corrections(
                estimates_df, saved_corrections_df, keys, df
            )

    def score(self, df: DataFrame, model_dir: str, output_col: str) -> DataFrame:
        """Add the non-null estimate as ``output_col``. Unseen keys get no correction."""
        spark = df.sparkSession
        estimates_df = self._on_line(
            df, read_table(spark, f"{model_dir}/line", _WEIGHTS_SCHEMA).first().weights
        )
        for name, keys in self.groups.items():
            estimates_df = _apply_corrections(
                estimates_df, read_table(spark, f"{model_dir}/by_{name}"), keys, df
            )
        return estimates_df.withColumnRenamed(_ESTIMATE_COLUMN, output_col)

    def _fit_line(self, df: DataFrame) -> list[float]:
        """Fit the intercept and feature weights by least squares.

        The normal equations need only the Gram matrix, which is computed in a single aggregation.
        """
        columns = ["1", *self.measures, self.label]
        upper_indices = np.triu_indices(len(columns))
        product_sums = (
            df.selectExpr(
                *(f"double({column}) AS x{i}" for i, column in enumerate(columns))
            )
            .selectExpr(*(f"nvl(sum(x{i} * x{j}), 0)" for i, j in zip(*upper_indices)))
            .first()
        )
        gram_matrix = np.zeros((len(columns), len(columns)))
        gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = product_sums
        xtx = gram_matrix[:-1, :-1]
        xty = gram_matrix[:-1, -1]
        ridge = np.diag(_RIDGE_PENALTY * (xtx.diagonal() + 1))
        return np.linalg.solve(xtx + ridge, xty).tolist()

    def _on_line(self, df: DataFrame, weights: Sequence[float]) -> DataFrame:
        terms = zip(weights, ["1", *self.measures], strict=True)
        estimate = " + ".join(f"{weight!r}D * ({term})" for weight, term in terms)
        return df.withColumn(_ESTIMATE_COLUMN, expr(estimate))


def _apply_corrections(
    estimates_df: DataFrame,
    corrections_df: DataFrame,
    keys: Sequence[str],
    key_source: DataFrame,
) -> DataFrame:
    correction = f"nvl(_offset + _slope * ({_ESTIMATE_COLUMN} - _centre), 0)"
    return (
        lookup(
            estimates_df, corrections_df, keys, null_safe=True, key_source=key_source
        )
        .withColumn(_ESTIMATE_COLUMN, expr(f"{_ESTIMATE_COLUMN} + {correction}"))
        .drop("_centre", "_offset", "_slope")
    )
