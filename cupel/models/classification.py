"""Classification based on a row's owner and numeric features."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    ln,
    struct,
    transform,
    var_pop,
    xxhash64,
)

from cupel.operators.joins import lookup
from cupel.sources.tables import read_table, write_tables, write_table

# Added to every variance to avoid zero variance in classes with one row or identical rows.
_VARIANCE_FLOOR = 0.004


@dataclass(frozen=True)
class OwnerNaiveBayes:
    """Gaussian naive Bayes that uses the label distribution of the row's ``owner`` as its prior.

    Owners may have high cardinality, but labels must not. ``measures`` maps feature names to SQL
    expressions scaled to [0, 1]; out-of-range values are ignored. Rows with an unseen owner fall
    back to the most frequent label in their grid cell (``grid_steps`` bins per feature), and then
    to the most frequent label overall.
    """

    label: str
    owner: str
    measures: Mapping[str, str]
    grid_steps: int = 4

    def train(self, df: DataFrame, model_dir: str) -> None:
        """Save Gaussian parameters per label, label counts per owner and the top label per cell."""
        features_df = self._describe(df).withColumn("label", col(self.label))
        gaussian_params = [
            struct(
                avg(f"_{name}").alias("mean"),
                (var_pop(f"_{name}") + _VARIANCE_FLOOR).alias("variance"),
            ).alias(name)
            for name in self.measures
        ]
        labels_df = write_table(
            features_df.groupBy("label").agg(
                count("*").alias("rows"), *gaussian_params
            ),
            f"{model_dir}/labels",
        )
        owner_counts_df = (
            features_df.filter(col(self.owner) != "")
            .groupBy(self.owner, "label")
            .count()
        )
        candidate = struct("label", "count", *self.measures)
        owners_df = (
            lookup(owner_counts_df, labels_df, ["label"])
            .groupBy(self.owner)
            .agg(collect_list(candidate).alias("_options"))
        )
        cells_df = (
            features_df.groupBy("_cell", "label")
            .count()
            .groupBy("_cell")
            .agg(F.max(struct("count", "label"))["label"].alias("_cell_label"))
        )
        write_tables({f"{model_dir}/owners": owners_df, f"{model_dir}/cells": cells_df})

    def predict(self, df: DataFrame, model_dir: str, output_col: str) -> DataFrame:
        """Add the predicted label as ``output_col``, which is null only if the model is empty.

        Each row scores its owner's candidate labels independently, so large owners cause no skew.
        """
        labels_df, owners_df, cells_df = (
            read_table(df.sparkSession, f"{model_dir}/{name}")
            for name in ("labels", "owners", "cells")
        )
        features_df = lookup(self._describe(df), cells_df, ["_cell"])
        candidates_df = lookup(features_df, owners_df, [self.owner], key_source=df)
        most_likely_label = array_max(transform("_options", self._weigh))["label"]
        most_frequent_label = labels_df.select(
            F.max(struct("rows", "label"))["label"]
        ).scalar()
        prediction = coalesce(most_likely_label, "_cell_label", most_frequent_label)
        return candidates_df.select(*df.columns, prediction.alias(output_col))

    def _weigh(self, candidate: Column) -> Column:
        """Return a struct of the candidate's unnormalized log posterior followed by its label."""
        log_posterior = ln(candidate["count"])
        for name in self.measures:
            mean = candidate[name]["mean"]
            variance = candidate[name]["variance"]
            deviance = F.pow(col(f"_{name}") - mean, 2) / variance + ln(variance)
            log_posterior -= coalesce(deviance, lit(0.0)) / 2
        return struct(
            log_posterior.alias("likelihood"), candidate["label"].alias("label")
        )

    def _describe(self, df: DataFrame) -> DataFrame:
        """Add each feature as ``_<name>`` and a hash of the row's grid cell as ``_cell``."""
        feature_exprs = [
            f"if({expr} BETWEEN 0 AND 1, {expr}, NULL) AS _{name}"
            for name, expr in self.measures.items()
        ]
        bin_exprs = (
            f"nvl(floor(_{name} * {self.grid_steps}), -1)" for name in self.measures
        )
        return df.selectExpr("*", *feature_exprs).withColumn(
            "_cell", xxhash64(*map(F.expr, bin_exprs))
        )
