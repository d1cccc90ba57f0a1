"""Anomaly detection that scores each row's deviation from its peer group's baseline."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    grouping,
    isnotnull,
    lit,
    ln,
    percentile,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from cupel.operators.joins import lookup
from cupel.sources.tables import part_path, read_or_empty, read_table, write_table

# A signal's global baseline is stored with a null peers key.
_BASELINE_SCHEMA = "peers bigint, median double, spread double"
# Interdecile range of a normal distribution, in standard deviations.
_DECILE_RANGE = 2.563
_STEPS_PER_UNIT = 100


@dataclass(frozen=True)
class Signal:
    """A ``value`` expected to be similar among rows with the same integer group key ``peers``.

    Both are SQL expressions. Values are compared on a signed log scale, with the spread floored
    at ``least_spread``. Rows with too few peers fall back to the global baseline.
    """

    value: str
    peers: str = "NULL"
    least_spread: float = 0.05


@dataclass(frozen=True)
class PeerAnomalyDetector:
    """Scores rows by the Euclidean norm of several signals' robust z-scores.

    Baselines use the median and interdecile range, which resist outlier masking, so no clean
    training data is needed. A missing value scores like a deviation that is as rare as missing
    values are for that signal.
    """

    signals: Mapping[str, Signal]
    min_peers: int = 8

    def train(self, df: DataFrame, model_dir: str) -> None:
        """Compute and save each signal's median and spread per peer group in a single pass.

        Values are counted in 1% histogram bins, so a group's cost is independent of its row count.
        The spread of small groups is inflated, since small samples tend to underestimate it.
        """
        stack_args = ", ".join(
            f"{i}, _{name}_peers, int(rint({_STEPS_PER_UNIT} * _{name}))"
            for i, name in enumerate(self.signals)
        )
        histograms_df = (
            self._with_signals(df)
            .selectExpr(
                f"stack({len(self.signals)}, {stack_args}) AS (place, peers, step)"
            )
            .groupBy("place", "peers", "step")
            .count()
        )
        deciles = percentile("step", [0.1, 0.5, 0.9], col("count"))
        p10, median, p90 = (deciles[i] / _STEPS_PER_UNIT for i in range(3))
        non_null_count = zeroifnull(F.sum(when(isnotnull("step"), col("count"))))
        inflation_factor = 1 + try_divide(lit(self.min_peers), non_null_count)
        has_enough_peers = isnotnull("peers") & (non_null_count >= self.min_peers)
        baselines_df = (
            histograms_df.groupingSets(
                [["place", "peers"], ["place"]], "place", "peers"
            )
            .agg(
                lit(list(self.signals))[col("place")].alias("signal"),
                median.alias("median"),
                ((p90 - p10) / _DECILE_RANGE * inflation_factor).alias("spread"),
                (1 - (non_null_count + 1) / (F.sum("count") + 2)).alias(
                    "missing_share"
                ),
                (has_enough_peers | (grouping("peers") == 1)).alias("is_norm"),
            )
            .filter("is_norm")
        )
        # Partition by signal so that each signal's size determines its own join strategy.
        write_table(
            baselines_df.drop("place", "is_norm"), f"{model_dir}/norms", ["signal"]
        )

    def score(self, df: DataFrame, model_dir: str) -> DataFrame:
        """Add a non-null ``anomaly_score`` and its largest contributor, ``main_signal``."""
        spark = df.sparkSession
        path = f"{model_dir}/norms"
        baselines_df = read_table(
            spark, path, f"{_BASELINE_SCHEMA}, missing_share double, signal string"
        )
        global_baselines = {
            row.signal: row[1:4]
            for row in baselines_df.filter("peers IS NULL").collect()
        }
        scored_df = signals_df = self._with_signals(df)
        for name, signal in self.signals.items():
            value_col = f"_{name}"
            peers_col = f"_{name}_peers"
            peer_stats_df = read_or_empty(
                spark, part_path(path, "signal", name), _BASELINE_SCHEMA
            )
            median, spread, missing_rate = map(
                lit, global_baselines.get(name, (None, None, 0.5))
            )
            deviation = F.abs(col(value_col) - coalesce("_median", median))
            scale = greatest(coalesce("_spread", spread), lit(signal.least_spread))
            scored_df = (
                lookup(
                    scored_df,
                    peer_stats_df.toDF(peers_col, "_median", "_spread"),
                    [peers_col],
                    key_source=signals_df,
                )
                .withColumn(
                    value_col, coalesce(deviation / scale, sqrt(-2 * ln(missing_rate)))
                )
                .drop(peers_col, "_median", "_spread")
            )
        z_cols = [f"_{name}" for name in self.signals]
        max_position = array_position(array(*z_cols), array_max(array(*z_cols)))
        return scored_df.select(
            *df.columns,
            sqrt(expr(" + ".join(f"{z} * {z}" for z in z_cols))).alias("anomaly_score"),
            element_at(lit(list(self.signals)), max_position.cast("int")).alias(
                "main_signal"
            ),
        )

    def _with_signals(self, df: DataFrame) -> DataFrame:
        """Add each signal's log-scaled value as ``_<name>`` and group key as ``_<name>_peers``."""
        return df.selectExpr(
            "*",
            *(
                f"{_signed_log(signal.value)} AS _{name}"
                for name, signal in self.signals.items()
            ),
            *(
                f"bigint({signal.peers}) AS _{name}_peers"
                for name, signal in self.signals.items()
            ),
        )


def _signed_log(value: str) -> str:
    return f"sign({value}) * ln(1 + least(abs({value}), 1e300))"
