"""Text quality classifier trained with positive-unlabelled (PU) learning.

Unlabelled web text can't be treated as negative because much of it is high quality. The negative
risk is therefore corrected by the fraction of positives, the *class prior*, and clamped at zero,
since a value below zero indicates overfitting (Kiryo, Niu, du Plessis and Sugiyama, NeurIPS 2017).

1. Split the data into two folds. Train a preliminary positive-vs-unlabelled model on each fold
   and use it to score the other.
2. Estimate the prior as the ratio of the unlabelled and positive fractions in the top score range,
   where web text is assumed to be positive (Garg et al., "Mixture proportion estimation and PU
   learning", NeurIPS 2021).
3. Train the final model by minimising the non-negative PU risk under this prior.

Training uses all unlabelled rows. They are hash-partitioned into shards, each shard fits a linear
model against the same positives, and Spark averages the weights.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    floor,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from cupel.errors import UsageError
from cupel.llm.batches import to_binary_array, from_binary_array
from cupel.llm.sampling import bounded_sample
from cupel.llm.text_features import NUM_FEATURES, NUM_STATISTICS, text_features
from cupel.session import run_concurrently
from cupel.sources.tables import materialize

MAX_POSITIVES = 20_000
QUALITY_THRESHOLD = 0.3

_SHARD_ROWS = 20_000
_MIN_SHARD_ROWS = 2_000
_TRAINING_STEPS = 600
_BATCH_ROWS = 512
_LEARNING_RATE = 0.05
# Text statistics use L2 regularisation. Word features use L1, which zeroes out the many words
# that correlate with a few positives only by chance.
_STATISTIC_PENALTY, _WORD_PENALTY = 1.5, 0.08
_PRIOR_CONFIDENCE = 0.999
_SCORE_BINS = 1_000
_PRIOR_RANGE = (0.02, 0.98)
_MIN_SPREAD = 0.02
_NUM_TERMS = 1 + NUM_STATISTICS + NUM_FEATURES

# Maps positive and unlabelled scores to the gradient of the risk with respect to each logit.
_GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def extract_features(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and full-text ``features`` for training and scoring.

    Null text is treated as empty. Duplicate rows and null ids are preserved, other columns are
    ignored, and empty input produces empty output.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(
                [text_features(text.as_py() or b"") for text in batch["text"]], "<f2"
            )
            packed = to_binary_array(
                rows.ravel(), np.arange(len(batch) + 1) * NUM_FEATURES
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": packed})

    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("binary"))
    return materialize(
        texts.mapInArrow(extract_batches, "doc_id bigint, features binary")
    )


@dataclass(frozen=True)
class QualityModel:
    """Linear model over the deviations of a text's features from those of the positives."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        positives: DataFrame,
        unlabelled: DataFrame,
        *,
        prior: float | None = None,
        max_positives: int = MAX_POSITIVES,
    ) -> "QualityModel":
        """Fit on two outputs of ``extract_features``, estimating the prior if none is given.

        At most ``max_positives`` positives are sampled, collected and sent to the tasks. If either
        input is empty, return an untrained model that scores any text with words as 0.5.
        """
        if prior is not None and not 0 < prior < 1:
            raise UsageError(f"a class prior lies between 0 and 1, not at {prior}")
        sample = bounded_sample(
            positives, positives.count(), max_positives, "doc_id", "features"
        )
        pos_features = _feature_matrix(sample)
        num_unlabelled = unlabelled.count()
        if not len(pos_features) or not num_unlabelled:
            return cls(
                np.zeros(NUM_FEATURES),
                np.ones(NUM_FEATURES),
                np.zeros(_NUM_TERMS),
                prior or 0.5,
            )

        spread = np.maximum(pos_features.std(axis=0), _MIN_SPREAD)
        untrained = cls(
            np.median(pos_features, axis=0), spread, np.zeros(_NUM_TERMS), 0.5
        )
        cores = unlabelled.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            num_unlabelled // _SHARD_ROWS + 1,
            min(cores, num_unlabelled // _MIN_SHARD_ROWS),
        )
        fold_col = pmod(F.hash("doc_id", "features"), lit(2))

        def cross_fit(fold: int) -> tuple[np.ndarray, np.ndarray]:
            train = unlabelled.filter(fold_col == fold)
            holdout = unlabelled.filter(fold_col != fold)
            model = untrained._trained(
                pos_features[fold::2], train, num_shards // 2 or 1, _logistic_gradients
            )
            return model.weights, model._histograms(
                pos_features[1 - fold :: 2], holdout
            )

        fold_results = run_concurrently(
            unlabelled.sparkSession, [partial(cross_fit, n) for n in (0, 1)]
        )
        weights, histograms = map(sum, zip(*fold_results))
        prior = prior or _estimate_prior(*histograms)
        initial = replace(untrained, weights=weights / 2)
        final = initial._trained(
            pos_features,
            unlabelled,
            num_shards,
            partial(_non_negative_pu_gradients, prior),
        )
        return replace(final, prior=prior)

    def score(self, features: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score`` in [0, 1]. Texts without words score 0."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = self._scores(_feature_matrix(batch))
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        df = features.select("doc_id", "features")
        return df.mapInArrow(score_batches, "doc_id bigint, score double")

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``threshold``, preserving all columns."""

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            rows = np.array(
                [text_features(text.as_py() or b"") for text in texts], "<f2"
            )
            return pa.array(
                self._scores(rows.astype(np.float32).reshape(-1, NUM_FEATURES))
            )

        return docs.filter(score_texts(col("text").cast("binary")) >= threshold)

    def _terms(self, features: np.ndarray) -> np.ndarray:
        scaled = np.arcsinh((features - self.centre) / self.spread)
        statistics = scaled[:, :NUM_STATISTICS]
        words = scaled[:, NUM_STATISTICS:]
        # A statistic is only informative outside the positives' typical range, in either direction.
        hinges = [np.maximum(sign * statistics - 1, 0) for sign in (1, -1)]
        intercept = np.ones((len(scaled), 1))
        return np.hstack(
            [intercept, *hinges, words / np.sqrt(words.shape[1])], dtype=np.float32
        )

    def _scores(self, features: np.ndarray) -> np.ndarray:
        logits = (self._terms(features) * self.weights).sum(axis=1)
        return _sigmoid(logits) * features.any(axis=1)

    def _trained(
        self,
        pos_features: np.ndarray,
        unlabelled: DataFrame,
        num_shards: int,
        grad_fn: _GradientFn,
    ) -> "QualityModel":
        if not len(pos_features):
            return self
        pos_fp16 = pos_features.astype(np.float16)

        def fit_shard(table: pa.Table) -> pa.Table:
            unlabelled_terms = self._terms(_feature_matrix(table.sort_by("features")))
            weights = _descend(
                self.weights, self._terms(pos_fp16), unlabelled_terms, grad_fn
            )
            return pa.table({"weights": [weights], "rows": [len(unlabelled_terms)]})

        shard_id = pmod(xxhash64("doc_id", "features"), lit(num_shards)).cast("int")
        averaged = (
            unlabelled.select(shard_id.alias("shard"), "features")
            .repartitionById(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(fit_shard, "weights array<double>, rows bigint")
            .select("rows", posexplode("weights").alias("term", "weight"))
            .groupBy("term")
            .agg(expr("round(sum(weight * rows) / sum(rows), 9)"))
        )
        means = [mean for _, mean in sorted(averaged.collect())]
        return replace(self, weights=np.array(means)) if means else self

    def _histograms(
        self, pos_features: np.ndarray, unlabelled: DataFrame
    ) -> np.ndarray:
        """Compute score histograms for the positive and unlabelled examples."""
        counts = np.zeros((2, _SCORE_BINS + 1))
        np.add.at(counts[0], (self._scores(pos_features) * _SCORE_BINS).astype(int), 1)
        bins = self.score(unlabelled).groupBy(floor(col("score") * _SCORE_BINS)).count()
        for bin_index, count in bins.collect():
            counts[1, bin_index] = count
        return counts


def _estimate_prior(good: np.ndarray, web: np.ndarray) -> float:
    """Return the tail-fraction ratio at the threshold that minimises its upper confidence bound."""
    web_tail, good_tail = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in (web, good)
    )
    web_tail = web_tail[good_tail > 0]
    good_tail = good_tail[good_tail > 0]
    log_term = np.log(4 / (1 - _PRIOR_CONFIDENCE))
    error_bound = sum(np.sqrt(log_term / (2 * counts.sum())) for counts in (web, good))
    best_bin = np.argmin((web_tail + error_bound) / good_tail)
    return float(np.clip(web_tail[best_bin] / good_tail[best_bin], *_PRIOR_RANGE))


def _feature_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        from_binary_array(batch["features"], "<f2")[0]
        .astype(np.float32)
        .reshape(-1, NUM_FEATURES)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logistic_gradients(
    good: np.ndarray, web: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return good - 1, web


def _non_negative_pu_gradients(
    prior: float, good: np.ndarray, web: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute sigmoid loss gradients, weighting classes equally so a rare class isn't ignored."""
    good_grad = good * (1 - good)
    web_grad = web * (1 - web)
    negative_risk = (web.mean() - prior * good.mean()) / (1 - prior)
    if negative_risk < 0:
        return -good_grad, np.zeros_like(web)
    return -good_grad / (1 - prior), web_grad / (1 - prior)


def _descend(
    initial_weights: np.ndarray, good: np.ndarray, web: np.ndarray, grad_fn: _GradientFn
) -> np.ndarray:
    """Run Adam with linear learning rate decay, cycling through minibatches of both inputs."""
    rng = np.random.default_rng(0)
    good, web = rng.permutation(good), rng.permutation(web)
    group_sizes = [1, 2 * NUM_STATISTICS, NUM_FEATURES - NUM_STATISTICS]
    ridge = np.repeat([0, _STATISTIC_PENALTY, 0], group_sizes) / len(good)
    lasso = np.repeat([0, 0, _WORD_PENALTY], group_sizes) / np.sqrt(len(good))
    weights, moment1, moment2 = (
        initial_weights.copy(),
        np.zeros(_NUM_TERMS),
        np.zeros(_NUM_TERMS),
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batches = [_minibatch(terms, step) for terms in (good, web)]
        scores = [_sigmoid(terms @ weights.astype(np.float32)) for terms in batches]
        gradient = ridge * weights + lasso * np.sign(weights)
        for logit_grad, terms in zip(grad_fn(*scores), batches):
            gradient += logit_grad @ terms / len(terms)
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        direction = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * (1 - (step - 1) / _TRAINING_STEPS) * direction
    return weights


def _minibatch(terms: np.ndarray, step: int) -> np.ndarray:
    num_batches = len(terms) // _BATCH_ROWS or 1
    return terms[step % num_batches :: num_batches]
