"""Language identification by error-correcting output codes (Dietterich and Bakiri, JAIR 2, 1995).

Each language has a codeword, and each bit is predicted by a linear classifier over character
n-grams. Decoding is loss-weighted (Escalera, Pujol and Radeva, IEEE TPAMI 32, 2010): it selects
the nearest codeword, weighting each bit by its measured accuracy for that language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    isnotnull,
    pmod,
    posexplode,
    xxhash64,
)

from cupel.errors import UsageError
from cupel.llm.batches import sanitize_texts
from cupel.sources.tables import create_dataframe

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 20_000
MAX_LANGUAGES = 256
# A prediction is ambiguous if the ratio of the runner-up score to the top score exceeds this.
AMBIGUITY_THRESHOLD = 0.25

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NGRAM_BATCH_SIZE = 2**16
# Probability mass distributed uniformly so that unseen n-grams have nonzero probability.
_SMOOTHING = 0.02
# Pseudo-count of zero-weight n-grams in each mean margin, so short texts get low confidence.
_NEUTRAL_NGRAMS = 40
_TYPICAL_MARGIN = 3.0
_SHARPNESS = 5.0
_MAX_EXHAUSTIVE_LANGUAGES = 6


@dataclass(frozen=True)
class LanguageModel:
    """Holds ``codewords`` (+1/-1) and ``reliability`` per language and bit, and n-gram weights."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE
    ) -> "LanguageModel":
        """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

        Languages with more than ``docs_per_language`` rows are randomly downsampled to roughly
        that many whole documents. Data collected to the driver and later sent to executors is
        bounded by 2**17 values per language or bit. Raises ``UsageError`` if there are more than
        ``MAX_LANGUAGES`` languages.
        """
        labelled = sanitize_texts(docs, col("lang").cast("string")).filter(
            isnotnull("lang") & col("text").rlike(r"\p{L}")
        )
        doc_counts = sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
        if len(doc_counts) > MAX_LANGUAGES:
            raise UsageError(f"lang has more than {MAX_LANGUAGES} values")
        language_lookup = create_dataframe(
            docs.sparkSession,
            [
                (lang, index, num_docs)
                for index, (lang, num_docs) in enumerate(doc_counts)
            ],
            "lang string, language int, size bigint",
        )
        sample = (
            labelled.join(broadcast(language_lookup), "lang")
            .filter(pmod(xxhash64("doc_id", "text"), "size") < docs_per_language)
            .select("language", "text")
        )
        codewords = make_codewords(len(doc_counts))
        weights = _bit_weights(_ngram_frequencies(sample, len(doc_counts)), codewords)
        model = cls(
            tuple(lang for lang, _ in doc_counts), codewords, weights, np.abs(codewords)
        )
        return model._calibrated(sample) if codewords.size else model

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous`` per row.

        Predictions use the full text and no other column. ``score`` is the normalized confidence
        of the top language, and ties go to the language that sorts first. Text that is null or
        has no letters is labelled ``und`` with score 0 and flagged as ambiguous, as is all text
        if the model has no languages. Duplicate rows and null IDs are preserved, and empty input
        produces empty output.
        """
        texts = sanitize_texts(docs).withColumn(
            "has_letter", col("text").rlike(r"\p{L}")
        )
        schema = "doc_id bigint, lang_pred string, score double, runner_up string, doubt double"
        decoded = texts.mapInArrow(partial(_predict, self), schema)
        return decoded.withColumn("ambiguous", col("doubt") > AMBIGUITY_THRESHOLD).drop(
            "doubt"
        )

    def margins(self, text: str) -> np.ndarray:
        """Return each bit classifier's margin for the text. The sign is the predicted bit."""
        ngrams = _hash_ngrams(text)
        total = np.zeros(self.weights.shape[1])
        for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
            batch_weights = self.weights.take(
                ngrams[start : start + _NGRAM_BATCH_SIZE], axis=0
            )
            total += np.ones(len(batch_weights), np.float32) @ batch_weights
        return total / (len(ngrams) + _NEUTRAL_NGRAMS)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's confidence from the weighted loss against its codeword."""
        losses = (self.reliability * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        odds = np.exp(_SHARPNESS * (losses.min() - losses))
        return odds / odds.sum()

    def _calibrated(self, sample: DataFrame) -> "LanguageModel":
        """Normalize the margin scale across bits and estimate each bit's accuracy per language."""

        def compute_signed_margins(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                margins = np.array(
                    [self.margins(text.as_py()) for text in batch["text"]]
                )
                signed = margins * self.codewords[batch["language"].to_numpy()]
                yield pa.record_batch(
                    {"language": batch["language"], "margins": list(signed)}
                )

        bit_stats = (
            sample.mapInArrow(
                compute_signed_margins, "language int, margins array<double>"
            )
            .select("language", posexplode("margins").alias("bit", "margin"))
            .groupBy("language", "bit")
            .agg(
                expr("(count_if(margin > 0) + 1) / (count(*) + 2)"),
                avg(F.abs("margin")),
            )
        )
        accuracy = np.full(self.codewords.shape, 0.5)
        abs_margins = np.zeros(self.codewords.shape)
        for language, bit, bit_accuracy, margin in bit_stats.collect():
            accuracy[language, bit], abs_margins[language, bit] = bit_accuracy, margin
        scale = _TYPICAL_MARGIN / np.maximum(abs_margins.mean(axis=0), 1e-6)
        return replace(
            self,
            weights=self.weights * scale.astype(np.float32),
            reliability=accuracy / accuracy.sum(axis=1, keepdims=True),
        )


def make_codewords(num_languages: int) -> np.ndarray:
    """Build the code matrix, with one row of +1/-1 values per language.

    Small language sets use an exhaustive code with one bit per binary split. Larger sets use
    about ``10 * log2(num_languages)`` bits, picking the random candidate code with the largest
    minimum Hamming distance.
    """
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        split_masks = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2.0 * (split_masks >> np.arange(num_languages)[:, None] & 1) - 1
    balanced_code = np.resize([1.0, -1.0], (num_languages, 1)).repeat(
        math.ceil(10 * math.log2(num_languages)), 1
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _hash_ngrams(text: str) -> np.ndarray:
    """Return the hash bucket of every character 1- to 4-gram in the lowercased text."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] ^ code_points[length:]) * _HASH_MULTIPLIER)
    return np.concatenate(hashes) >> (32 - _BUCKET_BITS)


def _ngram_frequencies(sample: DataFrame, num_languages: int) -> np.ndarray:
    """Estimate smoothed n-gram probabilities for each language."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                counts = np.zeros(_NUM_BUCKETS, np.int64)
                for text in batch["text"].filter(pc.equal(batch["language"], language)):
                    np.add.at(counts, _hash_ngrams(text.as_py()), 1)
                seen = np.flatnonzero(counts)
                columns = [pa.repeat(language, len(seen)), seen, counts[seen]]
                yield pa.record_batch(columns, names=["language", "gram", "uses"])

    totals = (
        sample.mapInArrow(count_ngrams, "language int, gram bigint, uses bigint")
        .groupBy("language", "gram")
        .agg(F.sum("uses").cast("float").alias("uses"))
        .toArrow()
    )
    counts = np.zeros((num_languages, _NUM_BUCKETS), np.float32)
    counts[totals["language"].to_numpy(), totals["gram"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return (1 - _SMOOTHING) * counts + _SMOOTHING / _NUM_BUCKETS


def _bit_weights(frequencies: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute log odds per n-gram and bit between the most likely +1 and -1 languages.

    Using the mean instead of the max would bias the odds by how many related languages share a
    class.
    """
    weights = np.zeros((_NUM_BUCKETS, codewords.shape[1]), np.float32)
    for bit, labels in enumerate(codewords.T):
        odds = frequencies[labels > 0].max(axis=0) / frequencies[labels < 0].max(axis=0)
        weights[:, bit] = np.log(odds)
    return weights


def _predict(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def classify_text(text: pa.Scalar, has_letter: bool) -> tuple:
        if not has_letter or not model.languages:
            return UNDETERMINED, 0.0, None, 1.0
        confidence = model.decode(model.margins(text.as_py())).tolist()
        ranked = sorted(zip(model.languages, confidence), key=lambda entry: -entry[1])
        (top_language, score), (runner_up, runner_up_score), *_ = [*ranked, (None, 0.0)]
        return top_language, score, runner_up, runner_up_score / score

    dtypes = {
        "lang_pred": "string",
        "score": "double",
        "runner_up": "string",
        "doubt": "double",
    }
    for batch in filter(len, batches):
        columns = zip(
            *map(classify_text, batch["text"], batch["has_letter"].to_pylist())
        )
        arrays = map(pa.array, columns, dtypes.values())
        yield pa.record_batch([batch["doc_id"], *arrays], names=["doc_id", *dtypes])
