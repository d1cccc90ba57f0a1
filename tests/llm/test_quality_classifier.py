"""Tests for the positive-unlabelled (PU) quality classifier, evaluated on held-out texts."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from cupel.llm.quality_classifier import (
    QUALITY_THRESHOLD,
    QualityModel,
    extract_features,
)
from cupel.llm.queries import fit_quality_model, quality_scores, read_corpus_table
from tests.llm.corpora import make_documents_df, generate_text, read_sample_rows
from tests.support import assert_rows


def good(n: int) -> str:
    return generate_text(n, 60 + n % 200)


def junk(n: int) -> str:
    """Generate low-quality text with excess symbols, all caps or repeated phrases."""
    words = good(n).split()
    return ["$$ ".join(words), " ".join(words).upper(), " ".join(words[:9] * 12)][n % 3]


def spam(n: int) -> str:
    """Generate synthetic spam by replacing some words of a good text with spam keywords."""
    rng = random.Random(n)
    spam_words = "cheap pills bonus offer prize click lotto deals".split()
    return " ".join(
        rng.choice([w, w, w, rng.choice(spam_words)]) for w in good(n).split(" ")
    )


def make_features_df(spark, text_factory, doc_ids):
    return extract_features(
        make_documents_df(spark, [(n, text_factory(n)) for n in doc_ids])
    )


@pytest.fixture(scope="module")
def trusted(spark):
    return make_features_df(spark, good, range(10_000, 10_600))


@pytest.fixture(scope="module")
def model(spark, trusted) -> QualityModel:
    unlabelled_df = make_features_df(
        spark, lambda n: good(n) if n % 10 < 7 else junk(n), range(1000)
    )
    return QualityModel.fit(trusted, unlabelled_df, max_positives=400)


@pytest.mark.parametrize(("bad", "tenths_good"), [(junk, 2), (junk, 9), (spam, 6)])
def test_estimates_class_prior_and_classifies_unseen_texts(
    spark, trusted, bad, tenths_good
):
    unlabelled_df = make_features_df(
        spark, lambda n: good(n) if n % 10 < tenths_good else bad(n), range(4200)
    )
    fitted_model = QualityModel.fit(trusted, unlabelled_df)
    assert fitted_model.prior == pytest.approx(tenths_good / 10, abs=0.04)
    holdout_df = make_features_df(
        spark, lambda n: good(n) if n % 2 else bad(n), range(5000, 5400)
    )
    is_correct = [
        (score >= QUALITY_THRESHOLD) == n % 2
        for n, score in fitted_model.score(holdout_df).collect()
    ]
    assert np.mean(is_correct) >= 0.97


def test_scores_and_filters_edge_case_texts_consistently(model, odd_docs):
    scores = model.score(extract_features(odd_docs)).collect()
    assert len(scores) == odd_docs.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert [score for doc_id, score in scores if doc_id in (0, 1, 2)] == [0, 0, 0]
    filtered_df = model.keep_good(odd_docs)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert_rows(
        filtered_df.select("doc_id"),
        [(n,) for n, score in scores if score >= QUALITY_THRESHOLD],
    )
    assert filtered_df.filter("doc_id IN (11, 14)").count() == 3


def test_scores_are_neutral_without_positive_or_unlabelled_data(trusted, no_docs):
    empty_df = extract_features(no_docs)
    for untrained_model in (
        QualityModel.fit(empty_df, trusted),
        QualityModel.fit(trusted, empty_df),
    ):
        assert_rows(untrained_model.score(trusted).select("score").distinct(), [(0.5,)])
    assert (
        untrained_model.score(empty_df).collect()
        == untrained_model.keep_good(no_docs).collect()
        == []
    )


def test_fits_on_single_document(trusted):
    single_doc_df = trusted.filter("doc_id = 10000")
    [(_, score)] = (
        QualityModel.fit(single_doc_df, single_doc_df).score(single_doc_df).collect()
    )
    assert score >= QUALITY_THRESHOLD


def test_training_ignores_holdout_and_negative_labels(spark, small):
    features_df = extract_features(read_corpus_table(spark, small))
    labels_df = read_corpus_table(spark, small, "labels")
    perturbed_label = expr(
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, nullif(quality, 0))"
    )
    perturbed_model = fit_quality_model(
        features_df, labels_df.withColumn("quality", perturbed_label)
    )
    assert np.array_equal(
        fit_quality_model(features_df, labels_df).weights, perturbed_model.weights
    )


def test_holdout_predictions_match_sample_labels(spark, medium):
    labels = dict(read_sample_rows(medium, "labels", "doc_id", "quality"))
    rows = quality_scores(spark, medium).filter("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [r.predicted == label for r in rows if labels.get(r.doc_id) == label]
            )
            > 0.9
        )
