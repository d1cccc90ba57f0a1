"""Tests for language identification, evaluated on held-out texts."""

import random
from string import ascii_lowercase

import numpy as np
import pytest

from cupel.llm.language_id import LanguageModel, make_codewords
from cupel.llm.queries import predicted_languages
from tests.llm.corpora import make_documents_df, generate_text, read_sample_rows
from tests.support import assert_rows


def make_syllables(language_id: int) -> list[str]:
    """Generate a synthetic language's syllables. Each family of three shares two thirds of them."""
    family_rng = random.Random(f"family {language_id // 3}")
    language_rng = random.Random(language_id)
    rngs = [family_rng] * 20 + [language_rng] * 10
    return ["".join(rng.choices(ascii_lowercase + "éßñ", k=2)) for rng in rngs]


def make_corpus_df(spark, num_languages: int, doc_ids: range, num_words: int):
    rows = [
        (
            n,
            generate_text(n, num_words, make_syllables(n % num_languages)),
            f"l{n % num_languages}",
        )
        for n in doc_ids
    ]
    return make_documents_df(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    return LanguageModel.fit(
        make_corpus_df(spark, 12, range(1200), 80), docs_per_language=60
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 40])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(languages):
    codewords = make_codewords(languages)
    distances = (codewords[:, None] != codewords).mean(axis=2)
    assert distances[np.triu_indices(languages, 1)].min() >= 0.3
    assert (codewords.min(axis=0) == -1).all() and (codewords.max(axis=0) == 1).all()


def test_decode_corrects_bit_errors_and_downweights_unreliable_bits():
    codewords = make_codewords(5)
    uniform_model = LanguageModel(
        tuple("abcde"), codewords, np.zeros(0), np.full(codewords.shape, 1 / 15)
    )
    differing_bits = np.flatnonzero(codewords[1] != codewords[2])
    margins = 3 * codewords[2]
    margins[differing_bits[:3]] *= -1
    assert uniform_model.decode(margins).argmax() == 2
    margins[differing_bits[3:5]] *= -1
    assert uniform_model.decode(margins).argmax() != 2
    bit_weights = np.where(
        np.isin(np.arange(15), differing_bits[:5]), 0.01, 0.095
    ) * np.ones(codewords.shape)
    assert (
        LanguageModel(uniform_model.languages, codewords, np.zeros(0), bit_weights)
        .decode(margins)
        .argmax()
        == 2
    )


def test_distinguishes_related_languages_in_unseen_texts(spark, model):
    rows = model.predict(make_corpus_df(spark, 12, range(2400, 3000), 25)).collect()
    assert np.mean([row.lang_pred == f"l{row.doc_id % 12}" for row in rows]) >= 0.99
    assert np.mean([row.ambiguous for row in rows]) < 0.1


def test_uses_full_text_and_flags_even_mixture_as_ambiguous(spark, model):
    l0_text = generate_text(1, 3000, make_syllables(0))
    l7_text = generate_text(2, 3000, make_syllables(7))
    docs_df = make_documents_df(
        spark, [(1, l0_text + l7_text), (2, l0_text + l7_text * 5)]
    )
    mixed, mostly_l7 = sorted(model.predict(docs_df).collect())
    assert mixed.ambiguous and {mixed.lang_pred, mixed.runner_up} == {"l0", "l7"}
    assert mostly_l7.lang_pred == "l7" and not mostly_l7.ambiguous


def test_only_texts_without_letters_are_undetermined(model, odd_docs, no_docs):
    rows = model.predict(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(0 <= row.score <= 1 for row in rows)
    undetermined = [row[:3] for row in rows if row.lang_pred not in model.languages]
    assert_rows(undetermined, [(doc_id, "und", 0.0) for doc_id in (0, 1, 2, 5, None)])
    assert model.predict(no_docs).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], ("und", 0.0)), ([None, "xx"], ("xx", 1.0)), (["yy", "xx"], ("xx", 0.5))],
)
def test_handles_zero_one_or_tied_languages(spark, labels, expected):
    rows = [(1, "some words", lang) for lang in labels] + [(2, None, "zz")]
    fitted_model = LanguageModel.fit(make_documents_df(spark, rows, ", lang string"))
    predictions_df = fitted_model.predict(make_documents_df(spark, [(1, "words")]))
    assert_rows(predictions_df.select("lang_pred", "score"), [expected])


def test_held_out_sample_documents_meet_accuracy_target(spark, medium):
    true_labels = dict(read_sample_rows(medium, "documents", "doc_id", "lang"))
    holdout_rows = predicted_languages(spark, medium).filter("held_out").collect()
    assert 0.2 < len(holdout_rows) / len(true_labels) < 0.3
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in holdout_rows])
        >= 0.98
    )
