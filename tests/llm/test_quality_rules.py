"""Test rule metrics against a Python reference, and policies and ablations against known results."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from cupel.errors import UsageError
from cupel.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    QualityPolicy,
    ablate_rules,
    apply_policy,
    compare_policies,
    evaluate_rules,
    filter_by_policy,
    rule_mask,
)
from cupel.llm.queries import rule_verdicts
from cupel.sources.tables import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows, get_physical_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


@pytest.fixture
def ledger(spark):
    failures = [
        [],
        ["shouting"],
        ["shouting"],
        ["shouting", "too_few_words"],
        ["trailing_off"],
        ["trailing_off", "repeated_lines"],
    ]
    rows = [(100, rule_mask(names), rule_mask(RULES)) for names in failures]
    return create_dataframe(
        spark, rows, "n_words bigint, failure_bits bigint, evaluated_bits bigint"
    )


def test_edge_case_metrics_match_python_reference(odd_docs):
    assert_rows(
        evaluate_rules(odd_docs).select(BASE_COLUMNS),
        [compute_expected_metrics(*row) for row in EDGE_CASE_TEXTS],
    )


def test_each_rule_sets_its_own_failure_bit(spark):
    words = generate_text(9, 120).replace(",", "").replace(".", "").split()
    # Each text deliberately violates exactly one rule.
    failing_texts = {
        "too_few_words": " ".join(words[:49]),
        "repeated_phrases": " ".join(words + words[:41]),
        "many_symbols": " ".join(words[:13]).replace(" ", "# ")
        + "# "
        + " ".join(words[13:]),
        "shouting": " ".join(words).upper(),
        "few_letters": "1234 ".join(words),
        "odd_word_length": "ingly ".join(word * 2 for word in words),
        "repeated_lines": "\nmenu\n".join(words),
        "many_exclamations": "! ".join(words),
        "mostly_bullets": "\n-".join(words),
        "trailing_off": "…\n".join(words),
    }
    boundary_texts = [" ".join(words[:50]), " ".join(words + words[:40])]
    docs_df = make_documents_df(
        spark, enumerate([*failing_texts.values(), *boundary_texts])
    )
    expected = [rule_mask([name]) for name in failing_texts] + [0, 0]
    assert list(failing_texts) == list(RULES)
    assert_rows(
        evaluate_rules(docs_df).select("doc_id", "failure_bits"), enumerate(expected)
    )


def test_applies_and_compares_policies_on_same_rule_results(ledger):
    assert [row.kept for row in apply_policy(ledger).collect()] == [1, 0, 0, 0, 1, 0]
    assert_rows(
        compare_policies(ledger, BASE_POLICY, CURRENT_POLICY),
        [
            (True, True, 2, 200, rule_mask(["trailing_off"])),
            (
                True,
                False,
                3,
                300,
                rule_mask(["shouting", "trailing_off", "repeated_lines"]),
            ),
            (False, False, 1, 100, rule_mask(["shouting", "too_few_words"])),
        ],
    )


def test_ablation_reports_marginal_impact_of_each_rule(ledger):
    assert_rows(
        ablate_rules(ledger).where("failing_documents > 0").drop("bit"),
        [
            ("too_few_words", 1, 0, 0, 0),
            ("shouting", 3, 2, 2, 200),
            ("repeated_lines", 1, 0, 1, 100),
            ("trailing_off", 2, 1, 1, 100),
        ],
    )


def test_policy_with_unknown_or_unevaluated_rule_raises(ledger):
    stale_df = ledger.withColumn("evaluated_bits", lit(rule_mask(BASE_POLICY.fatal)))
    assert apply_policy(stale_df, BASE_POLICY).where("kept").count() == 5
    with pytest.raises(Exception, match="written before a rule"):
        apply_policy(stale_df).collect()
    with pytest.raises(UsageError):
        apply_policy(ledger, QualityPolicy(3, fatal=("rude",)))


def test_filter_preserves_schema_and_evaluates_once_without_python_udfs(
    odd_docs, no_docs
):
    filtered_df = filter_by_policy(odd_docs)
    plan = get_physical_plan(filtered_df)
    assert plan.count("Generate") == 1 and not re.search("Python|Arrow|Pandas", plan)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert_rows(
        filtered_df.select("doc_id"),
        [(11,), (11,), (12,), (-13,), (2**62,), (None,), (14,)],
    )
    assert (
        filter_by_policy(no_docs).collect()
        == ablate_rules(evaluate_rules(no_docs)).collect()
        == []
    )


def test_sample_corpus_results_match_reference_metrics_and_labels(spark, medium):
    results = rule_verdicts(spark, medium).collect()
    texts = read_sample_rows(medium, "documents", "doc_id", "text")
    assert_rows(
        [row[: len(BASE_COLUMNS)] for row in results],
        [compute_expected_metrics(*row) for row in texts],
    )
    labels = dict(read_sample_rows(medium, "labels", "doc_id", "quality"))
    labelled_rows = [
        row for row in results if row.doc_id in labels and not row.base_failed
    ]
    assert sum(row.kept != labels[row.doc_id] for row in labelled_rows) <= 0.01 * len(
        labelled_rows
    )
    assert not any(row.kept for row in results if row.base_failed)
