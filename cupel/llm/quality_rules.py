"""Rule-based text quality filtering using Spark built-in functions, without shuffling the text.

Scanning the text is expensive, so it is done once. The *rule results* (or ledger) store each
document's metrics and one failure bit per rule. A *policy* is a predicate on that bitmask, so
evaluating a new policy or running a rule ablation reads only a few bytes per document.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    posexplode,
    raise_error,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from cupel.errors import UsageError
from cupel.functions.text import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Failure condition per rule. A rule's index is its bit position in stored results, so only append.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "many_exclamations": "100 * n_exclamations > 20 * n_words",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
}


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    requested = set(names)
    if unknown := requested - RULES.keys():
        raise UsageError(f"no such rule: {', '.join(sorted(unknown))}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in requested)


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects documents that fail any ``fatal`` rule or more than ``tolerated`` ``minor`` rules."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        fatal, minor = (
            failure_bits.bitwiseAND(rule_mask(x)) for x in (self.fatal, self.minor)
        )
        return (fatal == 0) & (bit_count(minor) <= self.tolerated)


BASE_POLICY = QualityPolicy(1, fatal=("too_few_words", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(*BASE_POLICY.fatal, "many_symbols", "shouting", "few_letters"),
    minor=(
        "odd_word_length",
        "repeated_lines",
        "many_exclamations",
        "mostly_bullets",
        "trailing_off",
    ),
    tolerated=1,
)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Evaluate all rules and return each row's ``doc_id``, metrics and ``failure_bits``.

    ``evaluated_bits`` records which rules existed at evaluation time. Null text is treated as
    empty, so all its metrics are 0 and it fails ``too_few_words``. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input produces empty output. Runs in O(n log n)
    for a text of n words.
    """
    return _with_rule_results(docs, col("doc_id")).withColumnRenamed("row", "doc_id")


def write_rule_results(docs: DataFrame, path: str) -> DataFrame:
    """Write the documents' rule results as Parquet to a new ``path`` and read them back."""
    evaluate_rules(docs).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept`` and ``policy_version``. The job fails if the results predate a required rule."""
    is_kept = policy.keeps(_checked_failure_bits(policy))
    return rule_results.withColumns(
        {"kept": is_kept, "policy_version": lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Filter to rows that pass the policy, preserving all columns regardless of their names."""
    rule_results = _with_rule_results(docs, struct(*map(quoted, docs.columns)))
    return apply_policy(rule_results, policy).filter("kept").select("row.*")


def ablate_rules(
    rule_results: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Count each rule's failures, and the documents and words recovered by disabling it."""
    bits = col("bits")
    mask = expr("shiftleft(1L, bit)")
    is_recovered = policy.keeps(bits.bitwiseAND(bitwise_not(mask))) & ~policy.keeps(
        bits
    )
    return (
        _aggregate_by_failure_bits(rule_results, policy)
        .select("*", posexplode(lit(list(RULES))).alias("bit", "rule"))
        .groupBy("bit", "rule")
        .agg(
            _sum_where("documents", bits.bitwiseAND(mask) != 0).alias(
                "failing_documents"
            ),
            _sum_where("documents", bits == mask).alias("failing_only_this"),
            _sum_where("documents", is_recovered).alias("regained_documents"),
            _sum_where("words", is_recovered).alias("regained_words"),
        )
    )


def compare_policies(
    rule_results: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Aggregate ``documents``, ``words`` and the union of failed rules by old and new outcome."""
    bits = col("bits")
    return (
        _aggregate_by_failure_bits(rule_results, old, new)
        .groupBy(
            old.keeps(bits).alias("kept_before"), new.keeps(bits).alias("kept_now")
        )
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("words").alias("words"),
            bit_or(bits).alias("failure_bits"),
        )
    )


def _checked_failure_bits(*policies: QualityPolicy) -> Column:
    required_mask = rule_mask(
        name for policy in policies for name in policy.fatal + policy.minor
    )
    is_complete = col("evaluated_bits").bitwiseAND(required_mask) == required_mask
    error = raise_error("the ledger was written before a rule that the policy uses")
    return when(is_complete, col("failure_bits")).otherwise(error)


def _aggregate_by_failure_bits(
    rule_results: DataFrame, *policies: QualityPolicy
) -> DataFrame:
    return rule_results.groupBy(_checked_failure_bits(*policies).alias("bits")).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _sum_where(column: str, condition: Column) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def _with_rule_results(docs: DataFrame, row: Column) -> DataFrame:
    text = coalesce(col("text").cast("string"), lit(""))
    metrics = _bind_once(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: _bind_once(
            F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
            lambda lines: _bind_once(
                concat_ws("", words),
                lambda joined: _measurements_struct(words, lines, joined),
            ),
        ),
    )
    failures = [
        expr(f"if({condition}, {rule_mask([name])}L, 0L)")
        for name, condition in RULES.items()
    ]
    # The generator blocks predicate pushdown, so filters can't cause the metrics to be recomputed.
    return docs.select(row.alias("row"), inline(array(metrics))).withColumns(
        {
            "failure_bits": reduce(lambda a, b: a.bitwiseOR(b), failures),
            "evaluated_bits": lit(rule_mask(RULES)).cast("bigint"),
        }
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used in an array lambda."""
    return transform(array(value), func)[0]


def _measurements_struct(words: Column, lines: Column, joined: Column) -> Column:
    def count_chars(pattern: str) -> Column:
        return regexp_count(joined, lit(pattern))

    def count_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": size(words),
        "word_chars": length(joined),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_letters": length(joined) - count_chars(r"[^\p{L}\p{M}]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_exclamations": octet_length(joined)
        - octet_length(replace(joined, lit("!"))),
        "n_bullet_lines": count_lines(r"\A\s*+[-*•‣◦]"),
        "n_ellipsis_lines": count_lines(r"(?:\.\.\.|…)\s*+\z"),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams, sorting position-tagged trigrams to group duplicates."""
    start_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    indexed_trigrams = transform(
        start_words, lambda word, i: concat_ws(" ", word, words[i + 1], words[i + 2], i)
    )

    def find_duplicates(entries: Column, trigrams: Column) -> Column:
        return F.filter(
            entries,
            lambda _, i: (trigrams[i] == get(trigrams, i - 1))
            | (trigrams[i] == get(trigrams, i + 1)),
        )

    def get_word_positions(entry: Column) -> Column:
        start = substring_index(entry, " ", -1).cast("int")
        return sequence(start, start + 2)

    duplicates = _bind_once(
        sort_array(indexed_trigrams),
        lambda entries: _bind_once(
            transform(entries, lambda entry: substring_index(entry, " ", 3)),
            lambda trigrams: find_duplicates(entries, trigrams),
        ),
    )
    return size(array_distinct(flatten(transform(duplicates, get_word_positions))))
