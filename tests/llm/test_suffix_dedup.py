"""Test suffix sorting and substring deduplication against brute-force references."""

import hashlib
import random
from bisect import bisect_left
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.errors import UsageError
from cupel.llm.queries import repeated_bytes
from cupel.llm.suffix_dedup import drop_repeated_passages, repeated_spans
from cupel.llm.suffix_sort import suffix_ranks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows, get_physical_plan, session_settings


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    def iter_windows(data: bytes):
        return enumerate(data[i : i + width] for i in range(len(data) - width + 1))

    keyed_rows = [(float("inf") if i is None else i, i, text) for i, text in rows]
    first_seen, results = {}, []
    for sort_key, doc_id, text in sorted(keyed_rows, key=lambda row: row[0]):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start, window in iter_windows(data):
            if first_seen.setdefault(window, sort_key) < sort_key:
                duplicate_mask[start : start + width] = b"\1" * width
        spans, retained_bytes, start = [], b"", 0
        for is_duplicate, run in groupby(duplicate_mask):
            end = start + len(list(run))
            spans = spans + [(start, end)] * is_duplicate
            retained_bytes = retained_bytes + data[start:end] * (1 - is_duplicate)
            start = end
        results.append((doc_id, spans, None if text is None else retained_bytes))
    return results


def collect_dedup_results(docs_df, width: int, **options) -> list[tuple]:
    rows = repeated_spans(docs_df, width, **options).collect()
    return [
        (doc_id, list(map(tuple, spans)), retained_bytes)
        for doc_id, spans, retained_bytes in rows
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"ab", b"a" * 19, b"ab" * 12]), max_size=60
    ),
    st.integers(8, 60),
    st.integers(0, 100),
)
def test_suffix_ranks_match_naive_sort(parts, depth, split_percent):
    data = b"".join(parts)
    starts = np.arange(max(len(data) - depth + 1, 0))
    prefixes = [data[start : start + depth] for start in starts]
    split_index = len(starts) * split_percent // 100
    left = sorted(prefixes[:split_index])
    right = sorted(prefixes[split_index:])
    expected = [bisect_left(left, prefix) for prefix in prefixes[:split_index]]
    expected += [
        split_index + bisect_left(right, prefix) for prefix in prefixes[split_index:]
    ]
    sizes = np.array([len(left), len(right)])
    assert (
        suffix_ranks(np.frombuffer(data, np.uint8), starts, sizes, depth).tolist()
        == expected
    )


def test_removes_only_matches_of_at_least_minimum_length(spark):
    passage = generate_text(7, 30)[:50]
    rows = [(1, f"<{passage}>"), (2, f"[{passage}]"), (3, f"({passage[:49]})")]
    assert_rows(
        collect_dedup_results(make_documents_df(spark, rows), 50),
        [
            (1, [], rows[0][1].encode()),
            (2, [(1, 51)], b"[]"),
            (3, [], rows[2][1].encode()),
        ],
    )


def test_edge_case_texts_match_brute_force(odd_docs):
    assert_rows(
        collect_dedup_results(odd_docs, 50), brute_force_dedup(EDGE_CASE_TEXTS, 50)
    )


@pytest.mark.parametrize(
    ("width", "block_bytes"), [(50, 4_000), (8, 10**6), (21, 4_000)]
)
def test_overlapping_periodic_and_frequent_passages_match_brute_force(
    spark, width, block_bytes
):
    rng = random.Random(width)
    source = generate_text(5, 400) + "ab" * 90 + "é" * 70 + "\0" * 80
    boilerplate = "a line that a third of all texts hold"

    def make_text() -> str:
        starts = [rng.randrange(len(source)) for _ in range(rng.randrange(5))]
        parts = [source[start : start + rng.randrange(140)] for start in starts]
        return rng.choice(["", boilerplate, generate_text(rng.random(), 3)]).join(parts)

    rows = [(rng.randrange(250), make_text()) for _ in range(300)]
    result = collect_dedup_results(
        make_documents_df(spark, rows), width, block_bytes=block_bytes
    )
    assert_rows(result, brute_force_dedup(rows, width))


def test_periodic_texts_exceeding_sort_batch_match_brute_force(spark):
    rows = [
        (1, "ab" * 90_000),
        (2, "ba" * 70_000 + generate_text(1, 20)),
        (3, "c" * 200_000),
    ]
    for n_partitions in ("1", "8"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            assert_rows(
                collect_dedup_results(make_documents_df(spark, rows), 50),
                brute_force_dedup(rows, 50),
            )


def test_preserves_timestamp_and_nested_columns_in_non_utc_session(spark):
    docs_df = spark.range(2).selectExpr(
        "int(id) AS doc_id",
        "timestamp_seconds(id) AS fetched",
        "'short' AS text",
        "map('k', array(1.5, NULL)) AS scores",
        "named_struct('day', DATE'2025-01-02', 'nothing', NULL) AS details",
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_rows(drop_repeated_passages(docs_df), docs_df.collect())


def test_dedup_preserves_columns_and_utf8_character_boundaries(spark):
    passage = generate_text(8, 30)
    # On each side of the passage the accented letters share a UTF-8 byte, so the match splits them.
    rows = [(1, f"xé{passage}äx"), (2, f"yũ{passage}öy"), (3, passage), (4, None)]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_repeated_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(
        deduped_df.select("doc_id", "text"), [rows[0], (2, "yy"), (3, ""), (4, None)]
    )
    assert_rows(
        deduped_df.drop("doc_id", "text"), docs_df.drop("doc_id", "text").collect()
    )


def test_empty_input_returns_no_rows_and_too_small_width_raises(no_docs):
    assert (
        repeated_spans(no_docs).collect()
        == drop_repeated_passages(no_docs).collect()
        == []
    )
    with pytest.raises(UsageError):
        repeated_spans(no_docs, 7)


def test_sample_corpus_matches_brute_force_and_is_scanned_once(spark, small):
    expected = []
    for doc_id, spans, retained_bytes in brute_force_dedup(
        read_sample_rows(small, "documents", "doc_id", "text"), 50
    ):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append(
            (doc_id, len(retained_bytes) + n_removed, n_removed, len(spans), digest)
        )
    result_df = repeated_bytes(spark, small)
    assert_rows(result_df, expected)
    assert (
        get_physical_plan(result_df).partition("Initial Plan")[0].count("FileScan") == 1
    )
