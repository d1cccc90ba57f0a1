"""Tests for sequence packing: token IDs match the tokenizer, and packing is gapless and efficient."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from cupel.llm.packing import assemble_sequences, pack_documents
from cupel.llm.packing_plan import (
    PackingPattern,
    best_fit,
    plan_packing,
    sequence_count,
)
from cupel.llm.queries import BYTE_LEVEL_TOKENIZER, packed_pieces
from cupel.llm.word_encoder import tokenizer_file
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, read_sample_rows
from tests.support import assert_rows, session_settings


def expected_pieces(
    rows: list[tuple], tokenizer_name: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            token_bytes = np.array(ids[start:end], "<u4").tobytes()
            pieces.append((doc_id, piece_index, start, end - start, token_bytes))
    return pieces


def count_gapless_sequences(pieces: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.sampled_from([1, 1, 2, 3, 7, 10**12])))
def test_plan_packs_every_piece_exactly_once(counts):
    for plan in (plan_packing(counts, 30), best_fit(counts, 30)):
        packed_counts = Counter()
        for lengths, num_sequences in plan:
            assert 0 < sum(lengths) <= 30 and num_sequences > 0
            for length in lengths:
                packed_counts[length] += num_sequences
        assert packed_counts == counts


def test_exact_fill_beats_best_fit_on_adversarial_input():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert sequence_count(best_fit(counts, 100)) == 11
    assert sorted(plan_packing(counts, 100)) == [
        PackingPattern((27, 27, 23, 23), 3),
        PackingPattern((51, 26, 23), 6),
    ]


def test_piece_is_not_reused_to_fill_gap():
    assert sequence_count(plan_packing({6: 1, 2: 1, 5: 1}, 10)) == 2


@pytest.mark.parametrize("seed", range(5))
def test_exact_fill_is_no_worse_than_best_fit_on_small_corpus(seed):
    lengths = np.random.default_rng(seed).lognormal(6.5, 1, 600).astype(int) % 1024 + 1
    counts = Counter(lengths.tolist())
    assert sequence_count(plan_packing(counts, 1024)) <= sequence_count(
        best_fit(counts, 1024)
    )


def test_plan_for_large_corpus_is_compact_and_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6, 1, 200_000).astype(int) % 1024 + 1
    counts = {
        length: 10**6 * count for length, count in Counter(lengths.tolist()).items()
    }
    plan = plan_packing(counts, 1024)
    assert len(plan) < 3 * 1024
    assert sequence_count(plan) < 1.0001 * 10**6 * lengths.sum() / 1024


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(0)
    alphabet = [*"as't 1.\n\t é\u00a0\u2003\u0085\x1c東", "'re", "  ", "<|endoftext|>"]
    rows = EDGE_CASE_TEXTS + [
        (n, "".join(rng.choices(alphabet, k=40))) for n in range(100, 400)
    ]
    pieces = pack_documents(
        make_documents_df(spark, rows), tokenizer_file(name), 2, 64
    ).collect()
    assert_rows([piece[:5] for piece in pieces], expected_pieces(rows, name, 64))
    count_gapless_sequences(pieces, 64)


def test_sequences_concatenate_pieces_in_order(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b c d"), (2, "e f"), (3, "g h i j k l m")]
    )
    sequences_df = assemble_sequences(
        pack_documents(docs_df, tokenizer_file(BYTE_LEVEL_TOKENIZER), 2, 8)
    )
    tokenizer = Tokenizer.from_file(str(tokenizer_file(BYTE_LEVEL_TOKENIZER)))
    decoded = [
        (
            tokenizer.decode(np.frombuffer(row.ids, "<u4").tolist()),
            row.doc_ids,
            row.lengths,
        )
        for row in sequences_df.collect()
    ]
    assert_rows(
        decoded, [("a b c d#e f#", [1, 2], [5, 3]), ("g h i j k l m#", [3], [8])]
    )


def test_skewed_piece_length_is_ranked_across_partitions(spark):
    docs_df = spark.range(8_000).selectExpr("id AS doc_id", "'the same' AS text")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        pieces_df = pack_documents(docs_df, tokenizer_file(BYTE_LEVEL_TOKENIZER), 2, 10)
        rows = pieces_df.withColumn("task", spark_partition_id()).collect()
    assert count_gapless_sequences(rows, 10) == 2_667
    assert max(Counter(row.task for row in rows).values()) < 8_000 / 3


def test_empty_input_returns_no_pieces(no_docs):
    assert (
        pack_documents(no_docs, tokenizer_file(BYTE_LEVEL_TOKENIZER), 2).collect() == []
    )


def test_sample_corpus_sequence_count_is_near_lower_bound(spark, small):
    rows = read_sample_rows(small, "documents", "doc_id", "text")
    expected = expected_pieces(rows, BYTE_LEVEL_TOKENIZER, 1024)
    pieces = packed_pieces(spark, small).collect()
    assert_rows([p[:5] for p in pieces], [(*p[:4], zlib.crc32(p[4])) for p in expected])
    assert (
        count_gapless_sequences(pieces, 1024)
        <= 1.02 * sum(p.length for p in pieces) / 1024
    )
