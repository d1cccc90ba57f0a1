"""Tests comparing SentencePiece encoding and decoding with the sentencepiece package."""

import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cupel.errors import UsageError
from cupel.llm.piece_codec import decode_ids, encode_texts
from cupel.llm.piece_model import PieceModel
from cupel.llm.queries import SENTENCEPIECE_MODEL, sentencepiece_ids
from cupel.llm.word_encoder import tokenizer_file
from cupel.sources.tables import create_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, read_sample_rows
from tests.support import assert_rows

UNIGRAM, BPE, WORD = 1, 2, 3


def build_model_proto(model_type: int, scores: dict[str, float]) -> bytes:
    """Serialize a custom vocabulary as a SentencePiece model protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    return b"".join([*pieces, encode_field(2, bytes([0x18, model_type]))])


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_file(SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_path))


@settings(max_examples=300, deadline=None)
@given(
    st.sampled_from([UNIGRAM, BPE]),
    st.dictionaries(
        st.text("ab▁", min_size=2, max_size=4), st.integers(-6, -1), max_size=25
    ),
    st.lists(st.text("ab ", max_size=14), min_size=1, max_size=12),
)
def test_segmentation_matches_reference_for_any_vocabulary_including_ties(
    model_type, scores, texts
):
    model_proto = build_model_proto(model_type, {"a": -3, "b": -2, "▁": -4} | scores)
    reference = SentencePieceProcessor(model_proto=model_proto)
    expected = {reference.normalize(text): reference.encode(text) for text in texts}
    assert PieceModel(model_proto).encode_words(list(expected)) == list(
        expected.values()
    )


def test_edge_case_encoding_and_decoding_match_reference(spark, model_path, library):
    rng = random.Random(0)
    alphabet = [
        *"the in.\n\t▁é東😀\U000e0041\u0301",
        "   ",
        " " * 20,
        "<s>",
        "<0x41>",
        "ation",
    ]
    rows = EDGE_CASE_TEXTS + [
        (n, "".join(rng.choices(alphabet, k=30))) for n in range(100, 500)
    ]
    encoded_df = encode_texts(make_documents_df(spark, rows), model_path, verify=True)
    expected = [
        (n, library.encode(text or ""), "▁" not in (text or "")) for n, text in rows
    ]
    assert_rows(encoded_df, expected)
    assert_rows(
        decode_ids(encoded_df, model_path),
        [(n, library.decode(ids)) for n, ids, _ in expected],
    )


def test_consecutive_unknown_characters_map_to_one_id_without_byte_fallback(
    spark, tmp_path
):
    path = tmp_path / "unigram.model"
    path.write_bytes(
        build_model_proto(UNIGRAM, {"▁": -3, "a": -3, "b": -3, "▁ab": -4, "ba": -2})
    )
    reference = SentencePieceProcessor(model_file=str(path))
    rows = list(enumerate(["  abxyz  aba? ", "x", "y", "", "bab ba"]))
    encoded_df = encode_texts(make_documents_df(spark, rows), path)
    expected = [(n, reference.encode(text)) for n, text in rows]
    assert_rows(encoded_df, expected)
    assert_rows(
        decode_ids(encoded_df, path),
        [(n, reference.decode(ids)) for n, ids in expected],
    )


def test_decoding_arbitrary_ids_matches_reference(spark, model_path, library):
    rng = random.Random(0)
    candidate_ids = [0, 1, 2, 35, 198, 172, 229, 259, 28705, *range(300, 310)]
    rows = [(n, rng.choices(candidate_ids, k=n % 7)) for n in range(400)]
    edge_cases = {-1: (None, None), -2: ([None, -5, 2**40], " ⁇ " * 3)}
    input_rows = rows + [(n, ids) for n, (ids, _) in edge_cases.items()]
    assert_rows(
        decode_ids(
            create_dataframe(spark, input_rows, "doc_id bigint, ids array<bigint>"),
            model_path,
        ),
        [(n, library.decode(ids)) for n, ids in rows]
        + [(n, text) for n, (_, text) in edge_cases.items()],
    )


def test_handles_empty_input_and_null_text(spark, model_path, no_docs):
    assert decode_ids(encode_texts(no_docs, model_path), model_path).collect() == []
    encoded_df = encode_texts(
        make_documents_df(spark, [(1, None)]), model_path, verify=True
    )
    assert_rows(encoded_df, [(1, [], True)])


def test_rejects_word_model():
    with pytest.raises(UsageError):
        PieceModel(build_model_proto(WORD, {"▁a": -1}))


def test_sample_corpus_ids_match_reference(spark, medium, library):
    rows = read_sample_rows(medium, "documents", "doc_id", "text")
    expected = [(doc_id, library.encode(text)) for doc_id, text in rows]
    assert_rows(
        sentencepiece_ids(spark, medium),
        [(n, len(ids), True, ids) for n, ids in expected],
    )
