"""Test that word caching and eviction affect how often words are encoded, but not the token IDs."""

import pyarrow as pa
import pytest

from cupel.llm import word_encoder
from cupel.llm.word_encoder import WordEncoder
from tests.llm.corpora import generate_text


@pytest.mark.parametrize(
    ("memory_bytes", "each_once"), [(10**6, True), (500, False), (0, False)]
)
def test_words_are_encoded_once_while_cache_has_capacity(
    monkeypatch, memory_bytes, each_once
):
    monkeypatch.setattr(word_encoder, "_MEMORY_BYTES", memory_bytes)
    cache_misses = []

    def encode_as_bytes(words: list[str]) -> list[list[int]]:
        cache_misses.extend(words)
        return [list(word.encode()) for word in words]

    encoder = WordEncoder(lambda data: data[1:] == ord(" "), encode_as_bytes)
    for batch in range(5):
        texts = [generate_text(batch, 200), "", "é" * 400, generate_text(0, 50)]
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert pa.ListArray.from_arrays(offsets, token_ids).to_pylist() == [
            [*t.encode()] for t in texts
        ]
    assert (len(cache_misses) == len(set(cache_misses))) == each_once
