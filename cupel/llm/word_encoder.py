"""Batch tokenization that caches the token ids of each distinct word."""

import os
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from cupel.errors import UsageError
from cupel.llm.batches import to_binary_array, flatten_bytes

T = TypeVar("T")

# A cached word and its token ids take about 35 bytes, so this fits half a million typical words.
_MEMORY_BYTES = 16 * 2**20


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of vocabulary file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise UsageError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def broadcast_worker_factory(
    spark: SparkSession, vocabulary: bytes, build: Callable[[bytes], T]
) -> Callable[[], T]:
    """Broadcast a vocabulary and return a getter for a per-worker ``build(vocabulary)`` instance.

    A Python worker keeps broadcast values across tasks and runs one task at a time, so all of its
    tasks can safely reuse the instance and its word cache.
    """
    broadcast = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def get_or_create() -> T:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["vocabulary"])
        return broadcast.value["built"]

    return get_or_create


class WordEncoder:
    """Text encoder with a bounded word cache that persists across batches.

    ``find_boundaries`` takes the text bytes and returns a flag for each byte after the first: true
    if no token can span that byte and the previous one. ``encode_words`` returns the token ids
    for a list of distinct words.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[str]], Sequence[Sequence[int]]],
    ):
        self._cuts = find_boundaries
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        while self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            retained_count = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:retained_count],
                self._ids[:retained_count],
            )
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        # Dictionary encoding assigns indices in first-seen order, so cached words keep theirs.
        cached_count = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, to_binary_array(data, boundaries)]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        new_ids = self._encode_words(
            self._words[cached_count:].cast(pa.string()).to_pylist()
        )
        self._ids = pa.concat_arrays([self._ids, pa.array(new_ids, self._ids.type)])
        ids = self._ids.take(dict_encoded.indices[cached_count:])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )
