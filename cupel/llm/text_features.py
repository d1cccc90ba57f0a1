"""Extract a fixed-length feature vector of text statistics and hashed word frequencies."""

import string
import zlib

import numpy as np

from cupel.llm.batches import GOLDEN_RATIO_64

_BYTE_CLASSES = np.array(
    [
        np.isin(np.arange(256), list(class_bytes))
        for class_bytes in (
            string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
            string.ascii_uppercase.encode(),
            string.digits.encode(),
            string.whitespace.encode(),
            b".,;:",
            b"!?",
            b"\"'()-",
            b"#$%&*+/<=>@[\\]^_`{}~",
            b"|",
        )
    ],
    dtype=np.float64,
)

NUM_STATISTICS = len(_BYTE_CLASSES) + 10
NUM_WORD_BUCKETS = 128
NUM_FEATURES = NUM_STATISTICS + NUM_WORD_BUCKETS

# Repetition grows with text length, so duplicates are counted within segments of this many words.
_SEGMENT_WORDS = 500


def text_features(text: bytes) -> np.ndarray:
    """Return ``NUM_STATISTICS`` character and repetition features, then hashed word frequencies."""
    words = text.lower().split()
    if not words:
        return np.zeros(NUM_FEATURES)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    word_hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    bigram_hashes = word_hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[1:]
    trigram_hashes = bigram_hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[2:]
    bucket_counts = np.bincount(
        (word_hashes % NUM_WORD_BUCKETS).view(np.int64), minlength=NUM_WORD_BUCKETS
    )
    statistics = [
        np.log(min(len(words), _SEGMENT_WORDS)),
        np.log(len(text) / len(words)),
        np.log(len(words) / len(lines)),
        -nonzero_freqs @ np.log(nonzero_freqs),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / len(words),
        (bucket_counts.max() - 1) / len(words),
        *(
            _count_duplicates(hashes) / len(words)
            for hashes in (word_hashes, bigram_hashes, trigram_hashes)
        ),
    ]
    return np.concatenate(
        [_BYTE_CLASSES @ byte_freqs, statistics, np.sqrt(bucket_counts / len(words))]
    )


def _count_duplicates(hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(
        hashes * GOLDEN_RATIO_64
        + np.arange(len(hashes), dtype=np.uint64) // _SEGMENT_WORDS
    )
    return np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1])
