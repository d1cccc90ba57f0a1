"""SentencePiece vocabulary and Viterbi segmentation that reuses scores for common prefixes.

The best segmentation of a prefix doesn't depend on what follows it. Processing distinct words in
sorted order is equivalent to a depth-first traversal of their trie, so reusing the forward scores
of the prefix shared with the previous word scores each trie node exactly once.

A unigram model scores a path by its pieces alone. A BPE model allows only the path in which no
adjacent pair of pieces would merge across its boundary. That path is unique and equals the result
of running BPE on the whole word (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

import math
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import sentencepiece

from cupel.errors import UsageError

SPACE_MARKER = "▁"

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _MARK_AS_SUFFIX, _DUMMY_PREFIX, _SQUEEZE_SPACES = (
    3,
    3,
    24,
    3,
    4,
)
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ "
_PAIR_CACHE_SIZE = 500_000


class PieceModel:
    """A parsed unigram or BPE model. Models with user-defined or unused pieces are rejected."""

    def __init__(self, model_file: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        self.normalize = processor.normalize
        self.unknown_id = processor.unk_id()
        piece_types = []
        specs = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, value in _iter_protobuf_fields(model_file):
            if field_number == _PIECE:
                piece_types.append(
                    dict(_iter_protobuf_fields(value)).get(_PIECE_TYPE, _NORMAL)
                )
            elif field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(value))
        model_type = specs[_TRAINER].get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or specs[_TRAINER].get(_MARK_AS_SUFFIX):
            raise UsageError(
                "only unigram and BPE models that mark a word's start are supported"
            )
        if not set(piece_types) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise UsageError(
                "models with user-defined or unused pieces aren't supported"
            )

        piece_ids = list(range(len(piece_types)))
        vocab = list(zip(processor.id_to_piece(piece_ids), piece_types))
        # Each id's decoded bytes, and whether its leading space is stripped at the start of a text.
        self.surfaces = [
            _surface_bytes(piece, piece_type) for piece, piece_type in vocab
        ]
        strip_prefix = any(
            specs[_NORMALIZER].get(x, True) for x in (_DUMMY_PREFIX, _SQUEEZE_SPACES)
        )
        self.opens_with_mark = np.array(
            [strip_prefix and piece[0] == SPACE_MARKER for piece, _ in vocab]
        )
        self._ids = {
            piece: i
            for i, (piece, piece_type) in enumerate(vocab)
            if piece_type == _NORMAL
        }
        self._byte_ids = {
            self.surfaces[i][0]: i for i in piece_ids if piece_types[i] == _BYTE
        }

        scores = dict(zip(self._ids, processor.get_score(list(self._ids.values()))))
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        # Include the suffixes of every piece so the search for longer pieces can stop early.
        self._scores = {
            p[i:]: -math.inf for p in scores for i in range(len(p) - 1)
        } | scores
        self._allowed = _BpePairValidator(scores) if model_type == _BPE else None
        self._apart = np.ones((256, 256), bool)
        self._apart[:, 0x80:0xC0] = False
        for left, right in {pair for piece in scores for pair in pairwise(piece)}:
            self._apart[left.encode()[-1], right.encode()[0]] = False

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark word boundaries in normalised text, between characters never adjacent in a piece."""
        return self._apart.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Return the token ids for each of the given distinct, normalised words."""
        encoded = [[]] * len(words)
        # For each prefix of the current word, its best score and the last piece on that path.
        forward_scores = [0.0]
        last_pieces = [""]
        prev_word = ""
        for word_idx in sorted(range(len(words)), key=words.__getitem__):
            word = words[word_idx]
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del forward_scores[prefix_len + 1 :], last_pieces[prefix_len + 1 :]
            self._extend(word, forward_scores, last_pieces)
            encoded[word_idx], prev_word = self._backtrack(last_pieces), word
        return encoded

    def _extend(
        self, word: str, forward_scores: list[float], last_pieces: list[str]
    ) -> None:
        get_score = self._scores.get
        is_valid_pair = self._allowed
        for end in range(len(forward_scores), len(word) + 1):
            start, best_score = end - 1, -math.inf
            best_piece = piece = word[start]
            score = get_score(piece, self._unknown_score)
            while score is not None:
                path_score = forward_scores[start] + score
                if path_score >= best_score > -math.inf or path_score > best_score:
                    if (
                        is_valid_pair is None
                        or is_valid_pair[last_pieces[start], piece]
                    ):
                        best_score, best_piece = path_score, piece
                start -= 1
                piece = word[start:end] if start >= 0 else ""
                score = get_score(piece)
            forward_scores.append(best_score)
            last_pieces.append(best_piece)

    def _backtrack(self, last_pieces: list[str]) -> list[int]:
        ids, end = [], len(last_pieces) - 1
        while end:
            piece = last_pieces[end]
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in reversed(piece.encode())]
            else:
                ids.append(self.unknown_id)
            end -= len(piece)
        return ids[::-1]


class _BpePairValidator(dict):
    """A cached check that BPE encodes two concatenated pieces as exactly those two pieces.

    The first piece may be empty.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__()
        self._scores = scores
        self._histories = {"": [("", "", -math.inf)]}

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
        self[pair] = is_valid = self._stay_apart(*map(self._history, pair))
        return is_valid

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each merge step of ``piece``.

        The list is empty if BPE merges never produce the piece.
        """
        if piece not in self._histories:
            symbols, steps = list(piece), []
            while True:
                scores = [
                    self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
                ]
                best_score = max(scores, default=-math.inf)
                steps.append((symbols[0], symbols[-1], best_score))
                if best_score == -math.inf:
                    break
                pos = scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._histories[piece] = steps if len(symbols) == 1 else []
        return self._histories[piece]

    def _stay_apart(self, left: list, right: list) -> bool:
        """Replay both merge histories and check that no merge crosses the boundary between them.

        Merges are applied by descending score, with ties going to the leftmost.
        """
        i = j = 0
        while left and right:
            (_, suffix, left_score), (prefix, _, right_score) = left[i], right[j]
            boundary_score = (
                self._scores.get(suffix + prefix, -math.inf) if suffix else -math.inf
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)
        return False


def _surface_bytes(piece: str, piece_type: int) -> bytes:
    if piece_type == _BYTE:
        return bytes([int(piece[1:-1], 16)])
    return (
        {_CONTROL: "", _UNKNOWN: _UNKNOWN_SURFACE}
        .get(piece_type, piece.replace(SPACE_MARKER, " "))
        .encode()
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            pos += size
            yield field_number, message[pos - size : pos]
