"""SentencePiece encoding and decoding of DataFrames, without a shuffle.

The ``sentencepiece`` package only normalises the text. Each task splits the result into words and
segments each distinct word once (see ``piece_model``). Token ids match those of the package.
"""

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    chunk_ranges,
    sanitize_texts,
    split_text_batches,
)
from cupel.llm.piece_model import PieceModel
from cupel.llm.word_encoder import WordEncoder, broadcast_worker_factory

_ID_BATCH_SIZE = 2**21
# The surrogateescape error handler decodes each invalid UTF-8 byte to one of these code points.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)


def encode_texts(
    docs: DataFrame, model_path: str | Path, *, verify: bool = False
) -> DataFrame:
    """Encode each row's full text, returning ``doc_id`` and ``ids`` without BOS or EOS tokens.

    ``verify`` decodes the ids and adds a ``lossless`` column indicating whether the text
    round-trips. It won't if normalisation changes the text or it contains the space marker U+2581.

    Null and empty texts produce no ids. Duplicate rows and rows with a null id are processed
    normally, other columns are ignored, and empty input produces empty output. In a unigram model,
    ties between paths are broken in favour of the longer last piece.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            columns = {
                "doc_id": batch["doc_id"],
                "ids": get_codec().encode(batch["text"]),
            }
            if verify:
                columns["lossless"] = pc.equal(
                    get_codec().decode(columns["ids"]), batch["text"]
                )
            yield pa.record_batch(columns)

    schema = "doc_id bigint, ids array<int>" + (", lossless boolean" if verify else "")
    return sanitize_texts(docs).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Control tokens are skipped, and each invalid UTF-8 byte is replaced with U+FFFD. Null and
    out-of-vocabulary ids decode as the unknown piece; a null list decodes to null.
    """
    get_codec = _broadcast_codec(encoded.sparkSession, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_ranges(_list_lengths(batch["ids"]), _ID_BATCH_SIZE):
                texts = get_codec().decode(batch["ids"][start:end])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:end], "text": texts}
                )

    rows = encoded.select(
        col("doc_id").cast("bigint"), col("ids").cast("array<bigint>")
    )
    return rows.mapInArrow(decode, "doc_id bigint, text string")


def _broadcast_codec(
    spark: SparkSession, model_path: str | Path
) -> Callable[[], "_Codec"]:
    """Broadcast the model, parsing it on the driver so a bad file fails before any task starts."""
    model_proto = Path(model_path).read_bytes()
    PieceModel(model_proto)
    return broadcast_worker_factory(
        spark, model_proto, lambda content: _Codec(PieceModel(content))
    )


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


class _Codec:
    def __init__(self, model: PieceModel):
        self._model = model
        self._words = WordEncoder(model.cuts, model.encode_words)
        # The second half of the lookup table is for a text's first piece, whose marker is stripped.
        stripped = [
            s[int(has_marker) :]
            for s, has_marker in zip(model.surfaces, model.opens_with_mark)
        ]
        self._surfaces = pa.array(model.surfaces + stripped, pa.large_binary())
        self._is_silent = np.array([not surface for surface in model.surfaces])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        raw = texts.cast(pa.large_binary()).to_pylist()
        ids, offsets = self._words.encode(
            pa.array(map(self._model.normalize, raw), pa.binary())
        )
        # Collapse consecutive unknown characters into a single unknown piece.
        unknown_idx = np.flatnonzero(ids == self._model.unknown_id)
        repeated_idx = np.setdiff1d(unknown_idx[1:][np.diff(unknown_idx) == 1], offsets)
        return pa.ListArray.from_arrays(*_drop_ids_at(repeated_idx, offsets, ids))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self._is_silent)
        unknown_id = self._model.unknown_id
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, unknown_id)
        empty_idx = np.flatnonzero(self._is_silent[ids])
        offsets, ids = _drop_ids_at(
            empty_idx, sizes_to_offsets(_list_lengths(id_lists)), ids
        )
        ids[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        texts = pc.if_else(
            id_lists.is_valid(), to_binary_array(data, byte_offsets[offsets]), None
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(map(_repair_utf8, texts.to_pylist()), pa.string())


def _drop_ids_at(
    indices: np.ndarray, offsets: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return offsets - np.searchsorted(indices, offsets), np.delete(ids, indices)


def _repair_utf8(text: bytes | None) -> str | None:
    if text is None:
        return None
    return text.decode(errors="surrogateescape").translate(_INVALID_BYTE_REPLACEMENTS)
