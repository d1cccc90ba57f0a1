"""Removing passages that an earlier document already holds, with distributed suffix arrays.

A *window* is the first ``min_bytes`` of a suffix. Shuffling every window would move the corpus
fifty times over, so each is filed under its *anchor*: the lowest hash among its shorter strings
(a minimiser, Roberts et al., Bioinformatics 20, 2004). Equal windows have the same anchor, and so
do most neighbours, which therefore travel together as one fragment of text.

Documents are dealt into *blocks* and anchors into *buckets*, both of a few megabytes:

1. Each block lists its anchors, and each bucket answers which of them other blocks have too.
2. Each block suffix-sorts the windows whose anchor isn't confined to one document. That settles
   the repeats within the block, so that a window leaves it once, however many copies there are.
3. Each bucket suffix-sorts the windows sent to it, and answers which have an earlier document.
4. Each block cuts its texts.

Hashes only choose where windows meet. Bytes are removed only after the sort has compared them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.errors import UsageError
from cupel.functions.text import quoted
from cupel.llm.batches import (
    GOLDEN_RATIO_64,
    to_binary_array,
    flatten_bytes,
    from_binary_array,
    sizes_to_offsets,
    chunk_ranges,
    concat_ranges,
    run_starts,
    mix64,
)
from cupel.llm.suffix_sort import WORD_BYTES, suffix_ranks, words_at
from cupel.session import get_shuffle_partitions

MIN_BYTES = 50
BLOCK_BYTES = 6 * 2**20

# Windows hashed or sorted per batch, chosen to keep the arrays in the CPU cache.
_WINDOW_BATCH_SIZE = 2**16
# Anchor sharing status: in one block, in several blocks, or a hot key too frequent for one task.
_UNSHARED, _SHARED, _HOT = range(3)

_FRAGMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("tag", "<u4"), ("start", "<i4"), ("windows", "<i4")]
)
_RUN_DTYPE = np.dtype([("start", "<i4"), ("windows", "<i4")])
# A run of windows that duplicates the one at ``source``, an earlier position in the same block.
_COPY_DTYPE = np.dtype([("start", "<i4"), ("windows", "<i4"), ("source", "<i4")])

_ANCHORS_SCHEMA = "block int, bucket int, tags binary, uses binary"
_ANCHOR_MATCHES_SCHEMA = "block int, bucket int, sharing binary"
_FRAGMENTS_SCHEMA = (
    "block int, bucket int, fragments binary, text binary, copies binary"
)
_REPEATS_SCHEMA = "block int, runs binary, copies binary"
_RESULT_SCHEMA = (
    "doc_id bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
)


def repeated_spans(
    docs: DataFrame, min_bytes: int = MIN_BYTES, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the bytes covered by a ``min_bytes`` substring that also occurs in a lower ``doc_id``.

    Returns one row per row of ``docs``: ``doc_id``, ``spans`` (the maximal ``[start, end)`` ranges
    of such bytes in the UTF-8 text) and ``kept`` (the remaining bytes, concatenated).

    Substrings are matched against the original input and never cross documents; repeats within one
    document are kept. Null text is treated as empty. Rows with the same id are not deduplicated
    against each other, and null ids sort last. Other columns are ignored, and empty input gives
    empty output. A task loads one block, so its memory use is some tens of times ``block_bytes``
    or the longest text, whichever is larger.
    """
    return _remove_repeated_spans(
        docs, ["doc_id"], min_bytes, block_bytes, whole_characters=False
    ).drop("row")


def drop_repeated_passages(
    docs: DataFrame, min_bytes: int = MIN_BYTES, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove the ``repeated_spans`` from ``text``, preserving all rows and columns of ``docs``.

    Partially covered characters are removed entirely, so the text stays valid UTF-8.
    Null text stays null, and fully duplicated text becomes empty.
    """
    passthrough_cols = [name for name in docs.columns if name != "text"]
    deduped_df = _remove_repeated_spans(
        docs, passthrough_cols, min_bytes, block_bytes, whole_characters=True
    )
    columns = {name: col("row")[name] for name in passthrough_cols} | {
        "text": col("kept").cast("string")
    }
    return deduped_df.select([columns[name].alias(name) for name in docs.columns])


def _remove_repeated_spans(
    docs: DataFrame,
    passthrough_cols: list[str],
    width: int,
    block_bytes: int,
    *,
    whole_characters: bool,
) -> DataFrame:
    if width < WORD_BYTES:
        raise UsageError(
            f"a repeat must be at least {WORD_BYTES} bytes long, not {width}"
        )
    text = col("text").cast("binary")
    estimated_bytes = docs.agg(
        coalesce(F.sum(F.length(text)), lit(0)) + width * F.count("*")
    ).first()[0]
    num_partitions = max(
        get_shuffle_partitions(docs.sparkSession), estimated_bytes // block_bytes + 1
    )
    stages = _DedupStages(
        width, num_partitions, block_bytes // (4 * width), whole_characters
    )

    rows_df = docs.select(
        pmod(xxhash64("doc_id", text), lit(num_partitions)).cast("int").alias("block"),
        col("doc_id").cast("bigint"),
        text.alias("text"),
        struct(*map(quoted, passthrough_cols)).alias("row"),
    )
    # All three uses of this grouping reuse the same shuffle output.
    blocks = rows_df.groupBy("block")
    anchors_df = blocks.applyInArrow(
        lambda block: stages.list_anchors(block), _ANCHORS_SCHEMA
    )
    matches_df = anchors_df.groupBy("bucket").applyInArrow(
        lambda b: stages.find_shared(b), _ANCHOR_MATCHES_SCHEMA
    )
    fragments_df = blocks.cogroup(matches_df.groupBy("block")).applyInArrow(
        lambda block, anchor_matches: stages.sort_block(block, anchor_matches),
        _FRAGMENTS_SCHEMA,
    )
    repeats_df = fragments_df.groupBy("bucket").applyInArrow(
        lambda b: stages.sort_bucket(b), _REPEATS_SCHEMA
    )
    result_schema = StructType.fromDDL(_RESULT_SCHEMA).add(rows_df.schema["row"])
    # Passthrough timestamps arrive in the session time zone and must be returned in UTC.
    return blocks.cogroup(repeats_df.groupBy("block")).applyInArrow(
        lambda block, repeats: stages.cut_block(block, repeats).cast(
            to_arrow_schema(result_schema)
        ),
        result_schema,
    )


class _TextBlock:
    """A block's concatenated texts, in an order that is deterministic across stages and retries."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.data, self.offsets = flatten_bytes(self.rows["text"])
        self._ids = self.rows["doc_id"].fill_null(2**63 - 1).to_numpy()

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def doc_id_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ids[self.row_at(positions)]

    def anchor_runs(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start and size of each same-anchor window run, sorted by anchor."""
        ngram_bytes = max(width // 2 // WORD_BYTES, 1) * WORD_BYTES
        is_window_start = np.ones(len(self.data), bool)
        tail_sizes = np.minimum(np.diff(self.offsets), width - 1)
        is_window_start[concat_ranges(self.offsets[1:] - tail_sizes, tail_sizes)] = (
            False
        )

        run_batches = [
            (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        ]
        for low in range(0, len(self.data) - width + 1, _WINDOW_BATCH_SIZE):
            hashes = _string_hashes(
                self.data[low : low + _WINDOW_BATCH_SIZE + width - 1], ngram_bytes
            )
            min_hashes = _sliding_minimum(hashes, width - ngram_bytes + 1)
            is_valid = is_window_start[low : low + len(min_hashes)]
            run_offsets = run_starts(min_hashes, is_valid)
            sizes = np.diff(run_offsets, append=len(min_hashes))[is_valid[run_offsets]]
            run_offsets = run_offsets[is_valid[run_offsets]]
            run_batches.append(
                (mix64(min_hashes[run_offsets]), low + run_offsets, sizes)
            )
        anchors, starts, sizes = map(np.concatenate, zip(*run_batches))
        order = np.argsort(anchors)
        return anchors[order], starts[order], sizes[order]


@dataclass(frozen=True)
class _DedupStages:
    """The Arrow UDFs for each stage. Shuffled data is packed into one row per (block, bucket)."""

    width: int
    buckets: int
    hot_uses: int
    whole_characters: bool

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        """Count runs per anchor. Its high 32 bits select the bucket; its low 32 are its tag."""
        block = _TextBlock(rows)
        anchors, _, _ = block.anchor_runs(self.width)
        group_starts = run_starts(anchors)
        run_counts = np.diff(group_starts, append=len(anchors)).astype("<u4")
        key_columns, bucket_offsets = self._address(block, anchors[group_starts])
        tags = to_binary_array(anchors[group_starts].astype("<u4"), bucket_offsets)
        return pa.table(
            key_columns
            | {"tags": tags, "uses": to_binary_array(run_counts, bucket_offsets)}
        )

    def find_shared(self, bucket_rows: pa.Table) -> pa.Table:
        tags, row_offsets = from_binary_array(bucket_rows["tags"], "<u4")
        run_counts, _ = from_binary_array(bucket_rows["uses"], "<u4")
        _, anchor_indices, block_counts = np.unique(
            tags, return_inverse=True, return_counts=True
        )
        is_hot = np.bincount(anchor_indices, run_counts) > self.hot_uses
        sharing = np.select(
            [block_counts == 1, is_hot], [_UNSHARED, _HOT], _SHARED
        ).astype(np.uint8)
        packed_sharing = to_binary_array(sharing[anchor_indices], row_offsets)
        return bucket_rows.select(["block", "bucket"]).append_column(
            "sharing", packed_sharing
        )

    def sort_block(self, rows: pa.Table, anchor_matches: pa.Table) -> pa.Table:
        block = _TextBlock(rows)
        anchors, starts, sizes, sharing = self._contested_runs(block, anchor_matches)
        # Treat an anchor split across sort batches as shared, so its bucket compares the parts.
        batch_ids = sizes_to_offsets(sizes)[:-1] // _WINDOW_BATCH_SIZE
        is_split = np.isin(anchors, anchors[run_starts(batch_ids)[1:]])
        sharing = np.maximum(sharing, _SHARED * is_split)
        group_starts = run_starts(anchors, batch_ids)

        copies = [np.zeros(0, _COPY_DTYPE)]
        fragments = [np.zeros(0, _FRAGMENT_DTYPE)]
        keys = [anchors[:0]]
        for run_indices, positions, ranks in self._sorted(
            block.data, group_starts, starts, sizes
        ):
            sources = _min_per_rank(positions, ranks)
            is_first = sources == positions
            copies.append(_build_copy_records(positions[~is_first], sources[~is_first]))

            needs_shuffle = is_first & (sharing[run_indices] != _UNSHARED)
            run_indices = run_indices[needs_shuffle]
            positions = positions[needs_shuffle]
            # To avoid skew, spread a hot anchor's windows across all buckets by window hash.
            batch_keys = anchors[run_indices]
            is_hot = sharing[run_indices] == _HOT
            batch_keys[is_hot] = self._window_hashes(block.data, positions[is_hot])
            run_offsets, window_counts = _consecutive_runs(positions, batch_keys)
            positions = positions[run_offsets]
            batch_keys = batch_keys[run_offsets]
            fragments.append(
                _to_structured_array(
                    _FRAGMENT_DTYPE,
                    block.doc_id_at(positions),
                    batch_keys,
                    positions,
                    window_counts,
                )
            )
            keys.append(batch_keys)
        return self._send(block, *map(np.concatenate, (keys, fragments, copies)))

    def sort_bucket(self, bucket_rows: pa.Table) -> pa.Table:
        fragments, row_offsets = from_binary_array(
            bucket_rows["fragments"], _FRAGMENT_DTYPE
        )
        data, _ = flatten_bytes(bucket_rows["text"])
        offsets = sizes_to_offsets(fragments["windows"] + self.width - 1)
        order = np.argsort(fragments["tag"])
        doc_ids, tags, sizes = (
            fragments[name][order] for name in ("doc_id", "tag", "windows")
        )

        is_repeat = np.zeros(len(data), bool)
        for run_indices, positions, ranks in self._sorted(
            data, run_starts(tags), offsets[order], sizes
        ):
            is_repeat[positions] = (
                _min_per_rank(doc_ids[run_indices], ranks) < doc_ids[run_indices]
            )
        starts, ends = _true_runs(is_repeat)
        fragment_indices = np.searchsorted(offsets, starts, "right") - 1
        repeated_runs = _to_structured_array(
            _RUN_DTYPE,
            fragments["start"][fragment_indices] + starts - offsets[fragment_indices],
            ends - starts,
        )
        packed_runs = to_binary_array(
            repeated_runs, np.searchsorted(fragment_indices, row_offsets)
        )
        return pa.table(
            {
                "block": bucket_rows["block"],
                "runs": packed_runs,
                "copies": bucket_rows["copies"],
            }
        )

    def cut_block(self, rows: pa.Table, repeats: pa.Table) -> pa.Table:
        block = _TextBlock(rows)
        starts, ends = _true_runs(_repeated_window_mask(block, repeats))
        ends = ends + self.width - 1
        row_indices = block.row_at(starts)
        if self.whole_characters:
            starts = _align_to_char_boundary(
                block.data, starts, block.offsets[row_indices], step=-1
            )
            ends = _align_to_char_boundary(
                block.data, ends, block.offsets[row_indices + 1], step=1
            )
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > ends[:-1]) | (
            row_indices[1:] != row_indices[:-1]
        )
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        row_indices = row_indices[is_new_span]

        span_offsets = np.searchsorted(starts, block.offsets)
        spans = pa.StructArray.from_arrays(
            [starts - block.offsets[row_indices], ends - block.offsets[row_indices]],
            ["start", "end"],
        )
        deduped_text = to_binary_array(
            block.data[~_ranges_to_mask(len(block.data), starts, ends)],
            block.offsets - sizes_to_offsets(ends - starts)[span_offsets],
        )
        return pa.table(
            {
                "doc_id": block.rows["doc_id"],
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": pc.if_else(block.rows["text"].is_valid(), deduped_text, None),
                "row": block.rows["row"],
            }
        )

    def _contested_runs(
        self, block: _TextBlock, anchor_matches: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the ``anchor_runs`` whose anchor is in several rows, with their sharing status."""
        anchors, starts, sizes = block.anchor_runs(self.width)
        group_starts = run_starts(anchors)
        run_counts = np.diff(group_starts, append=len(anchors))
        sharing, _ = from_binary_array(
            anchor_matches.sort_by("bucket")["sharing"], np.uint8
        )
        row_indices = block.row_at(starts)
        in_multiple_rows = np.minimum.reduceat(
            row_indices, group_starts
        ) < np.maximum.reduceat(row_indices, group_starts)
        is_candidate = np.repeat(in_multiple_rows | (sharing != _UNSHARED), run_counts)
        return (
            anchors[is_candidate],
            starts[is_candidate],
            sizes[is_candidate],
            np.repeat(sharing, run_counts)[is_candidate],
        )

    def _sorted(
        self,
        data: np.ndarray,
        group_starts: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each window's run index, position and suffix rank, in batches of run groups."""
        bounds = np.append(group_starts, len(sizes))
        window_counts = np.diff(sizes_to_offsets(sizes)[bounds])
        for low, high in chunk_ranges(window_counts, _WINDOW_BATCH_SIZE):
            run_indices = np.arange(bounds[low], bounds[high])
            positions = concat_ranges(starts[run_indices], sizes[run_indices])
            ranks = suffix_ranks(data, positions, window_counts[low:high], self.width)
            yield np.repeat(run_indices, sizes[run_indices]), positions, ranks

    def _window_hashes(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(positions), np.uint64)
        for offset in range(0, self.width, WORD_BYTES):
            words = words_at(data, "<u8")[
                positions + min(offset, self.width - WORD_BYTES)
            ]
            hashes = mix64(hashes ^ words)
        return hashes

    def _address(self, block: _TextBlock, keys: np.ndarray) -> tuple[dict, np.ndarray]:
        """Bucket the sorted keys, returning the block and bucket columns and the bucket offsets."""
        buckets = ((keys >> 32) * self.buckets >> 32).astype(np.int32)
        bucket_starts = run_starts(buckets)
        block_ids = np.full(len(bucket_starts), block.number, np.int32)
        return {"block": block_ids, "bucket": buckets[bucket_starts]}, np.append(
            bucket_starts, len(keys)
        )

    def _send(
        self,
        block: _TextBlock,
        keys: np.ndarray,
        fragments: np.ndarray,
        copies: np.ndarray,
    ) -> pa.Table:
        """Pack fragments into one row per bucket, plus a passthrough row of the block's copies."""
        order = np.argsort(keys)
        fragments = fragments[order]
        key_columns, bucket_offsets = self._address(block, keys[order])
        lengths = fragments["windows"] + self.width - 1
        text_chunks = [
            block.data[concat_ranges(fragments["start"][low:high], lengths[low:high])]
            for low, high in chunk_ranges(lengths, _WINDOW_BATCH_SIZE)
        ]
        text = np.concatenate([block.data[:0], *text_chunks])
        payload_columns = {
            "fragments": to_binary_array(fragments, bucket_offsets),
            "text": to_binary_array(text, sizes_to_offsets(lengths)[bucket_offsets]),
            "copies": pa.nulls(len(bucket_offsets) - 1, pa.binary()),
        }
        fragment_rows = pa.table(key_columns | payload_columns)
        copies_row = {
            "block": block.number,
            "bucket": block.number,
            "copies": copies.tobytes(),
        }
        return pa.concat_tables(
            [fragment_rows, pa.Table.from_pylist([copies_row], fragment_rows.schema)]
        )


def _repeated_window_mask(block: _TextBlock, repeats: pa.Table) -> np.ndarray:
    """Mark the start of each window that a bucket or the block matched to an earlier document."""
    runs, _ = from_binary_array(repeats["runs"], _RUN_DTYPE)
    copies, _ = from_binary_array(repeats["copies"], _COPY_DTYPE)
    is_repeat = _ranges_to_mask(
        len(block.data), runs["start"], runs["start"] + runs["windows"]
    )
    for low, high in chunk_ranges(copies["windows"], _WINDOW_BATCH_SIZE):
        starts, sizes, sources = (copies[name][low:high] for name in _COPY_DTYPE.names)
        is_later_doc = np.repeat(
            block.doc_id_at(sources) < block.doc_id_at(starts), sizes
        )
        is_repeat[concat_ranges(starts, sizes)] = (
            is_later_doc | is_repeat[concat_ranges(sources, sizes)]
        )
    return is_repeat


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    words = mix64(words_at(data, "<u8"))
    count = len(data) - length + 1
    hashes = words[:count] * GOLDEN_RATIO_64
    for offset in range(WORD_BYTES, length, WORD_BYTES):
        hashes ^= words[offset : offset + count]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _min_per_rank(values: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    min_values = np.full(len(ranks), 2**63 - 1)
    np.minimum.at(min_values, ranks, values)
    return min_values[ranks]


def _consecutive_runs(
    positions: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of each run of consecutive positions with equal ``keys``."""
    run_offsets = run_starts(positions - np.arange(len(positions)), keys)
    return run_offsets, np.diff(run_offsets, append=len(positions))


def _build_copy_records(positions: np.ndarray, sources: np.ndarray) -> np.ndarray:
    run_offsets, window_counts = _consecutive_runs(positions, positions - sources)
    return _to_structured_array(
        _COPY_DTYPE, positions[run_offsets], window_counts, sources[run_offsets]
    )


def _to_structured_array(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def _true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask that is True within the given ranges, which must not overlap."""
    edges = np.sort(np.concatenate([[0], starts, ends, [size]]))
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def _align_to_char_boundary(
    data: np.ndarray, positions: np.ndarray, limits: np.ndarray, step: int
) -> np.ndarray:
    """Move each position past any UTF-8 continuation bytes, stopping at its limit."""
    for _ in range(3):
        is_mid_char = (positions != limits) & (
            data.take(positions, mode="clip") & 0xC0 == 0x80
        )
        positions = positions + step * is_mid_char
    return positions
