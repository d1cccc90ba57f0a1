"""Tokenise documents and pack them into training sequences without unnecessary splits.

Only a histogram of piece lengths is collected to the driver. The resulting plan has a slot for
each rank within a length, so pieces are assigned to sequences by ranking and joining to the plan.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from cupel.errors import UsageError
from cupel.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    sanitize_texts,
    split_text_batches,
)
from cupel.llm.packing_plan import PackingPattern, plan_packing, sequence_count
from cupel.llm.word_encoder import WordEncoder, broadcast_worker_factory
from cupel.session import get_shuffle_partitions
from cupel.sources.folders import create_scratch_folder
from cupel.sources.tables import create_dataframe

SEQUENCE_CAPACITY = 1024

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOTS_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, "
    "side_by_side bigint, first_sequence bigint, first_offset bigint"
)
_WORD_BATCH_SIZE = 512
# Covers the lead byte of every UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and assign its pieces to sequences.

    Only documents longer than ``capacity`` tokens are split, into pieces of that size; the first
    piece may be shorter. Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start``
    (token offset within the document), ``length``, ``ids`` (little-endian 32-bit integers),
    ``sequence_id`` and ``offset``. Each sequence is filled contiguously from offset 0.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file. Special tokens that appear in a
    document are encoded as plain text. Null and empty texts produce only ``end_id``. Every row is
    packed, including duplicates and rows with a null id. Other columns are ignored, and empty
    input produces empty output.
    """
    if capacity < 1:
        raise UsageError(f"a sequence holds at least one id, not {capacity}")
    spark = docs.sparkSession
    encoder = broadcast_worker_factory(
        spark, Path(tokenizer_path).read_bytes(), _build_word_encoder
    )
    tokenize = partial(_tokenize_and_split, encoder, end_id, capacity)
    staging_path = f"{create_scratch_folder(spark)}/pieces"
    tokenized = sanitize_texts(docs).mapInArrow(tokenize, _PIECES_SCHEMA)
    tokenized = tokenized.withColumn("serial", monotonically_increasing_id())
    tokenized.write.option("parquet.enable.dictionary", "false").parquet(
        staging_path, compression="zstd"
    )
    pieces = spark.read.schema(tokenized.schema).parquet(staging_path)

    short_pieces = pieces.filter(col("length") < capacity)
    counts = dict(short_pieces.groupBy("length").count().collect())
    plan = plan_packing(counts, capacity)
    packed_pieces = (
        _rank_pieces(short_pieces, counts)
        .join(
            broadcast(create_dataframe(spark, _iter_slots(plan), _SLOTS_SCHEMA)),
            "length",
        )
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            *pieces.columns,
            "first_sequence + (rank - first_rank) DIV side_by_side AS sequence_id",
            "first_offset + (rank - first_rank) % side_by_side * length AS offset",
        )
    )
    # Most tokens are in full-length pieces. Each fills its own sequence, so they skip the shuffle.
    full_pieces = pieces.filter(col("length") == capacity).withColumns(
        {
            "sequence_id": col("serial") + sequence_count(plan),
            "offset": lit(0).cast("bigint"),
        }
    )
    return packed_pieces.unionByName(full_pieces).drop("serial")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _rank_pieces(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0, salting the window partitions to avoid skew."""
    spark = pieces.sparkSession
    bucket_size = sum(counts.values()) // (4 * get_shuffle_partitions(spark)) + 1
    salted = pieces.withColumn("lane", _salt_bucket(counts, bucket_size))
    # Collects at most one bucket per length, plus four per shuffle partition.
    buckets, next_rank = [], dict.fromkeys(counts, 0)
    for length, bucket, size in sorted(
        salted.groupBy("length", "lane").count().collect()
    ):
        buckets.append((length, bucket, next_rank[length]))
        next_rank[length] += size
    bucket_offsets = create_dataframe(
        spark, buckets, "length bigint, lane bigint, before bigint"
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy("doc_id", "serial")
    return (
        salted.withColumn("place", row_number().over(bucket_window))
        .join(broadcast(bucket_offsets), ["length", "lane"])
        .selectExpr(*pieces.columns, "before + place - 1 AS rank")
    )


def _salt_bucket(counts: Mapping[int, int], bucket_size: int) -> Column:
    n_buckets = [
        counts.get(length, 0) // bucket_size + 1
        for length in range(max(counts, default=0) + 1)
    ]
    return expr(
        f"pmod(xxhash64(doc_id), get(array({', '.join(map(str, n_buckets))}), int(length)))"
    )


def _iter_slots(plan: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and starting position for each length in each pattern."""
    next_rank, first_sequence = {}, 0
    for pattern in plan:
        offset = 0
        for length, group in groupby(pattern.lengths):
            per_sequence = len(list(group))
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + per_sequence * pattern.sequences
            yield length, first_rank, next_rank[
                length
            ], per_sequence, first_sequence, offset
            offset += per_sequence * length
        first_sequence += pattern.sequences


def _tokenize_and_split(
    encoder: Callable[[], WordEncoder],
    end_id: int,
    capacity: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        ids, offsets = encoder().encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        n_pieces = -(-sizes // capacity)
        row_idx = np.repeat(np.arange(len(batch)), n_pieces)
        piece_idx = concat_ranges(0, n_pieces)
        end = sizes[row_idx] - (n_pieces[row_idx] - 1 - piece_idx) * capacity
        start = np.maximum(end - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": to_binary_array(
                    ids.astype("<u4"), sizes_to_offsets(end - start)
                ),
            }
        )


def _build_word_encoder(definition: bytes) -> WordEncoder:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode_words(words: list[str]) -> pa.ListArray:
        ids, sizes = [], []
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words[start : start + _WORD_BATCH_SIZE]
            encoded = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            sizes += np.bincount(
                np.array(encoded.word_ids, int), minlength=len(batch)
            ).tolist()
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), pa.array(ids, pa.int32())
        )

    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    byte_level_config = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    if tokenizer.normalizer is None and byte_level_config.items() <= config.items():
        return WordEncoder(_byte_level_split_points, encode_words)
    # Split points are unknown for other tokenizers, so treat each text as a single word.
    return WordEncoder(lambda data: np.False_, encode_words)


def _byte_level_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of boundaries where byte-level BPE always splits, regardless of context.

    Two cases are covered: between an ASCII letter and a following ASCII non-letter, and before a
    space that is not followed by whitespace.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    spaces = np.flatnonzero(data[1:-1] == ord(" "))
    is_boundary[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 2]]]] = True
    return is_boundary
