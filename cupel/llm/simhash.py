"""Near-duplicate documents by SimHash (Charikar, STOC 2002), searched with vantage-point trees.

Documents with one fingerprint form a class, for which the smallest id stands, so copies make no
pairs. A tree fitted to a sample deals the classes into shards that overlap at their boundaries,
and a second tree in each shard finds its pairs. The sample only balances the shards: every pair
within the distance is found, whatever it holds.
"""

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cupel.errors import UsageError
from cupel.llm.sampling import bounded_sample
from cupel.llm.vantage_tree import VantageTree, close_pairs, distances
from cupel.operators.components import connected_components
from cupel.operators.joins import lookup
from cupel.sources.tables import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_SIZE = 200_000
# The most fingerprints, of 8 bytes each, that are collected to draw the shards' boundaries.
SAMPLE_LIMIT = 4_000_000

_SEED = 42
_SAMPLES_PER_SHARD = 64
_SHINGLES_AT_ONCE = 2**16 - 1


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Each row's ``doc_id`` and 64-bit ``fingerprint``.

    Words are split at ASCII white space, with A to Z in lower case. A bit is set if it is in the
    XXH64 of over half the shingles, repeats included; a tie leaves it clear. Too few words are one
    shingle, and a text without words, or null, has fingerprint 0.
    """
    if shingle_words < 1:
        raise UsageError(f"a shingle has at least one word, not {shingle_words}")

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [
                _fingerprint(text.as_py() or b"", shingle_words)
                for text in batch["text"]
            ]
            yield batch.select(["doc_id"]).append_column(
                "fingerprint", pa.array(prints, "int64")
            )

    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("binary"))
    return texts.mapInArrow(of_batches, "doc_id bigint, fingerprint bigint")


def near_pairs(
    prints: DataFrame, max_distance: int = MAX_DISTANCE, *, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """The links between classes of ``fingerprints``: their ids ``a`` < ``b`` and ``distance``."""
    classes = materialize(_classes(prints))
    found = _search(
        classes, max_distance, shard_size, _pairs, "a bigint, b bigint, distance int"
    )
    return found.distinct()


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents link if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id that a chain of links reaches. Texts without words link
    like any other. A repeated row is repeated in the result. A row with a null id links nothing
    and has a null ``component_id``. Other columns are ignored, and no rows give no rows.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    classes = materialize(_classes(prints))
    links = _search(
        classes, max_distance, shard_size, _spanning_links, "a bigint, b bigint"
    )
    labels = connected_components(links).withColumnRenamed("node", "doc_id")
    # Most documents are alone, and need no row on this side.
    grouped = materialize(
        classes.join(labels, "doc_id", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(component, doc_id) AS component")
    )
    return lookup(prints, grouped, ["fingerprint"]).selectExpr(
        "doc_id",
        "fingerprint",
        "nvl2(doc_id, coalesce(component, doc_id), NULL) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row of each of the ``near_duplicate_groups``, that with the smallest id.

    All columns stay as they are. Rows with a null id belong to no group, and all stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    firsts = groups.filter("doc_id = component_id").select("doc_id")
    kept = docs.join(firsts, "doc_id", "semi").dropDuplicates(["doc_id"])
    return docs.filter("doc_id IS NULL").unionByName(kept)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[first:] for first in range(size))))
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SEED))), ">u8"
    )
    votes = np.zeros(64, np.int64)
    for low in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[low : low + _SHINGLES_AT_ONCE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), "big", signed=True)


def _classes(prints: DataFrame) -> DataFrame:
    return (
        prints.dropna(subset=["doc_id", "fingerprint"])
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )


def _search(
    classes: DataFrame,
    max_distance: int,
    shard_size: int,
    search_shard: Callable[[np.ndarray, np.ndarray, int], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    if max_distance < 0:
        raise UsageError(f"a distance can't be {max_distance}")
    tree = _shard_tree(classes, max_distance, shard_size)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shards, places = zip(*tree.leaves_near(_points(batch)))
            shard = np.repeat(np.array(shards, np.int32), list(map(len, places)))
            yield batch.take(np.concatenate(places)).append_column(
                "shard", pa.array(shard)
            )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches).sort_by("doc_id")
        yield from search_shard(
            shard["doc_id"].to_numpy(), _points(shard), max_distance
        )

    return (
        classes.select("doc_id", "fingerprint")
        .mapInArrow(deal, "doc_id bigint, fingerprint bigint, shard int")
        .groupBy("shard")
        .applyInArrow(search, schema)
    )


def _shard_tree(classes: DataFrame, overlap: int, shard_size: int) -> VantageTree:
    total = classes.count()
    shards = max(
        classes.sparkSession.sparkContext.defaultParallelism, total // shard_size + 1
    )
    wanted = min(shards * _SAMPLES_PER_SHARD, SAMPLE_LIMIT)
    sample = _points(
        bounded_sample(classes.select("fingerprint"), total, wanted, "fingerprint")
    )
    return VantageTree.fit(sample, len(sample) // shards + 1, overlap)


def _points(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _pairs(ids: np.ndarray, points: np.ndarray, reach: int) -> Iterator[pa.RecordBatch]:
    for a, b in close_pairs(points, reach):
        apart = distances(points[a], points[b]).astype(np.int32)
        yield pa.record_batch({"a": ids[a], "b": ids[b], "distance": apart})


def _spanning_links(
    ids: np.ndarray, points: np.ndarray, reach: int
) -> Iterator[pa.RecordBatch]:
    """At most one link for each class, that connects all that the shard's pairs connect."""
    parent = np.arange(len(ids))

    def roots(places: np.ndarray) -> np.ndarray:
        while ((above := parent[parent[places]]) != parent[places]).any():
            parent[places] = above
        return above

    for a, b in close_pairs(points, reach):
        while ((a := roots(a)) != (b := roots(b))).any():
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
    firsts = ids[roots(np.arange(len(ids)))]
    yield pa.record_batch({"a": firsts[firsts != ids], "b": ids[firsts != ids]})
