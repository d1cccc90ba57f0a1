"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample and shipped with each task; every vector is assigned to a
leaf. Adjacent leaves are grouped into blocks of bounded size, and a skewed leaf spans several.
Each query is routed to the blocks of the leaves it probes, and each block emits only its top k.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    desc,
    explode,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from cupel.errors import UsageError
from cupel.llm.batches import to_matrix, sizes_to_offsets, concat_ranges, run_starts
from cupel.llm.kmeans_tree import KMeansTree
from cupel.llm.sampling import bounded_sample
from cupel.session import get_shuffle_partitions
from cupel.sources.tables import materialize

SAMPLE_SIZE = 30_000
CALIBRATION_QUERIES = 128
TARGET_RECALL = 0.95

# A task holds one block of vectors and one group of queries, each up to about this many elements.
_NUMBERS_PER_SIDE = 2**21
_MAX_BATCH_ELEMENTS = 2**20
_MIN_BLOCK_ROWS = 128
_PROBE_GROWTH_FACTOR = 1.1
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, leaf int, distance double"


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe, and the resulting recall measured against brute force."""

    leaf_visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of ``vec_id``, ``embedding`` and ``leaf``, with its k-means tree.

    Vectors and queries need ``vec_id`` and ``embedding`` columns; other columns are ignored. A row
    is dropped if its id or vector is null, or its vector is zero, contains a null or non-finite
    value, or does not have the most common dimension. Duplicate rows count once. An id with
    several distinct vectors is returned once, but each vector can take up a top-k slot. The
    result is empty if there are no vectors or no queries.
    """

    vectors: DataFrame
    tree: KMeansTree
    leaf_sizes: np.ndarray
    dimensions: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        branching: int = 8,
        leaf_size: int = 32,
        sample_size: int = SAMPLE_SIZE,
    ) -> "VectorIndex":
        """Fit a tree on ``sample_size`` vectors, ``leaf_size`` per leaf, and index all vectors."""
        if branching < 2 or min(leaf_size, sample_size) < 1:
            raise UsageError(
                "a tree needs two branches, and a vector in its leaves and sample"
            )
        length_counts = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("embedding").alias("length"))
            .count()
        )
        dimensions, row_count = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        valid_vectors = _filter_valid_vectors(vectors, dimensions)
        sample = bounded_sample(valid_vectors, row_count, sample_size, "vec_id")
        points = (
            to_matrix(sample["embedding"]) if len(sample) else np.zeros((0, dimensions))
        )
        tree = KMeansTree.fit(points, branching, leaf_size)

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                leaves = tree.leaves_of(to_matrix(batch["embedding"]))
                yield batch.append_column("leaf", pa.array(leaves))

        schema = valid_vectors.withColumn("leaf", lit(None).cast("int")).schema
        indexed_vectors = materialize(valid_vectors.mapInArrow(assign_leaves, schema))
        leaf_sizes = np.zeros(tree.leaf_count, np.int64)
        for leaf, size in indexed_vectors.groupBy("leaf").count().collect():
            leaf_sizes[leaf] = size
        return cls(indexed_vectors, tree, leaf_sizes, dimensions)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float = TARGET_RECALL,
        sample_size: int = CALIBRATION_QUERIES,
    ) -> Calibration:
        """Increase the probe count until recall@k on a sample of queries reaches ``recall``."""
        if not 0 < recall <= 1:
            raise UsageError(f"recall is a share above 0, not {recall}")
        valid_queries = _filter_valid_vectors(queries, self.dimensions)
        sample = bounded_sample(
            valid_queries, valid_queries.count(), sample_size, "vec_id"
        )

        def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _top_k_matches(k, sample, pa.table(batch)).to_batches()

        ground_truth = _rank_matches(
            self.vectors.mapInArrow(brute_force, _MATCHES_SCHEMA), k
        ).toArrow()
        if not len(ground_truth):
            return Calibration(self.tree.leaf_count, 1.0)
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["leaf"].to_numpy()
        probe_ranks = np.zeros(len(ground_truth), np.int64)
        for query_id, query in zip(
            sample["vec_id"].to_numpy(), to_matrix(sample["embedding"])
        ):
            rank_by_leaf = np.argsort(list(self.tree.best_bins_first(query)))
            probe_ranks[query_ids == query_id] = rank_by_leaf[
                leaves[query_ids == query_id]
            ]
        n_probes = 1
        while (measured_recall := np.mean(probe_ranks < n_probes)) < recall:
            n_probes = min(
                math.ceil(n_probes * _PROBE_GROWTH_FACTOR), self.tree.leaf_count
            )
        return Calibration(n_probes, float(measured_recall))

    def search(self, queries: DataFrame, k: int, leaf_visits: int) -> DataFrame:
        """Find each query's ``k`` nearest neighbours by probing ``leaf_visits`` leaves.

        More leaves are probed if those contain too few vectors. Returns ``query_id``, ``rank``
        (1-based), ``vec_id`` and the exact ``distance`` in double precision. A query never matches
        its own id, and ties are broken by ascending ``vec_id``.
        """
        valid_queries = _filter_valid_vectors(queries, self.dimensions)
        partition_rows = int(self.leaf_sizes.sum()) // get_shuffle_partitions(
            queries.sparkSession
        )
        max_rows = _NUMBERS_PER_SIDE // self.dimensions + 1
        block_rows = min(max(partition_rows, _MIN_BLOCK_ROWS), max_rows)
        layout = _BlockLayout(self.tree, sizes_to_offsets(self.leaf_sizes), block_rows)
        n_groups = valid_queries.count() // max_rows + 1

        block = lit(None).cast("bigint")
        leaves = lit(None).cast("array<int>")
        salted = self.vectors.withColumn("salt", xxhash64("vec_id"))
        candidates = salted.mapInArrow(
            layout.place, self.vectors.withColumn("block", block).schema
        )
        routed_queries = valid_queries.mapInArrow(
            partial(layout.visit, k, leaf_visits),
            valid_queries.withColumns({"block": block, "leaves": leaves}).schema,
        )
        query_group = pmod(xxhash64("vec_id"), lit(n_groups)).cast("int")
        all_groups = explode(sequence(lit(0), lit(n_groups - 1)))
        matches = (
            routed_queries.withColumn("group", query_group)
            .groupBy("block", "group")
            .cogroup(
                candidates.withColumn("group", all_groups).groupBy("block", "group")
            )
            .applyInArrow(
                lambda left, right: _top_k_matches(k, left, right), _MATCHES_SCHEMA
            )
        )
        return _rank_matches(matches, k).select(
            "query_id", "rank", "vec_id", "distance"
        )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = TARGET_RECALL
) -> DataFrame:
    """Build a ``VectorIndex``, calibrate it to ``recall`` and search it.

    Every row also includes the ``calibrated_recall`` measured against brute force.
    """
    index = VectorIndex.build(vectors)
    calibration = index.calibrate(queries, k, recall)
    neighbours = index.search(queries, k, calibration.leaf_visits)
    return neighbours.withColumn("calibrated_recall", lit(calibration.recall))


@dataclass(frozen=True)
class _BlockLayout:
    """Range partitioning of the vectors, in leaf order, into blocks of about ``rows`` rows."""

    tree: KMeansTree
    leaf_offsets: np.ndarray
    rows: int

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(self.leaf_offsets)
        for batch in batches:
            leaves = batch["leaf"].to_numpy()
            offsets = (
                self.leaf_offsets[leaves] + batch["salt"].to_numpy() % sizes[leaves]
            )
            yield batch.drop_columns("salt").append_column(
                "block", pa.array(offsets // self.rows)
            )

    def visit(
        self, k: int, leaf_visits: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(self.leaf_offsets).tolist()
        for batch in filter(len, batches):
            for row, query in enumerate(to_matrix(batch["embedding"])):
                probed_leaves, n_candidates = [], 0
                for n_probes, leaf in enumerate(
                    self.tree.best_bins_first(query), start=1
                ):
                    if sizes[leaf]:
                        probed_leaves.append(leaf)
                        n_candidates += sizes[leaf]
                    if n_probes >= leaf_visits and n_candidates > k:
                        break
                blocks, leaves = self._by_block(
                    np.sort(np.array(probed_leaves, np.int32))
                )
                copies = batch.take(np.full(len(blocks), row))
                yield copies.append_column("block", blocks).append_column(
                    "leaves", leaves
                )

    def _by_block(self, leaves: np.ndarray) -> tuple[pa.Array, pa.ListArray]:
        first_block = self.leaf_offsets[leaves] // self.rows
        n_blocks = (self.leaf_offsets[leaves + 1] - 1) // self.rows - first_block + 1
        blocks = concat_ranges(first_block, n_blocks)
        offsets = np.append(run_starts(blocks), len(blocks))
        return pa.array(blocks[offsets[:-1]]), pa.ListArray.from_arrays(
            offsets, leaves.repeat(n_blocks)
        )


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    valid = vectors.select(col("vec_id").cast("bigint"), "embedding").filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> abs(x) < double('Infinity'))"
    )
    return (
        valid if dimensions is None else valid.filter(F.size("embedding") == dimensions)
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    if k < 1:
        raise UsageError(f"a search is for at least one neighbour, not {k}")
    query_window = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    # Spark pushes the rank limit down into each task, ahead of the only shuffle.
    return (
        matches.withColumn("rank", dense_rank().over(query_window))
        .filter(col("rank") <= k)
        .groupBy("query_id", "vec_id")
        .agg(
            F.min("distance").alias("distance"),
            min_by("leaf", "distance").alias("leaf"),
        )
        .withColumn("rank", row_number().over(query_window))
    )


def _top_k_matches(k: int, queries: pa.Table, vectors: pa.Table) -> pa.Table:
    """Return each query's ``k`` nearest vectors, restricted to its ``leaves`` if provided."""
    matches = [
        (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0, np.int32),
            np.zeros(0),
        )
    ]
    if len(queries) and len(vectors):
        vectors = _limit_duplicate_vectors(vectors, k + 1)
        ids = vectors["vec_id"].to_numpy()
        leaves = vectors["leaf"].to_numpy()
        points = _embedding_matrix(vectors)
        for batch in queries.to_batches(_MAX_BATCH_ELEMENTS // len(vectors) + 1):
            query_ids = batch["vec_id"].to_numpy()
            mask = query_ids[:, None] != ids
            if "leaves" in batch.column_names:
                mask &= _probe_mask(batch["leaves"], leaves)
            query_idx, point_idx, distances = _candidate_distances(
                k, _embedding_matrix(batch), points, mask
            )
            order = np.lexsort((ids[point_idx], distances, query_idx))
            top_k = order[_positions_in_runs(query_idx[order]) < k]
            query_idx = query_idx[top_k]
            point_idx = point_idx[top_k]
            matches.append(
                (
                    query_ids[query_idx],
                    ids[point_idx],
                    leaves[point_idx],
                    distances[top_k],
                )
            )
    columns = map(np.concatenate, zip(*matches))
    return pa.table(dict(zip(("query_id", "vec_id", "leaf", "distance"), columns)))


def _embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return to_matrix(rows["embedding"])


def _limit_duplicate_vectors(vectors: pa.Table, limit: int) -> pa.Table:
    """Keep the ``limit`` smallest ids per distinct vector, as the rest always lose the tiebreak."""
    ids = vectors["vec_id"].to_numpy()
    points = _embedding_matrix(vectors)
    _, vector_keys = np.unique(
        points.view(f"V{points[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, vector_keys))
    order = order[run_starts(vector_keys[order], ids[order])]
    return vectors.take(order[_positions_in_runs(vector_keys[order]) < limit])


def _probe_mask(probes: pa.ListArray, leaves: np.ndarray) -> np.ndarray:
    """Return a query-by-vector mask that is true where the query probes the vector's leaf."""
    unique_leaves, inverse = np.unique(leaves, return_inverse=True)
    # A leaf's range can overlap a block even if none of its vectors hash to that block.
    leaf_idx = (
        pc.index_in(probes.flatten(), pa.array(unique_leaves))
        .fill_null(len(unique_leaves))
        .to_numpy()
    )
    mask = np.zeros((len(probes), len(unique_leaves) + 1), bool)
    mask[
        np.repeat(np.arange(len(probes)), probes.value_lengths().to_numpy()), leaf_idx
    ] = True
    return mask[:, inverse]


def _candidate_distances(
    k: int, queries: np.ndarray, points: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prune pairs by matrix product, allowing for rounding error, then compute exact distances."""
    squared_norms = np.square(queries).sum(axis=1)[:, None] + np.square(points).sum(
        axis=1
    )
    estimates = np.where(mask, squared_norms - 2 * queries @ points.T, np.inf)
    error = squared_norms * (4 * points.shape[1] * np.finfo(float).eps)
    kth = min(k, len(points)) - 1
    upper_bound = np.partition(estimates + error, kth, axis=1)[:, kth, None]
    query_idx, point_idx = np.nonzero(mask & ~(estimates - error > upper_bound))
    return (
        query_idx,
        point_idx,
        np.sqrt(np.square(queries[query_idx] - points[point_idx]).sum(axis=1)),
    )


def _positions_in_runs(values: np.ndarray) -> np.ndarray:
    return concat_ranges(0, np.diff(run_starts(values), append=len(values)))
