"""Tests comparing nearest neighbour search with a brute-force reference."""

import numpy as np
import pytest

from cupel.llm import neighbours
from cupel.llm.kmeans_tree import KMeansTree
from cupel.llm.neighbours import VectorIndex, nearest_neighbours
from cupel.llm.queries import nearest_vectors
from cupel.sources.tables import create_dataframe
from tests.llm.corpora import read_sample_rows, with_clashing_columns
from tests.support import assert_rows


def table(spark, rows):
    return with_clashing_columns(
        create_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    )


def brute_force_neighbours(rows: list[tuple], query_ids, k: int) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    points = np.array([row[1] for row in rows])
    results = []
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[ids == query_id][0], axis=1)
        nearest = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id][:k]
        results += [
            (query_id, rank + 1, int(ids[i]), float(distances[i]))
            for rank, i in enumerate(nearest)
        ]
    return results


def recall(actual, expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(r[0], r[2]) for r in expected}
    ) / len(expected)


@pytest.fixture(scope="module")
def clustered() -> list[tuple]:
    rng = np.random.default_rng(0)
    centres = 2 * rng.normal(size=(30, 12))
    return list(
        enumerate((rng.choice(centres, 6000) + rng.normal(size=(6000, 12))).tolist())
    )


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once(clustered):
    points = np.array([vector for _, vector in clustered])
    tree = KMeansTree.fit(points, branching=4, leaf_size=50)
    for point, leaf in zip(points[:20], tree.leaves_of(points)):
        visit_order = list(tree.best_bins_first(point))
        assert visit_order[0] == leaf and sorted(visit_order) == list(
            range(tree.leaf_count)
        )


def test_calibrated_search_keeps_recall_on_unseen_queries_and_skips_most_leaves(
    spark, clustered
):
    vectors_df = table(spark, clustered)
    index = VectorIndex.build(vectors_df, sample_size=2000, leaf_size=16)
    calibration = index.calibrate(vectors_df.filter("vec_id >= 300"), 10)
    assert index.leaf_sizes.sum() == len(clustered)
    assert (
        calibration.recall >= 0.95
        and calibration.leaf_visits < index.tree.leaf_count / 5
    )
    actual = index.search(
        vectors_df.filter("vec_id < 300"), 10, calibration.leaf_visits
    ).collect()
    assert len(actual) == 3000
    assert 0.9 <= recall(actual, brute_force_neighbours(clustered, range(300), 10)) < 1


def test_exhaustive_search_is_exact_with_duplicate_vectors(
    spark, clustered, monkeypatch
):
    monkeypatch.setattr(neighbours, "_NUMBERS_PER_SIDE", 12 * 60)
    rows = [(n, vector if n % 3 else clustered[0][1]) for n, vector in clustered[:900]]
    vectors_df = table(spark, rows)
    index = VectorIndex.build(vectors_df)
    actual_df = index.search(
        vectors_df.filter("vec_id % 10 = 0"), 10, index.tree.leaf_count
    )
    assert_rows(actual_df, brute_force_neighbours(rows, range(0, 900, 10), 10))


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 0.0]),
        (3, [1.0, 1.0]),
        (-4, [1.0, 0.0]),
        (9, [1e9, 1e9]),
    ]
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0.0, -0.0]),
        (13, [1.0, None]),
        (14, [1.0, float("nan")]),
        (15, [float("-inf"), 1.0]),
        (16, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = table(spark, valid_rows + invalid_rows + valid_rows[:2])
    expected = brute_force_neighbours(
        valid_rows, [vec_id for vec_id, _ in valid_rows], 10
    )
    assert_rows(
        nearest_neighbours(vectors_df, vectors_df, 10),
        [(*row, 1.0) for row in expected],
    )


@pytest.mark.parametrize(("held", "asking"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_when_no_neighbours_exist(spark, held, asking):
    rows = [(0, [1.0])]
    assert nearest_neighbours(
        table(spark, rows * held), table(spark, rows * asking), 3
    ).isEmpty()


def test_sample_vectors_meet_recall_target(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    rows = read_sample_rows(input_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0], 10
    )
    actual = nearest_vectors(spark, input_dir).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
