"""Test SimHash fingerprints, near-duplicate pairs and groups against a brute-force reference."""

import re

import numpy as np
import pytest
import xxhash

from cupel.llm.queries import near_duplicate_components
from cupel.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicate_pairs,
)
from cupel.llm.vantage_tree import VantageTree, close_pairs
from cupel.sources.tables import create_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    nodes = [row for row in fingerprints if row[0] is not None]
    edges = [(a, b) for a, x in nodes for b, y in nodes if (x ^ y).bit_count() <= 2]
    component_ids = {doc_id: doc_id for doc_id, _ in nodes}
    while pending_edges := [
        (a, b) for a, b in edges if component_ids[b] < component_ids[a]
    ]:
        for a, b in pending_edges:
            component_ids[a] = min(component_ids[a], component_ids[b])
    return [
        (doc_id, fingerprint, component_ids.get(doc_id))
        for doc_id, fingerprint in fingerprints
    ]


def collect_unsigned_fingerprints(df) -> list[tuple]:
    return [
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in df.collect()
    ]


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    """Return random fingerprints, a dense cluster and a long chain of single-bit flips."""
    rng = np.random.default_rng(0)
    bit_flips = np.uint64(1) << rng.integers(64, size=(1500, 3), dtype=np.uint64)
    random_points = rng.integers(2**64, size=1500, dtype=np.uint64)
    cluster = random_points[0] ^ np.bitwise_xor.reduce(bit_flips, axis=1)
    return np.unique(
        [*random_points, *cluster, *np.bitwise_xor.accumulate(bit_flips[:500, 0])]
    )


def brute_force_pairs(points: np.ndarray, max_distance: int) -> list[tuple]:
    distances = np.bitwise_count(points[:, None] ^ points)
    return [
        (a, b, int(distances[a, b]))
        for a, b in np.argwhere(distances <= max_distance).tolist()
        if a < b
    ]


@pytest.mark.parametrize("reach", [0, 2, 5])
def test_vantage_tree_finds_each_close_pair_once(points, reach):
    pairs = [
        pair
        for a, b in close_pairs(points, reach)
        for pair in zip(a.tolist(), b.tolist())
    ]
    assert sorted(pairs) == [(a, b) for a, b, _ in brute_force_pairs(points, reach)]


def test_sharding_splits_dense_cluster_and_search_prunes_most_leaves(points):
    shards = VantageTree.fit(points, 200, overlap=2).leaves_near(points)
    assert max(len(indices) for _, indices in shards) <= 200
    visit_counts = [
        len(indices)
        for _, indices in VantageTree.fit(points, 16).leaves_near(points, 2)
    ]
    assert np.mean(visit_counts) < 0.3 * len(points)


def test_finds_pairs_across_shard_boundaries(spark, points):
    rows = enumerate(points.view(np.int64).tolist())
    fingerprints_df = create_dataframe(spark, rows, "doc_id bigint, fingerprint bigint")
    assert_rows(
        near_duplicate_pairs(fingerprints_df, shard_size=100),
        brute_force_pairs(points, 2),
    )


def test_edge_case_texts_match_brute_force(odd_docs, no_docs):
    assert_rows(
        collect_unsigned_fingerprints(near_duplicate_groups(odd_docs)),
        groups(EDGE_CASE_TEXTS),
    )
    assert near_duplicate_groups(no_docs).collect() == []


def test_groups_transitive_near_duplicates_and_skewed_exact_duplicates(
    spark, as_if_large
):
    words = generate_text(6, 800).split()
    sliding_window_rows = [
        (n * 37 % 120, " ".join(words[n : n + 600])) for n in range(120)
    ]
    rows = sliding_window_rows + [(n, "One and the same") for n in range(200, 300)]
    expected = groups(rows)
    assert (
        len({group for _, _, group in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) / 2
    )
    assert_rows(
        collect_unsigned_fingerprints(
            near_duplicate_groups(make_documents_df(spark, rows), shard_size=10)
        ),
        expected,
    )


def test_dedup_keeps_one_row_per_group(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    expected_ids = [0, *range(3, 12), -13, 2**62, None, None, 14]
    assert_rows(deduped_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids])


def test_sample_corpus_matches_brute_force(spark, small):
    expected = groups(read_sample_rows(small, "documents", "doc_id", "text"))
    assert_rows(
        near_duplicate_components(spark, small),
        [
            (doc_id, f"{fingerprint:016x}", group)
            for doc_id, fingerprint, group in expected
        ],
    )
