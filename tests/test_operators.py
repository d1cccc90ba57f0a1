"""Tests comparing the operators with plain Python, on both the default and hot-key code paths."""

import math
import operator
import random
import statistics
from collections import Counter
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cupel.operators.clipping import clip_outliers
from cupel.operators.components import linked_groups
from cupel.operators.dedup import duplicate_keys, first_per_key, last_per_key
from cupel.operators.filters import above_average, top_rows
from cupel.operators.frequent import frequent_itemsets
from cupel.operators.intervals import merge_intervals
from cupel.operators.joins import lookup
from cupel.operators.merge import filter_newer_changes, table_diff, timeline, upsert
from cupel.operators.profiling import drift
from cupel.operators.skew import hot_key_predicate
from cupel.operators.windows import (
    quantiles,
    rank_within_groups,
    running_sum,
    top_ranks,
)
from cupel.sources.tables import create_dataframe
from tests.support import assert_rows, get_physical_plan

few_examples = settings(max_examples=12, deadline=None, derandomize=True, database=None)
small_or_null = st.none() | st.integers(0, 4)
keyed_values = st.dictionaries(small_or_null, small_or_null)


@pytest.fixture(params=["small", "large"])
def either_path(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def make_skewed_pairs() -> list[tuple]:
    """Return (key, value) rows where a third are duplicates of one row and null is also a hot key."""
    rng = random.Random(0)
    keys = [1, 1, 1, None, None, None, *range(2, 8)]
    values = [None, *range(40)]
    return [(1, 5)] * 150 + [(rng.choice(keys), rng.choice(values)) for _ in range(300)]


def make_pairs_df(spark, rows):
    return create_dataframe(spark, rows, "key int, value int")


def test_hot_key_predicate_matches_keys_exceeding_average_task_size(spark, as_if_large):
    df = make_pairs_df(spark, make_skewed_pairs())
    assert_rows(
        df.filter(hot_key_predicate(df, ["key"])).select("key").distinct(),
        [(1,), (None,)],
    )
    assert (
        hot_key_predicate(spark.range(1000).selectExpr("id % 50 AS key"), ["key"])
        is None
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join(spark, either_path, how):
    df = make_pairs_df(spark, make_skewed_pairs())
    lookup_df = create_dataframe(
        spark, [(1, "a"), (2, None), (None, "c"), (99, "d")], "key int, name string"
    )
    assert_rows(
        lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how).collect()
    )


def test_large_lookup_table_is_not_broadcast_and_only_hot_keys_are_replicated(
    spark, as_if_large
):
    lookup_df = spark.range(1000).selectExpr("int(id) AS key", "id AS name")
    plan = get_physical_plan(
        lookup(make_pairs_df(spark, make_skewed_pairs()), lookup_df, ["key"])
    )
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
    [generate_node] = [line for line in plan.splitlines() if "Generate" in line]
    assert "xxhash64" in generate_node


def test_running_sum_accumulates_duplicates_row_by_row_and_skips_nulls(
    spark, either_path
):
    rows, expected = make_skewed_pairs(), []
    for key in {key for key, _ in rows}:
        values = sorted(
            value for row_key, value in rows if row_key == key and value is not None
        )
        expected += [
            (key, value, total) for value, total in zip(values, accumulate(values))
        ]
    expected += [(key, None, None) for key, value in rows if value is None]
    assert_rows(
        running_sum(make_pairs_df(spark, rows), ["key"], ["value"], "value", "total"),
        expected,
    )


@pytest.mark.parametrize("dense", [False, True])
def test_rank_and_dense_rank_match_python_reference(spark, either_path, dense):
    rows = make_skewed_pairs()

    def get_expected_rank(key, value) -> int:
        threshold = -1 if value is None else value
        higher_values = [
            v for k, v in rows if k == key and v is not None and v > threshold
        ]
        return 1 + len(set(higher_values) if dense else higher_values)

    ranked_df = rank_within_groups(
        make_pairs_df(spark, rows), ["key"], {"rank": "value"}, dense=dense
    )
    assert_rows(ranked_df, [(*row, get_expected_rank(*row)) for row in rows])


def test_top_ranks_keeps_ties_and_applies_limit_before_shuffle(spark):
    df = spark.range(40).selectExpr("id % 2 AS key", "id DIV 4 AS value")
    top_df = top_ranks(df, ["key"], "value", 2, "rank")
    assert_rows(
        top_df, [(key, value, 10 - value) for key in (0, 0, 1, 1) for value in (8, 9)]
    )
    assert "Partial" in get_physical_plan(top_df)


def test_quantiles_use_nearest_rank_method(spark, either_path):
    rows, expected = make_skewed_pairs(), []
    for key in {key for key, _ in rows}:
        values = sorted(
            value for row_key, value in rows if row_key == key and value is not None
        )
        quantile_values = [
            values[math.ceil(len(values) * percent / 100) - 1]
            for percent in (1, 50, 100)
        ]
        expected.append((key, len(values), *quantile_values))
    percentiles = {"low": 1, "median": 50, "top": 100}
    assert_rows(
        quantiles(make_pairs_df(spark, rows), ["key"], "value", percentiles), expected
    )


@few_examples
@given(st.lists(st.tuples(small_or_null, small_or_null)))
def test_deduplication_keeps_one_complete_row_per_key(spark, rows):
    indexed_rows = [(*row, index) for index, row in enumerate(rows)]
    df = create_dataframe(spark, indexed_rows, "key int, value int, place int")
    first_rows, last_rows = (
        {row[0]: row for row in ordered}.values()
        for ordered in (indexed_rows[::-1], indexed_rows)
    )
    assert_rows(first_per_key(df, ["key"], ["place"]), first_rows)
    assert_rows(last_per_key(df, ["key"], ["place"]), last_rows)


@pytest.mark.parametrize("order_type", ["int", "string"])
def test_deduplication_keeps_rows_intact_with_tied_or_null_sort_keys(spark, order_type):
    df = spark.range(400, numPartitions=4).selectExpr(
        "id % 2 AS key",
        "id",
        "-id AS mirror",
        f"{order_type}(nullif(id % 2, 0)) AS place",
    )
    for deduplicate in (first_per_key, last_per_key):
        deduplicated_df = deduplicate(df, ["key"], ["place"]).selectExpr(
            "key", "id + mirror"
        )
        assert_rows(deduplicated_df, [(0, 0), (1, 0)])


def test_duplicate_keys_ignores_null_keys(spark):
    rows = [
        (None, 1, 0),
        (None, 1, 1),
        (7, None, 2),
        (7, None, 3),
        (7, 1, 4),
        (8, 1, 5),
    ]
    df = create_dataframe(spark, rows, "key int, value int, place int")
    assert_rows(duplicate_keys(df, ["key"], "place"), [(7, 3, 2, 2)])


@few_examples
@given(keyed_values, keyed_values)
def test_upsert_matches_dict_update_and_table_diff_classifies_changes(spark, old, new):
    old_df = make_pairs_df(spark, old.items())
    new_df = make_pairs_df(spark, new.items())
    assert_rows(upsert(old_df, new_df, ["key"]), (old | new).items())
    change_types = {
        (False, True): "inserted",
        (True, False): "deleted",
        (True, True): "updated",
    }
    changed_keys = {key for key, _ in old.items() ^ new.items()}
    assert_rows(
        table_diff(old_df, new_df, ["key"]),
        [
            (key, change_types[key in old, key in new], old.get(key), new.get(key))
            for key in changed_keys
        ],
    )


def test_upsert_raises_on_duplicate_source_keys(spark):
    merged_df = upsert(
        make_pairs_df(spark, [(1, 0)]),
        make_pairs_df(spark, [(1, 1), (7, 1), (7, 2)]),
        ["key"],
    )
    with pytest.raises(Exception, match=r"more than one row has the key \{7}"):
        merged_df.count()


def test_timeline_collapses_only_consecutive_duplicate_states(spark):
    states = [(1, None, 0), (1, None, 1), (1, 7, 2), (1, 7, 3), (1, None, 5), (2, 7, 3)]
    assert_rows(
        timeline(
            create_dataframe(spark, states, "key int, value int, version int"),
            ["key"],
            "version",
        ),
        [(1, None, 0, 2), (1, 7, 2, 5), (1, None, 5, None), (2, 7, 3, None)],
    )


def test_filter_newer_changes_drops_stale_changes(spark):
    target_df = make_pairs_df(spark, [(1, 5), (2, 5), (3, 5), (4, None)])
    changes_df = make_pairs_df(spark, [(1, 4), (2, 5), (3, 6), (4, 0), (5, 0)])
    assert_rows(
        filter_newer_changes(changes_df, target_df, ["key"], ["value"]),
        [(3, 6), (4, 0), (5, 0)],
    )


@pytest.mark.parametrize(
    ("kind", "values", "expected"),
    [
        ("bigint", [0, 10, 20, None], [20]),
        ("bigint", [-2, -1], [-1]),
        ("bigint", [2**63 - 1, 2**63 - 2], [2**63 - 1]),
        ("bigint", [7, 7], []),
        ("bigint", [None], []),
        ("double", [0.25, 0.5, 0.5], [0.5, 0.5]),
    ],
)
def test_above_average_is_strict_and_exact(spark, kind, values, expected):
    df = create_dataframe(spark, zip(values), f"value {kind}")
    assert_rows(above_average(df, "value"), zip(expected))


@few_examples
@given(st.lists(st.tuples(small_or_null, small_or_null)), st.integers(0, 4))
def test_top_rows_breaks_ties_and_sorts_nulls_last(spark, rows, limit):
    def get_sort_key(row: tuple) -> tuple:
        key, value = (-1 if field is None else field for field in row)
        return -value, key

    assert_rows(
        top_rows(make_pairs_df(spark, rows), "value", limit),
        sorted(rows, key=get_sort_key)[:limit],
    )


@few_examples
@given(st.lists(st.tuples(st.integers(-40, 40), st.sampled_from([0, 0, 3, 25]))))
def test_intervals_within_max_gap_are_merged(spark, starts_and_lengths):
    intervals = [(1, start, start + length, 1) for start, length in starts_and_lengths]
    expected = []
    for _, start, end, _ in sorted(intervals):
        if expected and start - expected[-1][2] <= 5:
            expected[-1][2:] = max(end, expected[-1][2]), expected[-1][3] + 1
        else:
            expected.append([1, start, end, 1])
    df = create_dataframe(
        spark, intervals, "key int, start bigint, end bigint, parts bigint"
    )
    aggregations = [F.sum("parts").alias("parts")]
    assert_rows(merge_intervals(df, ["key"], "start", "end", 5, aggregations), expected)


def test_clip_outliers_iterates_until_convergence(spark):
    groups = {
        1: [0.1] * 30,
        2: [7.0],
        3: [10.0, 11.0] * 40 + [20.0, 90.0],
        None: [float(n % 20) for n in range(200)] + [1e3, 1e6, 1e12],
    }
    expected = []
    for key, values in groups.items():
        remaining, iterations = values, 0
        while True:
            mean, max_deviation = (
                statistics.fmean(remaining),
                3 * statistics.pstdev(remaining) + 1e-6,
            )
            inliers = [
                value for value in remaining if abs(value - mean) <= max_deviation
            ]
            if inliers == remaining:
                break
            remaining, iterations = inliers, iterations + 1
        expected.append(
            (
                key,
                len(values),
                len(remaining),
                iterations,
                mean,
                min(remaining),
                max(remaining),
            )
        )
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_dataframe(spark, rows, "key int, value double")
    assert_rows(clip_outliers(df, "key", "value"), expected)


def test_connected_components_handle_chain_and_star_graphs(spark):
    chain = [(n, f"left {n // 2}", f"right {(n + 1) // 2}") for n in range(120)]
    star = [(n, "shared", None) for n in range(200, 400)]
    singletons = [(500, None, None), (501, None, None), (502, "", ""), (503, "", "")]
    singletons.append((504, None, "shared"))
    df = create_dataframe(
        spark, chain + star + singletons, "id bigint, one string, other string"
    )
    assert_rows(
        linked_groups(df, "id", [[col("one")], [col("other")]]),
        [(n, 0, 120) for n, *_ in chain]
        + [(n, 200, 200) for n, *_ in star]
        + [(n, n, 1) for n, *_ in singletons],
    )


def test_connected_components_match_min_label_propagation(spark, either_path):
    rng = random.Random(0)
    ids = rng.sample(range(-500, 500), 300)
    rows = [(row_id, *(str(rng.randrange(700)) for _ in range(3))) for row_id in ids]
    edges = [
        (a[0], b[0]) for a, b in combinations(rows, 2) if any(map(operator.eq, a, b))
    ]
    labels = dict(zip(ids, ids))
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    component_sizes = Counter(labels.values())
    df = create_dataframe(spark, rows, "id bigint, x string, y string, z string")
    assert_rows(
        linked_groups(df, "id", [[col(name)] for name in "xyz"]),
        [(row_id, label, component_sizes[label]) for row_id, label in labels.items()],
    )


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(0)
    baskets = [sorted(rng.sample("abcdefg", rng.randint(1, 6))) for _ in range(100)]
    itemset_counts = Counter(
        subset
        for items in baskets
        for size in range(2, 7)
        for subset in combinations(items, size)
    )
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in items * 2
    ]
    df = create_dataframe(spark, rows, "basket int, item string")
    assert_rows(
        frequent_itemsets(df, "basket", "item", share=0.07, at_least=5),
        [
            (list(items), count, count / 100)
            for items, count in itemset_counts.items()
            if count >= 7
        ],
    )


def test_drift_measures_distribution_shift_from_other_batches(spark):
    baseline = [1, 1, 5, 5]
    half_null = [1, 5, None, None]
    scaled = [10, 10, 50, 50]

    def get_drift_scores(*batches: list) -> list:
        rows = [
            (batch_id, value)
            for batch_id, values in enumerate(batches)
            for value in values
        ]
        return [
            row.drift
            for row in sorted(
                drift(make_pairs_df(spark, rows), "key", ["value"]).collect()
            )
        ]

    assert get_drift_scores(baseline, baseline * 3) == [0.0, 0.0]
    assert get_drift_scores(baseline, half_null) == [0.5, 0.5]
    assert get_drift_scores(baseline, baseline, scaled) == [0.5, 0.5, 1.0]
    assert get_drift_scores(baseline) == [None]
