"""Group rows that are transitively connected by shared values.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020). Each iteration removes a constant fraction of the nodes on average, so even
a chain of n rows takes O(log n) iterations, each on less data than the one before.
"""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    posexplode,
    when,
    xxhash64,
)

from cupel.operators.joins import lookup
from cupel.operators.sizing import materialize_for_stats
from cupel.sources.tables import (
    computed_once,
    create_empty_dataframe,
    latest_only,
    materialize,
)


def linked_groups(
    df: DataFrame, id_col: str, match_keys: Sequence[Sequence[Column]]
) -> DataFrame:
    """Return each row's ``group_id`` (the minimum id in its group) and ``group_size``.

    Each match key is a list of string expressions. Two rows are linked if they are equal on all
    expressions of any one match key and none of those values is null or empty.

    Each shared value is represented by the minimum id of its rows. A single value therefore adds
    no edges, however many rows share it; only rows that connect two shared values do.
    """
    exploded_keys = posexplode(array(*(array(*key) for key in match_keys))).alias(
        "link", "value"
    )
    # The predicate is null for an array containing a null, so those arrays are dropped too.
    key_values = df.select(id_col, exploded_keys).filter(~array_contains("value", ""))
    shared_values = (
        key_values.groupBy("link", "value")
        .agg(F.min(id_col).alias("first_row"), count("*").alias("uses"))
        .filter("uses > 1")
    )
    # The collected set is bounded because a row has one value per match key.
    linked_df = materialize(
        lookup(
            key_values, materialize_for_stats(shared_values), ["link", "value"], "inner"
        )
        .groupBy(id_col)
        .agg(
            F.min("first_row").alias("component"),
            collect_set("first_row").alias("first_rows"),
        )
    )
    edges = linked_df.selectExpr("component AS a", "explode(first_rows) AS b")
    labels = connected_components(edges)

    members = _relabel(
        linked_df.select(id_col, "component"), "component", labels, linked_df
    )
    group_sizes = members.groupBy("component").agg(count("*").alias("group_size"))
    return (
        df.select(id_col)
        .join(
            lookup(members, materialize_for_stats(group_sizes), ["component"]),
            id_col,
            "left",
        )
        .select(
            id_col,
            coalesce("component", id_col).alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` of edges ``a``-``b`` to its ``component``'s minimum id."""
    with ExitStack() as stack, latest_only() as checkpoint:
        mappings = []
        edges = checkpoint(_distinct_edges(edges))
        while not edges.isEmpty():
            mapping = stack.enter_context(
                computed_once(_contract_nodes(edges, len(mappings)))
            )
            mappings.append(mapping)
            contracted_edges = _relabel(
                _relabel(edges, "a", mapping, edges), "b", mapping, edges
            )
            edges = checkpoint(_distinct_edges(contracted_edges))
        if not mappings:
            return create_empty_dataframe(
                edges.sparkSession, "node bigint, component bigint"
            )

        labels = mappings.pop()
        for mapping in reversed(mappings):
            labels = checkpoint(_relabel(mapping, "component", labels, mapping))
        min_nodes = labels.groupBy("component").agg(F.min("node").alias("lowest"))
        components = lookup(labels, min_nodes, ["component"]).selectExpr(
            "node", "lowest AS component"
        )
        return materialize(components)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    normalized_edges = edges.selectExpr(
        "bigint(least(a, b)) AS a", "bigint(greatest(a, b)) AS b"
    )
    return normalized_edges.filter("a <> b").distinct()


def _contract_nodes(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours sorts first in this iteration.

    Edges mostly form stars around their minimum node, so the first two iterations sort by id,
    which contracts such a star immediately. Later iterations use a pseudorandom order, so that
    no graph topology can stall convergence.
    """

    def sort_key(node: str) -> Column:
        return col(node) if iteration < 2 else xxhash64(node, lit(iteration))

    candidate = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), candidate.alias("candidate")
        )
        .groupBy("node")
        .agg(min_by("candidate", sort_key("candidate")).alias("component"))
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, key_source: DataFrame
) -> DataFrame:
    renamed_labels = labels.selectExpr(f"node AS {column}", "component AS _label")
    labelled_df = lookup(df, renamed_labels, [column], key_source=key_source)
    return labelled_df.withColumn(column, coalesce("_label", column)).drop("_label")
