"""Collaborative filtering on implicit user-item interactions.

The model is the truncated singular value decomposition of the user-item matrix (Cremonesi, Koren
and Turrin, "Performance of recommender algorithms on top-N recommendation tasks", RecSys 2010),
computed by randomized power iteration (Halko, Martinsson and Tropp, "Finding structure with
randomness", SIAM Review 2011). Each iteration uses only joins and aggregations, whereas
alternating least squares would need all users of a popular item in a single task.
"""

import json
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    transform,
    when,
    zip_with,
)

from cupel.operators.joins import lookup
from cupel.sources.tables import latest_only, read_table, write_table

# Items are down-weighted by their user count to this power, so popular items don't dominate.
POPULARITY_DAMPING = 0.25
# Number of users scored at a time, which bounds the size of a task's score matrix.
_USER_BATCH_SIZE = 256
_WEIGHTED_MEAN = "avg(features[{}] * weight)"


def train_recommender(
    interactions_df: DataFrame,
    model_dir: str,
    *,
    rank: int = 24,
    iterations: int = 3,
    seed: int = 0,
) -> None:
    """Fit and save item ``features`` and ``weight`` from distinct (``user``, ``item``) pairs."""

    def run_power_iteration(features_df: DataFrame) -> DataFrame:
        """Average the item features per user, then sum the user features per item."""
        users_df = features_df.groupBy("user").agg(
            _vector_expr(_WEIGHTED_MEAN, rank).alias("features")
        )
        weight_expr = f"pow(count(*), -{POPULARITY_DAMPING})"
        # This join has no hot keys, since no user has more rows than there are items.
        return (
            interactions_df.join(users_df, "user")
            .groupBy("item")
            .agg(
                count("*").alias("owners"),
                expr(weight_expr).alias("weight"),
                _vector_expr(f"sum(features[{{}}]) * {weight_expr}", rank).alias(
                    "features"
                ),
            )
        )

    random_signs = _vector_expr(f"sign(xxhash64(item, {seed}, {{}}))", rank)
    initial_df = interactions_df.withColumns(
        {"features": random_signs, "weight": lit(1.0)}
    )
    with latest_only() as checkpoint:
        items_df = checkpoint(run_power_iteration(initial_df))
        for _ in range(iterations - 1):
            items_df = checkpoint(
                run_power_iteration(
                    lookup(interactions_df, items_df, ["item"], "inner")
                )
            )
        write_table(_orthonormalize(items_df, rank), f"{model_dir}/items")


def recommend(
    interactions_df: DataFrame,
    model_dir: str,
    top_k: int,
    *,
    users_per_task: int = 5_000,
    items_per_task: int = 20_000,
) -> DataFrame:
    """Return the ``top_k`` items each user doesn't already own, with ``rank`` and ``score``.

    A user's vector is the weighted mean of their item vectors, so new users need no retraining.
    Cold-start users with no known items, who can be passed with a null item, get the mean vector.

    Scoring is exhaustive. Each task multiplies one user block by one item block and emits only
    each user's top items, so the full user-item score matrix is never shuffled or stored.
    """
    items_df = read_table(interactions_df.sparkSession, f"{model_dir}/items")
    item_count, rank = items_df.selectExpr(
        "count(*)", "nvl(max(size(features)), 1)"
    ).first()
    [user_count] = interactions_df.select(approx_count_distinct("user")).first()
    block_counts = {
        "user": max(1, math.ceil(user_count / users_per_task)),
        "item": max(1, math.ceil(item_count / items_per_task)),
    }

    def assign_block(side: str) -> Column:
        return pmod(F.hash(side), block_counts[side]).alias(f"{side}_block")

    def explode_blocks(side: str) -> Column:
        return explode(sequence(lit(0), lit(block_counts[side] - 1))).alias(
            f"{side}_block"
        )

    def group_by_block(df: DataFrame) -> GroupedData:
        # Set the partition count explicitly, since blocks are small but expensive to multiply.
        block_cols = ["user_block", "item_block"]
        return df.repartition(math.prod(block_counts.values()), *block_cols).groupBy(
            *block_cols
        )

    mean_vector_df = items_df.select(
        _vector_expr("sum(features[{}] * weight * owners) / sum(owners)", rank)
    )
    user_vectors_df = (
        lookup(interactions_df, items_df, ["item"])
        .groupBy("user")
        .agg(
            when(count("weight") > 0, _vector_expr(_WEIGHTED_MEAN, rank)).alias(
                "features"
            )
        )
        .withColumn("features", coalesce("features", mean_vector_df.scalar()))
    )
    owned_by_block_df = (
        lookup(interactions_df, items_df, ["item"], "semi")
        .groupBy("user", assign_block("item"))
        .agg(collect_set("item").alias("owned"))
    )
    user_blocks_df = user_vectors_df.select(
        "*", assign_block("user"), explode_blocks("item")
    ).join(owned_by_block_df, ["user", "item_block"], "left")
    item_blocks_df = items_df.select("*", assign_block("item"), explode_blocks("user"))

    output_schema = (
        interactions_df.select("user", "item")
        .schema.toNullable()
        .add("score", "double")
    )
    candidates_df = (
        group_by_block(user_blocks_df)
        .cogroup(group_by_block(item_blocks_df))
        .applyInArrow(
            lambda users, items: _top_items_in_block(users, items, top_k), output_schema
        )
    )
    rank_window = Window.partitionBy("user").orderBy(desc("score"), "item")
    return candidates_df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top_k
    )


def _vector_expr(template: str, rank: int) -> Column:
    """Build an array column from a SQL template, substituting each element's index for ``{}``."""
    return expr(f"array({', '.join(map(template.format, range(rank)))})")


def _orthonormalize(items_df: DataFrame, rank: int) -> DataFrame:
    """Rotate and scale the feature dimensions to be orthonormal, zeroing redundant ones.

    Only the ``rank`` by ``rank`` Gram matrix is collected to the driver.
    """
    gram_df = (
        items_df.select("features", posexplode("features").alias("place", "value"))
        .groupBy("place")
        .agg(_vector_expr("sum(value * features[{}])", rank))
    )
    gram_matrix = np.zeros((rank, rank))
    for i, row in gram_df.collect():
        gram_matrix[i] = row
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    norms = np.sqrt(
        np.where(eigenvalues > 1e-13 * eigenvalues.max(), eigenvalues, np.inf)
    )
    basis = from_json(
        lit(json.dumps((eigenvectors / norms).T.tolist())), "array<array<double>>"
    )

    def project_onto(basis_vector: Column) -> Column:
        terms = zip_with("features", basis_vector, lambda x, y: x * y)
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    return items_df.withColumn("features", transform(basis, project_onto))


def _top_items_in_block(users: pa.Table, items: pa.Table, top_k: int) -> pa.Table:
    """Return each user's ``top_k`` items in this block, excluding those in ``owned``."""
    if not (len(users) and len(items)):
        return pa.table({})
    undamped_features = _feature_matrix(items).T / items["weight"].to_numpy()
    top_k, results = min(top_k, len(items)), []
    for start in range(0, len(users), _USER_BATCH_SIZE):
        batch = users.slice(start, _USER_BATCH_SIZE)
        scores = _feature_matrix(batch) @ undamped_features
        owned = batch["owned"].combine_chunks()
        owned_indices = pc.index_in(pc.list_flatten(owned), items["item"])
        scores[pc.list_parent_indices(owned), owned_indices] = -np.inf

        user_indices = np.repeat(np.arange(len(batch)), top_k)
        item_indices = np.argpartition(scores, -top_k)[:, -top_k:].ravel()
        top_items = {
            "user": batch["user"].take(user_indices),
            "item": items["item"].take(item_indices),
            "score": scores[user_indices, item_indices],
        }
        results.append(pa.table(top_items).filter(np.isfinite(top_items["score"])))
    return pa.concat_tables(results)


def _feature_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["features"]).to_numpy().reshape(len(table), -1)
