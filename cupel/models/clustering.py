"""K-means clustering for low-dimensional features scaled to [0, 1]."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    floor,
)

from cupel.operators.joins import lookup
from cupel.sources.tables import create_dataframe, materialize, read_table, write_table


def train_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    model_dir: str,
    *,
    clusters: int,
    grid_steps: int = 20,
    seed: int = 0,
) -> None:
    """Fit k-means and save the assignment centroids (``seeds``) and cluster means (``centres``).

    Points are pre-aggregated into a fine grid in one pass. K-means then iterates over the
    weighted cells, whose count is bounded regardless of data size.
    """
    cells_df = materialize(
        df.groupBy(*(floor(col(column) * grid_steps) for column in feature_cols))
        .agg(array(*map(avg, feature_cols)).alias("point"), count("*").alias("weight"))
        .select("point", "weight")
    )
    centroids = [[0.0] * len(feature_cols)]
    if not cells_df.isEmpty():
        kmeans = KMeans(
            k=clusters, weightCol="weight", seed=seed, tol=2e-3, solver="row"
        )
        model = kmeans.fit(cells_df.withColumn("features", array_to_vector("point")))
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    write_table(
        create_dataframe(df.sparkSession, [(centroids,)], "seeds array<array<double>>"),
        f"{model_dir}/seeds",
    )
    by_cluster = _with_nearest_cluster(df, feature_cols, centroids).groupBy(
        "cluster_id"
    )
    means = [avg(column).alias(f"centre_{column}") for column in feature_cols]
    write_table(by_cluster.agg(*means), f"{model_dir}/centres")


def assign_clusters(
    df: DataFrame, feature_cols: Sequence[str], model_dir: str
) -> DataFrame:
    """Add each point's ``cluster_id`` and that cluster's ``centre_<column>`` for every feature."""
    spark = df.sparkSession
    assigned_df = _with_nearest_cluster(
        df, feature_cols, read_table(spark, f"{model_dir}/seeds").first().seeds
    )
    return lookup(
        assigned_df, read_table(spark, f"{model_dir}/centres"), ["cluster_id"]
    )


def _with_nearest_cluster(
    df: DataFrame, feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> DataFrame:
    squared_distances = ", ".join(
        " + ".join(
            f"pow({column} - {value!r}D, 2)"
            for column, value in zip(feature_cols, centroid, strict=True)
        )
        for centroid in centroids
    )
    nearest_index = array_position("_distances", array_min("_distances")) - 1
    return (
        df.withColumn("_distances", expr(f"array({squared_distances})"))
        .withColumn("cluster_id", nearest_index.cast("int"))
        .drop("_distances")
    )
