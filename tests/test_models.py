"""Tests that the models beat naive baselines on holdout data and handle edge cases."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from cupel.models.recommendation import recommend, train_recommender
from cupel.plans.retail.queries import retail_product_recommendations
from cupel.plans.retail.transforms import get_user_item_pairs
from cupel.plans.tracks import queries as tracks
from cupel.plans.tracks import sql as tracks_sql
from cupel.plans.tracks.rules import AUDIO_FEATURES
from cupel.plans.trips import queries as trips
from cupel.plans.trips import sql as trips_sql
from cupel.plans.trips.models import ANOMALY_MODEL, expected_fares
from cupel.sources.tables import materialize, read_input
from tests.odd_inputs import generate_edge_case_tables
from tests.support import assert_rows, connect_duckdb, write_inputs

SCORING_START = datetime(2025, 1, 25)


def query_to_pandas(sf_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(sf_dir) as conn:
        return conn.sql(sql).df()


def held_out(tracks_pdf: pd.DataFrame) -> pd.Series:
    return tracks_pdf.track_id.fillna("").str.contains(r"[0-9]\Z")


def test_fare_model_beats_mean_baseline(spark, medium, tmp_path):
    labeled_pdf = query_to_pandas(medium, trips_sql.SILVER).query(
        "trip_distance.notna() and fare_amount > 0"
    )
    is_holdout = labeled_pdf.tpep_pickup_datetime >= SCORING_START
    scored_pdf = trips.trips_fare_model(spark, medium, str(tmp_path)).toPandas()
    assert len(scored_pdf) == is_holdout.sum()
    baseline_mae = (
        (scored_pdf.fare_amount - labeled_pdf[~is_holdout].fare_amount.mean())
        .abs()
        .mean()
    )
    assert (
        scored_pdf.fare_amount - scored_pdf.predicted_fare
    ).abs().mean() <= 0.2 * baseline_mae

    unseen_zone_df = trips.trips_silver(spark, medium).withColumn(
        "pickup_zone_id", lit(-1)
    )
    predictions_pdf = expected_fares(
        unseen_zone_df, str(tmp_path / "fare_model")
    ).toPandas()
    assert np.isfinite(predictions_pdf.predicted_fare).all()


def test_popularity_model_beats_mean_baseline(spark, medium):
    silver_pdf = query_to_pandas(medium, tracks_sql.SILVER)
    scored_pdf = tracks.tracks_popularity_model(spark, medium).toPandas()
    assert sorted(scored_pdf.track_id) == sorted(
        silver_pdf[held_out(silver_pdf)].track_id
    )
    baseline = silver_pdf[~held_out(silver_pdf)].popularity.mean()
    error = math.dist(scored_pdf.popularity, scored_pdf.predicted_popularity)
    assert error <= 0.7 * math.dist(scored_pdf.popularity, [baseline] * len(scored_pdf))


def test_genre_model_beats_majority_class_baseline(spark, medium):
    tracks_pdf = query_to_pandas(medium, "SELECT * FROM tracks WHERE genre <> ''")
    majority_genre = tracks_pdf[~held_out(tracks_pdf)].genre.mode()[0]
    holdout_pdf = (
        tracks.tracks_genre_fill(spark, medium).where("role = 'held_out'").toPandas()
    )
    assert len(holdout_pdf) == held_out(tracks_pdf).sum()
    assert (holdout_pdf.genre == holdout_pdf.predicted_genre).mean() >= 8 * (
        holdout_pdf.genre == majority_genre
    ).mean()


def test_holdout_labels_do_not_leak_into_predictions(spark, odd_rows, tmp_path):
    def replace_fare(trip: tuple) -> tuple:
        is_scored = trip[1] and trip[1] >= SCORING_START and 0 < (trip[9] or 0) <= 500
        return (*trip[:9], 77.0, *trip[10:]) if is_scored else trip

    def replace_label(track: tuple, index: int, value) -> tuple:
        is_scored = (track[3] or "x")[-1].isdigit() and track[4] == 0 and track[6]
        return (*track[:index], value, *track[index + 1 :]) if is_scored else track

    tables = generate_edge_case_tables()
    regression_dir = write_inputs(
        tmp_path / "numbers",
        taxi_trips=map(replace_fare, tables["taxi_trips"]),
        tracks=[replace_label(track, 4, 9) for track in tables["tracks"]],
    )
    classification_dir = write_inputs(
        tmp_path / "genres",
        tracks=[replace_label(track, 6, "new") for track in tables["tracks"]],
    )
    for query, sf_dir, label in (
        (trips.trips_fare_model, regression_dir, "fare_amount"),
        (tracks.tracks_popularity_model, regression_dir, "popularity"),
        (tracks.tracks_genre_fill, classification_dir, "genre"),
    ):
        predictions = query(spark, odd_rows).drop(label).collect()
        assert predictions and all(pd.notna(row[-1]) for row in predictions)
        assert_rows(query(spark, sf_dir).drop(label), predictions)


def test_empty_training_set_predicts_null_genre_and_zero_popularity(spark, tmp_path):
    track = {
        "row_index": 0,
        "track_id": "a1",
        "artist_name": "Ana",
        "genre": "pop",
        "year": 2000,
    }
    sf_dir = write_inputs(tmp_path, tracks=[{**track, "popularity": 5}])
    assert_rows(tracks.tracks_genre_fill(spark, sf_dir), [(0, "held_out", "pop", None)])
    assert_rows(tracks.tracks_popularity_model(spark, sf_dir), [("a1", 5, 0.0)])


def test_eight_clusters_explain_most_audio_feature_variance(spark, medium):
    features = list(AUDIO_FEATURES)
    centroid_columns = [f"centre_{feature}" for feature in AUDIO_FEATURES]
    silver_pdf = query_to_pandas(medium, tracks_sql.SILVER).dropna(subset=features)
    points_pdf = (
        tracks.tracks_sound_clusters(spark, medium)
        .toPandas()
        .merge(silver_pdf, on="track_id")
    )
    assert len(points_pdf) == len(silver_pdf)
    assert set(points_pdf.cluster_id) == set(range(8))
    assert np.allclose(
        points_pdf.groupby("cluster_id")[features].transform("mean"),
        points_pdf[centroid_columns],
    )
    within_cluster_sse = (
        (points_pdf[features].to_numpy() - points_pdf[centroid_columns].to_numpy()) ** 2
    ).sum()
    assert (
        within_cluster_sse
        <= 0.3
        * ((points_pdf[features] - points_pdf[features].mean()) ** 2).to_numpy().sum()
    )


def test_identical_points_form_single_cluster(spark, tmp_path):
    features = (0.5, 0.0, 1.0)
    track_rows = [
        (n, "Ana", "Song", f"id {n}", 1, 2000, "pop", *features, None) for n in range(9)
    ]
    clusters_df = tracks.tracks_sound_clusters(
        spark, write_inputs(tmp_path, tracks=track_rows)
    )
    assert_rows(clusters_df.drop("track_id"), [(0, *features)] * 9)


def test_injected_anomalies_that_pass_quality_rules_score_high(spark, medium, tmp_path):
    anomaly_exprs = {
        "fare_amount": "fare_amount * 6",
        "trip_distance": "trip_distance * 20",
        "total_amount": "total_amount + 80",
        "tpep_dropoff_datetime": "tpep_dropoff_datetime + INTERVAL 3 HOURS",
    }
    valid_df = trips.trips_silver(spark, medium).withColumn(
        "lot", pmod(xxhash64("*"), 400)
    )
    injected_df = valid_df.withColumns(
        {
            column: expr(f"if(lot = {bucket}, {anomaly_expr}, {column})")
            for bucket, (column, anomaly_expr) in enumerate(anomaly_exprs.items())
        }
    )
    ANOMALY_MODEL.train(injected_df, str(tmp_path))
    scored_pdf = ANOMALY_MODEL.score(injected_df, str(tmp_path)).toPandas()
    assert len(scored_pdf) == valid_df.count()
    scored_pdf["standing"] = scored_pdf.anomaly_score.rank(pct=True)
    assert (
        scored_pdf[scored_pdf.lot < len(anomaly_exprs)].groupby("lot").standing.mean()
        > 0.97
    ).all()
    assert (
        scored_pdf[scored_pdf.lot == 3].main_signal.mode()[0] == "duration_for_distance"
    )


def test_trips_with_null_measures_get_high_anomaly_scores(spark, small, tmp_path):
    train_df = read_input(spark, small, "taxi_trips")
    ANOMALY_MODEL.train(train_df, str(tmp_path))
    null_columns = dict.fromkeys(
        ("trip_distance", "fare_amount", "total_amount"), expr("double(NULL)")
    )
    baseline_scores, null_input_scores = (
        ANOMALY_MODEL.score(df, str(tmp_path)).toPandas().anomaly_score
        for df in (train_df, train_df.withColumns(null_columns))
    )
    assert null_input_scores.min() > baseline_scores.quantile(0.85)


def test_edge_case_trips_get_finite_anomaly_scores(spark, odd_rows, as_if_large):
    scores = trips.trips_anomaly_scores(spark, odd_rows).toPandas().anomaly_score
    assert len(scores) == len(generate_edge_case_tables()["taxi_trips"])
    assert np.isfinite(scores).all()


def test_recommender_beats_bestseller_baseline_on_holdout_purchases(
    spark, data_dir, tmp_path
):
    lines_df = read_input(spark, str(data_dir / "sf0.1"), "retail_lines")
    purchases_df = materialize(get_user_item_pairs(lines_df))
    is_holdout = pmod(xxhash64("user", "item"), 5) == 0
    train_df = purchases_df.where(~is_holdout)
    holdout_pairs = set(map(tuple, purchases_df.where(is_holdout).collect()))
    train_recommender(train_df, str(tmp_path))
    recommended_pairs = {
        (row.user, row.item) for row in recommend(train_df, str(tmp_path), 10).collect()
    }

    train_pdf = train_df.toPandas()
    bestsellers = list(train_pdf["item"].value_counts().index)
    baseline_pairs = {
        (user, item)
        for user, purchased in train_pdf.groupby("user")["item"].agg(set).items()
        for item in [
            item for item in bestsellers[: len(purchased) + 10] if item not in purchased
        ][:10]
    }
    assert len(recommended_pairs) == len(baseline_pairs)
    assert recommended_pairs.isdisjoint(train_pdf.itertuples(index=False, name=None))
    assert len(recommended_pairs & holdout_pairs) >= 2 * len(
        baseline_pairs & holdout_pairs
    )


def test_blockwise_scoring_matches_brute_force_top_k(spark, small, tmp_path):
    purchases_df = materialize(
        get_user_item_pairs(read_input(spark, small, "retail_lines"))
    )
    train_recommender(purchases_df, str(tmp_path))
    items = {
        item.item: item
        for item in spark.read.parquet(str(tmp_path / "items")).collect()
    }
    expected = []
    for user, purchased in (
        purchases_df.toPandas().groupby("user")["item"].agg(set).items()
    ):
        user_vector = np.mean(
            [np.multiply(items[key].features, items[key].weight) for key in purchased],
            0,
        )
        candidates = [item for key, item in items.items() if key not in purchased]
        top_scores = sorted(
            float(np.dot(user_vector, item.features) / item.weight)
            for item in candidates
        )[-3:]
        expected += [
            (user, score, rank) for rank, score in enumerate(reversed(top_scores), 1)
        ]
    recommendations_df = recommend(
        purchases_df, str(tmp_path), 3, users_per_task=10, items_per_task=100
    )
    assert_rows(recommendations_df.select("user", "score", "rank"), expected)


def test_customer_who_bought_every_item_gets_no_recommendations(spark, tmp_path):
    purchases = [(1, "A"), (1, "B"), (2**40, "A")]
    lines = [
        ("1", code, "", "1", "", "1", customer, "") for customer, code in purchases
    ]
    recommendations_df = retail_product_recommendations(
        spark, write_inputs(tmp_path, retail_lines=lines)
    )
    assert_rows(recommendations_df.drop("score"), [(2**40, 1, "B")])


def test_customer_with_only_returns_gets_cold_start_recommendations(spark, tmp_path):
    sales = [("1", "A", "", "1", "", "1", 1, "")]
    returns = [("C1", "B", "", "-1", "", "1", 2, "")]
    for name, lines, expected in (
        ("both", sales + returns, [(2, 1, "A")]),
        ("one", returns, []),
    ):
        sf_dir = write_inputs(tmp_path / name, retail_lines=lines)
        assert_rows(
            retail_product_recommendations(spark, sf_dir).drop("score"), expected
        )


@pytest.mark.parametrize(
    "query",
    [
        trips.trips_fare_model,
        trips.trips_anomaly_scores,
        tracks.tracks_popularity_model,
        tracks.tracks_genre_fill,
        tracks.tracks_sound_clusters,
        retail_product_recommendations,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_predictions(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []
