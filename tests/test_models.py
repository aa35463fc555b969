"""Test model fits against NumPy, k-NN against brute force, and predictions on held-out listings."""

import numpy as np
import pandas as pd
import pytest

from linernotes.models import effects, neighbours, predictors, sound
from linernotes.models.neighbours import NeighbourIndex
from linernotes.plans import models
from linernotes.schemas import AUDIO_FEATURES
from linernotes.sources.catalogue import read_tracks
from tests.helpers import (
    connect_duckdb,
    make_listings_df,
    settings,
    measure_shuffle_bytes,
    collect_tuples,
    write_catalogue,
)

FEATURES = list(AUDIO_FEATURES)


def load_tracks(data_dir) -> pd.DataFrame:
    return (
        connect_duckdb(data_dir)
        .sql("FROM tracks ORDER BY number")
        .to_arrow_table()
        .to_pandas()
    )


def filter_finite_features(tracks: pd.DataFrame) -> pd.DataFrame:
    return tracks[np.isfinite(tracks[FEATURES]).all(axis=1)]


def standardise_features(tracks: pd.DataFrame) -> np.ndarray:
    values = tracks[FEATURES].to_numpy(float)
    return (values - values.mean(axis=0)) / values.std(axis=0)


def test_regression_matches_least_squares(spark, catalogue):
    required_columns = ["popularity", "duration_ms", "explicit"]
    tracks = filter_finite_features(load_tracks(catalogue)).dropna(
        subset=required_columns
    )
    design = tracks[[*FEATURES, "explicit"]].astype(float)
    design = design.assign(intercept=1.0, duration_min=tracks.duration_ms / 60_000)
    scale = design.abs().max()
    expected = np.linalg.lstsq(design / scale, tracks.popularity)[0] / scale
    r_squared = (
        1 - (tracks.popularity - design @ expected).var() / tracks.popularity.var()
    )

    fit = models.popularity_regression(spark, catalogue).toPandas().set_index("term")
    assert fit.coefficient.to_dict() == pytest.approx(expected.to_dict(), rel=1e-8)
    assert set(fit.row_count) == {len(tracks)}
    assert list(fit.r_squared) == pytest.approx([r_squared] * 12)


def test_regression_handles_collinear_and_constant_terms(spark, tmp_path):
    def write_tracks(name, popularity_fn):
        constant_fields = {"duration_ms": 1000, "explicit": False}
        rows = [
            dict.fromkeys(FEATURES, n / 8)
            | constant_fields
            | {"popularity": popularity_fn(n)}
            for n in range(8)
        ]
        return write_catalogue(tmp_path / name, tracks=rows)

    linear_fit = models.popularity_regression(
        spark, write_tracks("line", lambda n: 3 + n)
    ).toPandas()
    assert linear_fit.coefficient[
        linear_fit.term.isin(FEATURES)
    ].sum() == pytest.approx(8)
    assert (linear_fit.coefficient[0], linear_fit.r_squared[0]) == pytest.approx((3, 1))
    constant_fit = models.popularity_regression(
        spark, write_tracks("flat", lambda n: 7)
    ).collect()
    assert [(row.coefficient, row.r_squared) for row in constant_fit] == [(7, None)] + [
        (0, None)
    ] * 11


def test_principal_components_are_the_leading_eigenvectors(spark, catalogue):
    tracks = filter_finite_features(load_tracks(catalogue))
    corr_matrix = np.corrcoef(standardise_features(tracks).T)
    actual = models.audio_principal_components(spark, catalogue).toPandas()
    assert len(actual) == 27 and set(actual.row_count) == {len(tracks)}
    for component, rows in actual.groupby("component"):
        eigenvalue = np.linalg.eigvalsh(corr_matrix)[-component]
        loadings = rows.set_index("feature").loading[FEATURES].to_numpy()
        assert corr_matrix @ loadings == pytest.approx(eigenvalue * loadings, abs=1e-9)
        assert (
            np.linalg.norm(loadings) == pytest.approx(1)
            and loadings.max() > -loadings.min()
        )
        assert list(rows.explained_share) == pytest.approx([eigenvalue / 9] * 9)


def test_pca_is_empty_when_a_feature_is_constant(spark, tmp_path):
    tracks = [dict.fromkeys(FEATURES, n / 7) | {"tempo": 0.1} for n in range(7)]
    data_dir = write_catalogue(tmp_path, tracks=tracks)
    assert models.audio_principal_components(spark, data_dir).isEmpty()


def fit_ridge_coefficients(train: pd.DataFrame) -> dict[tuple, float]:
    indicators = {
        kind: pd.get_dummies(train[kind], dtype=float) for kind in ("artist", "genre")
    }
    design = pd.concat(indicators, axis=1)
    normal_matrix = design.to_numpy().T @ design.to_numpy() + 10 * np.eye(
        design.shape[1]
    )
    centred_target = train.popularity - train.popularity.mean()
    return dict(
        zip(design.columns, np.linalg.solve(normal_matrix, design.T @ centred_target))
    )


def test_artist_and_genre_effects_match_ridge_regression(spark, catalogue):
    train = load_tracks(catalogue).dropna(
        subset=["artists", "track_genre", "popularity"]
    )
    train = train.assign(
        artist=train.artists.str.split(";").str[0], genre=train.track_genre
    )
    actual = (
        models.artist_genre_effects(spark, catalogue)
        .toPandas()
        .set_index(["kind", "name"])
    )
    assert actual.effect.to_dict() == pytest.approx(
        fit_ridge_coefficients(train), abs=0.001
    )
    for kind in ("artist", "genre"):
        groups = train.groupby(kind).popularity
        assert actual.listing_count[kind].to_dict() == groups.size().to_dict()
        assert actual.avg_popularity[kind].to_dict() == pytest.approx(
            groups.mean().to_dict()
        )


def test_effects_converge_when_genre_count_exceeds_joint_levels(spark):
    rng = np.random.default_rng(0)
    artist = rng.integers(60, size=400)
    genre = rng.integers(8, size=400)
    train = pd.DataFrame({"artist": artist, "genre": genre}).astype(str)
    train["popularity"] = artist + 5 * genre
    effects_df = effects.fit_crossed_effects(
        spark.createDataFrame(train), "artist", "genre", "popularity", joint_levels=2
    )
    actual = {(row.kind, row.name): row.effect for row in effects_df.collect()}
    assert actual == pytest.approx(fit_ridge_coefficients(train), abs=0.001)


def assert_clusters_compact_and_converged(clustered_df, data_dir):
    tracks = load_tracks(data_dir)
    usable_tracks = filter_finite_features(tracks)
    actual = (
        clustered_df.select("number", "usable", "cluster_id")
        .orderBy("number")
        .toPandas()
    )
    assert list(actual.number) == list(tracks.number)
    assert list(actual.usable) == list(actual.cluster_id.notna())
    assert list(actual.number[actual.usable]) == list(usable_tracks.number)

    points = standardise_features(usable_tracks)
    labels = actual.cluster_id.dropna().to_numpy(int)
    cluster_ids = np.unique(labels)
    centroids = [
        points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids
    ]
    sq_dists = np.column_stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    assigned_sq_dists = sq_dists[
        np.arange(len(points)), cluster_ids.searchsorted(labels)
    ]
    assert set(cluster_ids) <= set(range(12))
    assert np.mean(assigned_sq_dists <= sq_dists.min(axis=1)) >= 0.95
    assert len(points) < 5000 or assigned_sq_dists.sum() <= 0.4 * (points**2).sum()


def test_sound_clusters_are_compact_and_converged(spark, catalogue):
    assert_clusters_compact_and_converged(
        models.sound_clusters(spark, catalogue), catalogue
    )


def test_clusters_are_compact_and_converged_with_multiple_partitions(spark, sample):
    clustered_df = sound.cluster_by_audio_features(
        read_tracks(spark, sample).repartition(8)
    )
    assert_clusters_compact_and_converged(clustered_df, sample)


def test_identical_listings_share_a_cluster(spark, tmp_path):
    data_dir = write_catalogue(
        tmp_path, tracks=[dict.fromkeys(FEATURES, 0.3)] * 5 + [{}]
    )
    clusters_df = models.sound_clusters(spark, data_dir).drop("number").distinct()
    assert collect_tuples(clusters_df) == [(False, None), (True, 0)]


def neighbour_recall(
    actual: pd.DataFrame, ids, points: np.ndarray, k: int = 5
) -> float:
    """Validate a neighbour table's structure and return recall@k on a sample of query points."""
    actual = actual.set_axis(["id", "rank", "other", "distance"], axis=1)
    actual = actual.sort_values(["id", "distance", "other"])
    k, index_by_id = min(k, len(points) - 1), pd.Series(range(len(points)), index=ids)
    query_idx = index_by_id[actual.id].to_numpy()
    neighbour_idx = index_by_id[actual.other].to_numpy()
    assert list(actual["rank"]) == list(range(1, k + 1)) * len(points)
    assert (query_idx != neighbour_idx).all() and not actual.duplicated(
        ["id", "other"]
    ).any()
    true_distances = np.linalg.norm(points[query_idx] - points[neighbour_idx], axis=1)
    assert np.allclose(actual.distance, true_distances, atol=1e-9)

    step = max(1, len(points) // 1000)
    queries = points[query_idx[:: k * step]]
    kth_dists = [
        np.partition(np.linalg.norm(points - point, axis=1), k)[k] for point in queries
    ]
    return np.mean(
        actual.distance.to_numpy().reshape(-1, k)[::step].T <= np.add(kth_dists, 1e-9)
    )


def test_similar_tracks_meets_recall_threshold(spark, catalogue):
    tracks = (
        filter_finite_features(load_tracks(catalogue))
        .dropna(subset="track_id")
        .drop_duplicates("track_id")
    )
    actual = models.similar_tracks(spark, catalogue).toArrow().to_pandas()
    assert (
        neighbour_recall(actual, tracks.track_id, standardise_features(tracks)) >= 0.93
    )


def build_neighbour_index(
    spark, points: np.ndarray, **options
) -> tuple[list[str], NeighbourIndex]:
    ids = [f"p{n}" for n in range(len(points))]
    points_df = spark.createDataFrame(
        zip(ids, points.tolist()), "id string, vector array<double>"
    )
    return ids, NeighbourIndex(points_df, **options)


@pytest.mark.parametrize("size", [2, 5, 6, 7])
def test_knn_is_exact_on_small_inputs(spark, size):
    points = np.random.default_rng(size).normal(size=(size, 3))
    ids, index = build_neighbour_index(spark, points, region_points=2)
    assert neighbour_recall(index.nearest(5).toPandas(), ids, points) == 1


def test_multilevel_index_finds_neighbours_across_region_boundaries(spark):
    points = np.random.default_rng(0).normal(size=(6000, 4))
    ids, index = build_neighbour_index(spark, points, region_points=200, tree_depth=2)
    assert neighbour_recall(index.nearest(5, reach=1).toPandas(), ids, points) >= 0.999


def test_knn_in_nine_dimensions_is_independent_of_partition_count(spark):
    points = np.random.default_rng(0).normal(size=(12_000, 9))
    results = []
    for num_partitions in ("1", "8"):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            ids, index = build_neighbour_index(spark, points, region_points=200)
            results.append(collect_tuples(index.nearest(5)))
    assert results[0] == results[1]
    assert neighbour_recall(pd.DataFrame(results[0]), ids, points) >= 0.9


def test_knn_does_not_shuffle_a_point_per_probed_region(spark):
    points = np.random.default_rng(0).normal(size=(8000, 9))
    _, index = build_neighbour_index(spark, points, region_points=40)
    neighbours_df = index.nearest(5)
    assert 0 < measure_shuffle_bytes(spark, neighbours_df.toArrow) <= 20 * points.nbytes


def test_knn_is_independent_of_zone_count(spark, monkeypatch):
    points = np.random.default_rng(0).normal(size=(3000, 5))
    results = []
    points[:200] = points[200:400]
    pairs = [(f"p{n}", f"p{n + 200}") for n in range(0, 3000, 2)]
    excluded_df = spark.createDataFrame(pairs, "id string, neighbour_id string")
    for min_zones in (2, 32):
        monkeypatch.setattr(neighbours, "_MIN_ZONES", min_zones)
        _, index = build_neighbour_index(spark, points, region_points=100, tree_depth=3)
        results.append(collect_tuples(index.nearest(5, excluded=excluded_df)))
    assert results[0] == results[1] and len(results[0]) == 5 * len(points)
    assert {
        (query_id, neighbour_id) for query_id, _, neighbour_id, _ in results[0]
    }.isdisjoint(pairs)


def test_duplicate_points_are_split_across_regions(spark):
    points = np.random.default_rng(0).normal(size=(9000, 9))
    points[::3] = 0.25
    ids, index = build_neighbour_index(spark, points, region_points=600)
    assert (
        max(size for _, size in collect_tuples(index.points.groupBy("region").count()))
        <= 750
    )
    assert neighbour_recall(index.nearest(5).toPandas(), ids, points) >= 0.93


def test_knn_finds_remaining_neighbours_when_most_are_excluded(spark):
    points = np.random.default_rng(0).normal(size=(3000, 3))
    ids, index = build_neighbour_index(spark, points, region_points=400)
    pairs = [("p0", other) for other in ids[4:]] + [
        ("p1", other) for other in ids[2::2]
    ]
    excluded_df = spark.createDataFrame(pairs, "id string, neighbour_id string")
    actual = (
        index.nearest(5, reach=1, excluded=excluded_df)
        .toPandas()
        .groupby("id")
        .neighbour_id
    )

    allowed = [0, *range(3, 3000, 2)]
    nearest = sorted(allowed, key=lambda n: np.linalg.norm(points[n] - points[1]))[:5]
    assert set(actual.get_group("p0")) == {"p1", "p2", "p3"}
    assert set(actual.get_group("p1")) == {ids[n] for n in nearest}
    assert actual.size().value_counts().to_dict() == {5: 2999, 3: 1}


def test_candidates_are_bounded_for_point_with_many_exclusions(spark):
    ids, index = build_neighbour_index(
        spark, np.random.default_rng(0).normal(size=(3000, 3)), region_points=400
    )
    excluded_df = spark.createDataFrame(
        [("p0", other) for other in ids[1::2]], ["id", "neighbour_id"]
    )
    candidates_df = index.candidates(5, reach=1, excluded=excluded_df).where(
        "id = 'p0'"
    )
    assert (
        5
        <= candidates_df.count()
        <= 5 * index.points.select("region").distinct().count()
    )


def collect_scores_with_genre(job, spark, data_dir) -> pd.DataFrame:
    tracks = load_tracks(data_dir)
    scores = job(spark, data_dir).orderBy("number").toArrow().to_pandas()
    assert list(scores.number) == list(tracks.number)
    assert list(scores.held_out) == [
        bool(id) and id[-1] in "0123456789" for id in tracks.track_id
    ]
    assert scores.iloc[:, -1].notna().all()
    return scores.assign(genre=tracks.track_genre)


def test_popularity_model_outperforms_genre_mean_baseline(spark, sample):
    scores = collect_scores_with_genre(models.predict_popularity, spark, sample).dropna(
        subset="popularity"
    )
    train = scores[~scores.held_out]
    test = scores[scores.held_out]
    genre_means = test.genre.map(train.groupby("genre").popularity.mean())
    baseline_error = np.linalg.norm(
        test.popularity - genre_means.fillna(train.popularity.mean())
    )
    assert (
        np.linalg.norm(test.popularity - test.predicted_popularity)
        <= 0.85 * baseline_error
    )


def test_explicit_classifier_meets_auc_threshold(spark, sample):
    scores = collect_scores_with_genre(
        models.predict_explicit_flag, spark, sample
    ).dropna(subset="explicit")
    test = scores[scores.held_out]
    is_explicit = test.explicit.astype(bool)
    ranks = test.explicit_score.rank()
    mean_negatives_outranked = ranks[is_explicit].mean() - (is_explicit.sum() + 1) / 2
    assert mean_negatives_outranked / (~is_explicit).sum() >= 0.8


def test_genre_family_classifier_meets_accuracy_threshold(spark, sample):
    scores = collect_scores_with_genre(
        models.predict_genre_family, spark, sample
    ).dropna(subset="genre_family")
    assert (scores.genre_family == scores.predicted_family)[
        scores.held_out
    ].mean() >= 0.75


@pytest.fixture(params=["awkward", "one training row", "no training rows"])
def poor_catalogue(request, tmp_path) -> str:
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    row = {"popularity": 120, "explicit": False, "track_genre": "pop"}
    ids = ["held1"] + (["train"] if request.param == "one training row" else [])
    genres = [{"track_genre": "pop", "genre_family": "light"}]
    return write_catalogue(
        tmp_path, tracks=[row | {"track_id": id} for id in ids], genres=genres
    )


def test_predictions_stay_in_range_on_low_quality_data(spark, poor_catalogue):
    popularity = collect_scores_with_genre(
        models.predict_popularity, spark, poor_catalogue
    ).predicted_popularity
    explicit = collect_scores_with_genre(
        models.predict_explicit_flag, spark, poor_catalogue
    ).explicit_score
    assert popularity.between(0, 100).all() and explicit.between(0, 1).all()
    families = models.predict_genre_family(spark, poor_catalogue).toPandas()
    train_labels = set(families.genre_family[~families.held_out].dropna())
    assert set(families.predicted_family) <= (train_labels or {None})


@pytest.mark.parametrize(
    ("job", "change"),
    [
        (models.predict_popularity, {"popularity": 100}),
        (models.predict_explicit_flag, {"explicit": True}),
        (models.predict_genre_family, {"track_genre": "talk"}),
    ],
)
def test_held_out_labels_do_not_leak(spark, awkward, tmp_path, job, change):
    tables = {
        name: connect_duckdb(awkward).sql(f"FROM {name}").to_arrow_table().to_pylist()
        for name in ("tracks", "genres")
    }
    for row in tables["tracks"]:
        if row["track_id"] not in (None, "hot"):
            row.update(change)
    before_df = job(spark, awkward)
    after_df = job(spark, write_catalogue(tmp_path, **tables))
    pred_col = before_df.columns[-1]
    assert collect_tuples(before_df, "number", pred_col) == collect_tuples(
        after_df, "number", pred_col
    )


def test_saved_model_scores_unseen_listings(spark, sample, tmp_path):
    models.predict_popularity(spark, sample, output=tmp_path)
    unseen_df = make_listings_df(
        spark, [{"artists": "Nobody Yet", "tempo": float("nan")}, {}]
    )
    estimates = collect_tuples(predictors.estimate(unseen_df, tmp_path), "estimate")
    assert all(0 < value < 100 for (value,) in estimates)
