"""Tests for K-Means, Ward, silhouette, K selection and PCA against brute-force reference implementations."""

import numpy as np
import pytest

from cohortloom.errors import NotEnoughDataError
from cohortloom.frames import create_small_dataframe
from cohortloom.operators import kmeans, silhouette
from cohortloom.operators.elbow import select_k
from cohortloom.operators.kmeans import KMeansSettings, fit_kmeans, refit
from cohortloom.operators.microclusters import build_micro_clusters
from cohortloom.operators.pca import fit_components
from cohortloom.operators.points import Labelling, Points
from cohortloom.operators.silhouette import silhouette_by_segment, silhouettes
from cohortloom.operators.sweep import sweep_k
from cohortloom.operators.ward import assign_ward_segments
from cohortloom.queries import clustering, validation
from cohortloom.queries.cleaning_sql import CLEAN_CUSTOMERS
from cohortloom.queries.clustering_sql import STANDARDIZED_FEATURES
from cohortloom.schema import FEATURES, KEY, SEGMENT
from cohortloom.sources.tables import Tables
from tests import brute_force
from tests.brute_force import (
    to_dataframe,
    to_points,
    make_blobs,
    feature_names,
    is_same_partition,
    squared_distances,
)
from tests.comparing import run_sql

SETTINGS = KMeansSettings()


def collect_sorted_by_key(df):
    return df.toArrow().to_pandas().sort_values(KEY)


def to_feature_matrix(pdf) -> np.ndarray:
    return pdf[list(FEATURES)].to_numpy()


@pytest.fixture(scope="module")
def clean(medium_dir) -> np.ndarray:
    return to_feature_matrix(
        run_sql(CLEAN_CUSTOMERS, medium_dir).to_pandas().sort_values(KEY)
    )


@pytest.fixture(scope="module")
def scaled(medium_dir) -> np.ndarray:
    return to_feature_matrix(
        run_sql(STANDARDIZED_FEATURES, medium_dir).to_pandas().sort_values(KEY)
    )


@pytest.fixture(scope="module")
def exact_ward(scaled) -> np.ndarray:
    return brute_force.ward(scaled, 4)


def test_sweep_recovers_imbalanced_clusters(spark):
    x, true_labels = make_blobs([2500, 900, 600], gap=12)
    points = to_points(spark, x)
    sweep = sweep_k(points, build_micro_clusters(points, seed=1), SETTINGS)
    assert sweep.chosen_k == 3
    assert is_same_partition(
        squared_distances(x, sweep.fits[3].centres).argmin(axis=1), true_labels
    )


def test_micro_clusters_cover_all_rows_regardless_of_partitioning(spark):
    x, _ = make_blobs([700, 800])
    points = to_points(spark, np.vstack([x, np.ones((900, 4))]))
    micro_clusters = build_micro_clusters(points, seed=1, size=50)
    repartitioned = build_micro_clusters(
        Points(points.frame.repartition(3), points.features, points.count),
        seed=1,
        size=50,
    )
    assert (
        len(micro_clusters.landmarks),
        micro_clusters.sizes.sum(),
        micro_clusters.is_lossless,
    ) == (50, 2400, False)
    np.testing.assert_allclose(micro_clusters.sums, repartitioned.sums)


def test_kmeans_separates_rare_points_from_many_duplicates(spark):
    points = to_points(spark, np.array([[0.0]] * 5000 + [[1.0], [2.0], [3.0]]))
    micro_clusters = build_micro_clusters(points, seed=1)
    assert sorted(fit_kmeans(points, micro_clusters, 4, SETTINGS).sizes) == [
        1,
        1,
        1,
        5000,
    ]
    with pytest.raises(NotEnoughDataError):
        fit_kmeans(points, micro_clusters, 5, SETTINGS)


def test_sweep_requires_three_customers_and_handles_duplicates(spark):
    two_points = to_points(spark, np.array([[0.0], [1.0]]))
    with pytest.raises(NotEnoughDataError):
        sweep_k(two_points, build_micro_clusters(two_points, seed=1), SETTINGS)
    four_points = to_points(spark, np.array([[0.1], [0.1], [0.1], [0.7]]))
    sweep = sweep_k(four_points, build_micro_clusters(four_points, seed=1), SETTINGS)
    assert [len(fit.centres) for fit in sweep.fits.values()] == [2, 3, 4]
    assert sweep.chosen_k == 2


def test_sweep_reports_zero_inertia_and_silhouette_for_identical_points(spark):
    points = to_points(spark, np.zeros((5, 3)))
    rows = (
        sweep_k(points, build_micro_clusters(points, seed=1), SETTINGS)
        .to_frame(spark)
        .drop("centres")
        .collect()
    )
    assert list(map(tuple, rows)) == [(k, 0.0, 0.0, k == 2) for k in range(2, 6)]


def test_kmeans_selects_slow_converging_init_with_lower_final_inertia(
    spark, monkeypatch
):
    x = np.random.default_rng(3).uniform([-1.3, -1], [1.3, 1], size=(3000, 2))
    x = np.vstack([x, x * [-1, 1]])
    local_optimum_init = np.array([[0, -0.5], [0, 0.5]])
    slow_init = np.array([[1.25, 0.0], [1.3, 0.0]])
    monkeypatch.setattr(
        kmeans, "_distinct_starts", lambda *_: [local_optimum_init, slow_init]
    )
    points = to_points(spark, x)
    micro_clusters = build_micro_clusters(points, seed=1)
    early_fit = fit_kmeans(points, micro_clusters, 2, KMeansSettings(max_iterations=2))
    converged_fit = fit_kmeans(points, micro_clusters, 2, SETTINGS)
    np.testing.assert_allclose(early_fit.centres, local_optimum_init, atol=0.03)
    np.testing.assert_allclose(
        converged_fit.means, brute_force.run_lloyd(x, slow_init)[0], atol=1e-9
    )
    assert converged_fit.inertia < early_fit.inertia


def test_refit_keeps_empty_cluster_centre_and_breaks_ties_by_lowest_index(spark):
    points = to_points(spark, np.array([[0.0], [1.0], [2.0]]))
    fit, iterations = refit(points, np.array([[0.0], [2.0], [50.0]]), SETTINGS)
    assert (fit.centres.ravel().tolist(), fit.sizes.tolist(), iterations) == (
        [0.5, 2.0, 50.0],
        [2, 1, 0],
        2,
    )


def test_sweep_scans_input_once(spark):
    x, _ = make_blobs([300, 200])
    df = to_dataframe(spark, x)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    points = Points(df.mapInArrow(count_rows, df.schema), feature_names(x), len(x))
    sweep_k(points, build_micro_clusters(points, SETTINGS.seed), SETTINGS, max_k=3)
    assert rows_read.value == len(x)


def test_points_repartitions_single_partition_input(spark):
    df = spark.range(0, 40_000, numPartitions=1).selectExpr(
        f"id AS {KEY}", "double(id) AS x"
    )
    partition_sizes = (
        Points(df, ["x"], 40_000)
        ._matrices.map(lambda fields: len(fields[0]))
        .glom()
        .map(sum)
        .collect()
    )
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) <= 20_000


def test_evaluate_centres_breaks_ties_by_lowest_index_per_candidate(spark):
    x = np.random.default_rng(2).integers(0, 4, size=(25_000, 2)).astype(float)
    candidates = [x[:3], x[3:6], x[[0, 0]], x[6:9]]
    for centres, fit in zip(
        candidates,
        kmeans.evaluate_centres(to_points(spark, x), candidates),
        strict=True,
    ):
        distances = squared_distances(x, centres)
        assert (
            fit.sizes.tolist()
            == np.bincount(distances.argmin(axis=1), minlength=len(centres)).tolist()
        )
        assert fit.inertia == distances.min(axis=1).sum()


def test_pruning_distant_segments_does_not_change_silhouette(spark, monkeypatch):
    x, _ = make_blobs([600, 500, 400, 3], gap=5)
    points = to_points(spark, x)
    labellings = [Labelling.by_nearest(x[::step]) for step in (200, 501)]
    pruned_results = silhouettes(points, labellings)
    monkeypatch.setattr(silhouette, "BOUND_MARGIN", np.inf)
    for pruned, unpruned in zip(
        pruned_results, silhouettes(points, labellings), strict=True
    ):
        np.testing.assert_allclose(pruned.sums, unpruned.sums, rtol=1e-9)


def test_kmeans_converges_with_inertia_close_to_best_of_ten_restarts(
    spark, medium_dir, clean, scaled
):
    result = (
        clustering.kmeans_fit(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .sort_values(SEGMENT)
    )
    centres = (to_feature_matrix(result) - clean.mean(axis=0)) / np.where(
        np.ptp(clean, axis=0), clean.std(axis=0), 1
    )
    distances = squared_distances(scaled, centres)
    labels = distances.argmin(axis=1)
    assert list(result.n_customers) == list(np.bincount(labels))
    np.testing.assert_allclose(
        result.inertia, np.bincount(labels, distances.min(axis=1))
    )
    assert (
        np.linalg.norm(
            brute_force.segment_means(scaled, labels) - centres, axis=1
        ).max()
        <= 0.01
    )
    assert result.inertia.sum() <= 1.01 * brute_force.best_inertia(scaled, 4)


def test_warm_start_matches_reference_lloyd(spark, medium_dir, clean):
    model = Tables(spark, medium_dir).model()
    x = (clean - model.scaler.means) / model.scaler.scales
    centres, iterations = brute_force.run_lloyd(x, model.centres)
    result = (
        clustering.kmeans_warm_start(spark, medium_dir)
        .toArrow()
        .to_pandas()
        .sort_values(SEGMENT)
    )
    assert set(result.n_rounds) == {iterations}
    assert list(result.n_customers) == list(
        np.bincount(squared_distances(x, centres).argmin(axis=1))
    )
    np.testing.assert_allclose(
        to_feature_matrix(result),
        centres * model.scaler.scales + model.scaler.means,
        atol=1e-9,
    )


def test_sweep_reports_exact_inertia_and_approximate_silhouette(
    spark, medium_dir, scaled
):
    rows = sorted(clustering.k_sweep(spark, medium_dir).collect())
    assert [row.k for row in rows] == list(range(2, 9))
    assert sum(row.is_chosen for row in rows) == 1
    for row in rows[::3]:
        distances = squared_distances(scaled, np.array(row.centres))
        assert row.inertia == pytest.approx(distances.min(axis=1).sum())
        assert row.inertia <= 1.02 * brute_force.best_inertia(scaled, row.k)
        exact_silhouette = brute_force.silhouette_scores(
            scaled, distances.argmin(axis=1)
        ).mean()
        assert row.silhouette == pytest.approx(exact_silhouette, abs=0.002)


def test_ward_is_exact_on_small_table_with_duplicates(spark):
    x = np.random.default_rng(4).normal(size=(700, 3))
    points = to_points(spark, x := np.vstack([x, x[:100], x[[5] * 200]]))
    result = collect_sorted_by_key(
        assign_ward_segments(points, build_micro_clusters(points, seed=1), 5)
    )
    assert result.is_exact.all()
    assert is_same_partition(result.segment, brute_force.ward(x, 5))


def test_ward_returns_no_empty_segments_when_most_points_are_duplicates(spark):
    points = to_points(spark, np.array([[0.0]] * 6 + [[5.0]]))
    micro_clusters = build_micro_clusters(points, seed=1)
    assert sorted(
        collect_sorted_by_key(
            assign_ward_segments(points, micro_clusters, 4)
        ).segment.value_counts()
    ) == [1, 1, 1, 4]
    with pytest.raises(NotEnoughDataError):
        assign_ward_segments(points, micro_clusters, 8)


def test_ward_on_micro_clusters_has_inertia_close_to_exact_ward(
    spark, medium_dir, scaled, exact_ward
):
    result = collect_sorted_by_key(clustering.ward_segments(spark, medium_dir))
    assert sorted(set(result.segment)) == [0, 1, 2, 3] and not result.is_exact.any()
    inertia = brute_force.within_sum_of_squares(scaled, result.segment.to_numpy())
    assert inertia <= 1.03 * brute_force.within_sum_of_squares(scaled, exact_ward)


def test_ward_challenger_is_scored_but_not_promoted(
    spark, medium_dir, scaled, exact_ward
):
    champion, ward = sorted(clustering.ward_challenger(spark, medium_dir).collect())
    assert (champion.is_champion, ward.is_champion, ward.n_customers) == (
        True,
        False,
        len(scaled),
    )
    assert ward.silhouette == pytest.approx(
        brute_force.silhouette_scores(scaled, exact_ward).mean(), abs=0.02
    )


def silhouette_cases() -> dict[str, tuple[np.ndarray, np.ndarray, float]]:
    rng = np.random.default_rng(6)
    uniform_1d = rng.uniform(0, 4, size=(3000, 1))
    blobs, labels = make_blobs([2500, 400, 3, 1], width=15, gap=3)
    with_outliers = blobs * np.where(rng.random((len(blobs), 1)) < 0.004, 300, 1)
    binary = rng.integers(0, 2, size=(3000, 8)).astype(float)
    return {
        "two_pairs": (
            np.array([[0.0], [1.0], [10.0], [11.0]]),
            np.array([0, 0, 1, 1]),
            1e-7,
        ),
        "all_alike": (np.full((6, 2), 0.3), np.array([0, 0, 0, 5, 5, 9]), 1e-7),
        "small_with_copies": (blobs[::4].round(), labels[::4], 0.003),
        **{
            f"{n}_rows": (*make_blobs([n - 305, 300, 5], width=15, gap=3), 0.003)
            for n in (999, 1001, 10_000)
        },
        "one_dimension": (uniform_1d, uniform_1d[:, 0].astype(int), 0.003),
        "tiny_segments": (blobs, labels, 0.003),
        "far_outliers": (with_outliers / with_outliers.std(axis=0), labels, 0.003),
        "hot_point": (
            np.vstack([blobs, blobs[[0] * 1500]]),
            np.concatenate([labels, [0] * 1500]),
            0.003,
        ),
        "binary_features": (binary, (binary[:, 0] + binary[:, 1]).astype(int), 0.003),
        "random_labels": (blobs[:, :2], rng.integers(0, 8, len(blobs)), 0.003),
    }


@pytest.mark.parametrize("case", silhouette_cases())
def test_silhouette_matches_pairwise_reference(spark, case):
    x, labels, tolerance = silhouette_cases()[case]
    scores = brute_force.silhouette_scores(x, labels)
    for audience, size, actual in silhouette_by_segment(
        to_dataframe(spark, x, labels), feature_names(x)
    ).collect():
        expected = scores if audience == "all" else scores[labels == int(audience)]
        assert (size, actual) == (
            len(expected),
            pytest.approx(expected.mean(), abs=tolerance),
        )


def test_overall_silhouette_is_accurate_on_low_cardinality_features(spark):
    x = np.random.default_rng(9).poisson([2.5, 2.0, 0.3], size=(2000, 3)).astype(float)
    centres = x[:3] + [0.1, 0.03, 0.0]
    (actual,) = silhouettes(to_points(spark, x), [Labelling.by_nearest(centres)])
    labels = squared_distances(x, centres).argmin(axis=1)
    assert actual.mean == pytest.approx(
        brute_force.silhouette_scores(x, labels).mean(), abs=0.003
    )


def test_published_silhouette_uses_deduplicated_complete_rows(spark, medium_dir):
    customers = (
        Tables(spark, medium_dir)
        .labelled()
        .toArrow()
        .to_pandas()
        .dropna()
        .drop_duplicates()
    )
    x = to_feature_matrix(customers)
    scores = brute_force.silhouette_scores(
        (x - x.mean(axis=0)) / x.std(axis=0), customers.segment.to_numpy()
    )
    overall = (
        validation.silhouette_by_segment(spark, medium_dir)
        .where("audience = 'all'")
        .first()
    )
    assert (overall.n_customers, overall.silhouette) == (
        len(x),
        pytest.approx(scores.mean(), abs=0.002),
    )


def test_silhouette_is_null_for_single_segment(spark):
    rows = silhouette_by_segment(
        to_dataframe(spark, np.eye(3), np.array([4, 4, 4])), ["f0"]
    ).collect()
    assert list(map(tuple, rows)) == [("all", 3, None), ("4", 3, None)]


def test_select_k_uses_elbow_and_falls_back_to_best_silhouette(spark):
    inertias = {
        "bent": [100, 40, 35, 31, 28, 26, 25],
        "straight": [70, 60, 50, 40, 30, 20, 10],
        "flat": [5] * 7,
    }
    scores = [0.1, 0.2, 0.3, 0.5, 0.5, 0.4, 0.1]
    rows = [
        (name, *point)
        for name, curve in inertias.items()
        for point in zip(range(2, 9), curve, scores)
    ]
    rows.append(("empty", None, None, None))
    curves_df = create_small_dataframe(
        spark, rows, "name string, k int, inertia double, silhouette double"
    )
    assert sorted(map(tuple, select_k(curves_df, "name").collect())) == [
        ("bent", 3, "elbow"),
        ("empty", None, "none"),
        ("flat", 5, "silhouette"),
        ("straight", 5, "silhouette"),
    ]


def test_pca_matches_numpy_svd(spark, medium_dir, scaled):
    _, singular_values, axes = np.linalg.svd(scaled, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])
    ratios = (singular_values**2 / (singular_values**2).sum())[:2]
    projected = collect_sorted_by_key(clustering.pca_project(spark, medium_dir))
    np.testing.assert_allclose(projected[["pc1", "pc2"]], scaled @ axes.T, atol=1e-9)
    explained = (
        clustering.pca_explained_variance(spark, medium_dir).toArrow().to_pandas()
    )
    np.testing.assert_allclose(to_feature_matrix(explained), axes.round(6), atol=1e-12)
    np.testing.assert_allclose(explained.variance_ratio, ratios.round(4))
    np.testing.assert_allclose(explained.cumulative_ratio, ratios.cumsum().round(4))
    np.testing.assert_allclose(explained.total_ratio, ratios.sum())


def test_pca_sign_follows_first_feature_when_loadings_tie(spark):
    x = np.array([[1.0, -1.0], [-1.0, 1.0], [0.1, 0.1], [-0.1, -0.1]])
    components = fit_components(to_dataframe(spark, x), feature_names(x))
    np.testing.assert_allclose(
        components.loadings, np.array([[1, -1], [1, 1]]) / np.sqrt(2)
    )
