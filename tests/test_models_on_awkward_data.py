"""End-to-end tests on the hand-built edge-case dataset for queries with no SQL equivalent."""

import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest

from cohortloom.operators.split import compute_holdout_quotas
from cohortloom.queries import (
    cleaning,
    cleaning_sql,
    clustering,
    segments,
    segments_sql,
    validation,
)
from cohortloom.queries.clustering_sql import STANDARDIZED_FEATURES
from cohortloom.schema import FEATURES, KEY, LINE_NO, SEGMENT
from cohortloom.sources.tables import Tables
from tests import brute_force
from tests.comparing import assert_matches_sql, run_sql


def to_feature_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[list(FEATURES)].to_numpy()


@pytest.fixture
def result_of(spark, awkward_dir):
    return (
        lambda query, order_by: query(spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .sort_values(order_by)
    )


@pytest.fixture(scope="module")
def scaled(awkward_dir) -> np.ndarray:
    return to_feature_matrix(
        run_sql(STANDARDIZED_FEATURES, awkward_dir).to_pandas().sort_values(KEY)
    )


@pytest.fixture(scope="module")
def complete(awkward_dir) -> pd.DataFrame:
    return (
        run_sql(segments_sql.COMPLETE_ROWS, awkward_dir)
        .to_pandas()
        .drop_duplicates()
        .sort_values(KEY)
    )


def test_approx_quantiles_are_exact_when_rank_error_is_below_one(spark, awkward_dir):
    fences_df = cleaning.iqr_fences_approx(spark, awkward_dir).drop(
        "n_missing", "fill_value"
    )
    assert_matches_sql(fences_df, cleaning_sql.IQR_FENCES, awkward_dir)
    clean_df = cleaning.clean_customers_approx(spark, awkward_dir).drop(LINE_NO)
    assert_matches_sql(clean_df, cleaning_sql.CLEAN_CUSTOMERS, awkward_dir)
    box_stats_df = segments.segment_box_stats_approx(spark, awkward_dir).drop(
        "min_value", "max_value"
    )
    exact_box_stats_sql = (
        f"SELECT * EXCLUDE (whisker_low, whisker_high) FROM ({segments_sql.BOX_STATS})"
    )
    assert_matches_sql(box_stats_df, exact_box_stats_sql, awkward_dir)


def test_kmeans_and_sweep_inertia_is_close_to_reference(result_of, scaled):
    sweep = result_of(clustering.k_sweep, "k")
    for row in sweep.itertuples():
        distances = brute_force.squared_distances(scaled, np.stack(row.centres))
        assert row.inertia == pytest.approx(distances.min(axis=1).sum())
        assert row.inertia <= 1.03 * brute_force.best_inertia(scaled, row.k)
        exact_silhouette = brute_force.silhouette_scores(
            scaled, distances.argmin(axis=1)
        ).mean()
        assert row.silhouette == pytest.approx(exact_silhouette, abs=1e-3)
    fit = result_of(clustering.kmeans_fit, SEGMENT)
    assert fit.n_customers.sum() == len(scaled)
    assert fit.inertia.sum() == pytest.approx(sweep.set_index("k").inertia[4])


def test_warm_start_keeps_empty_cluster_centre(spark, awkward_dir, result_of):
    model = Tables(spark, awkward_dir).model()
    clean = to_feature_matrix(
        run_sql(cleaning_sql.CLEAN_CUSTOMERS, awkward_dir).to_pandas()
    )
    centres, iterations = brute_force.run_lloyd(
        (clean - model.scaler.means) / model.scaler.scales, model.centres
    )
    result = result_of(clustering.kmeans_warm_start, SEGMENT)
    np.testing.assert_allclose(
        to_feature_matrix(result),
        centres * model.scaler.scales + model.scaler.means,
        atol=1e-9,
    )
    assert tuple(result[["n_rounds", "n_customers", "inertia"]].iloc[-1]) == (
        iterations,
        0,
        0,
    )


def test_ward_segments_and_silhouette_match_reference(result_of, scaled):
    expected = brute_force.ward(scaled, 4)
    result = result_of(clustering.ward_segments, KEY)
    assert result.is_exact.all() and brute_force.is_same_partition(
        result.segment, expected
    )
    challenger = result_of(clustering.ward_challenger, "model_name").iloc[-1]
    assert challenger.silhouette == pytest.approx(
        brute_force.silhouette_scores(scaled, expected).mean(), abs=1e-3
    )


def test_constant_features_have_zero_pca_loadings(result_of, scaled):
    loadings = to_feature_matrix(
        result_of(clustering.pca_explained_variance, "component")
    )
    is_constant = ~scaled.any(axis=0)
    assert is_constant.any() and not loadings[:, is_constant].any()
    variances = result_of(clustering.pca_project, KEY)[["pc1", "pc2"]].var()
    np.testing.assert_allclose(variances, np.linalg.eigvalsh(np.cov(scaled.T))[:-3:-1])


def test_silhouette_excludes_incomplete_and_duplicate_rows(result_of, complete):
    x = to_feature_matrix(complete)
    x = (x - x.mean(axis=0)) / np.where(np.ptp(x, axis=0), x.std(axis=0), 1)
    scores = pd.Series(
        brute_force.silhouette_scores(x, complete.segment.to_numpy()), complete.segment
    )
    expected = [*scores.groupby(level=0).mean(), scores.mean()]
    np.testing.assert_allclose(
        result_of(validation.silhouette_by_segment, "audience").silhouette,
        expected,
        atol=1e-3,
    )


def test_holdout_size_is_exact_with_singleton_segment(result_of, complete):
    quotas = +Counter(
        compute_holdout_quotas(dict(sorted(Counter(complete.segment).items())))
    )
    split = result_of(validation.stratified_split, KEY)
    assert list(split[KEY]) == list(complete[KEY])
    assert Counter(split.segment[split.is_test]) == quotas

    report = result_of(validation.holdout_accuracy, "accuracy").iloc[0]
    assert (report.n_test, report.n_train + report.n_test) == (
        math.ceil(len(complete) / 4),
        len(complete),
    )
    assert (
        pd.DataFrame(list(report.confusion))
        .groupby(SEGMENT)
        .n_customers.sum()
        .to_dict()
        == quotas
    )


def test_surrogate_tree_and_rules_cover_each_complete_customer_once(
    result_of, complete
):
    root = result_of(validation.surrogate_tree, "node_id").iloc[0]
    assert list(root.segment_counts) == list(complete.groupby(SEGMENT).size())
    rules = result_of(validation.segment_rules, "rule_text")
    keys_per_rule = [
        duckdb.from_df(complete).filter(rule).df()[KEY] for rule in rules.rule_text
    ]
    assert list(map(len, keys_per_rule)) == list(rules.support)
    assert sorted(pd.concat(keys_per_rule)) == list(complete[KEY])
