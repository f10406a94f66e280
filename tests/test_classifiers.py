"""Tests for the stratified holdout split, the random forest audit and the surrogate decision tree."""

import math

import duckdb
import numpy as np
import pytest

from cohortloom.errors import NotEnoughDataError
from cohortloom.operators.forest import (
    ForestSettings,
    audit_segments,
    fit_forest,
    allocate_sample_quotas,
)
from cohortloom.operators.split import compute_holdout_quotas, stratified_split
from cohortloom.operators.surrogate import fit_tree, segment_rules
from cohortloom.queries import scoring, validation
from cohortloom.schema import FEATURES, KEY
from cohortloom.sources.tables import Tables
from tests import brute_force
from tests.brute_force import to_dataframe, make_blobs, feature_names


@pytest.fixture(scope="module")
def customers(spark, small_dir):
    """Return the published customers, deduplicated and excluding rows with nulls."""
    return (
        Tables(spark, small_dir)
        .labelled()
        .toArrow()
        .to_pandas()
        .dropna()
        .drop_duplicates()
        .sort_values(KEY)
    )


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ([60, 25, 15], [15, 6, 4]),
        ([112, 111, 77], [28, 28, 19]),
        ([9, 1], [3, 0]),
        ([1], [1]),
        ([], []),
    ],
)
def test_holdout_quotas_use_largest_remainder_method(sizes, quotas):
    assert list(compute_holdout_quotas(dict(enumerate(sizes))).values()) == quotas


def test_split_is_exact_uniform_and_independent_of_row_order(spark):
    df = spark.range(40_001).selectExpr(
        "id AS id_cliente", "if(id < 1, 9L, if(id < 1001, 3L, 0L)) AS segment"
    )
    holdout = stratified_split(df).where("is_test").toArrow().to_pandas()
    assert holdout.segment.value_counts().to_dict() == {0: 9751, 3: 250}
    assert np.histogram(holdout[KEY], bins=10)[0].min() > 850
    reordered_df = stratified_split(
        df.repartition(3).sortWithinPartitions(KEY, ascending=False)
    )
    assert {row[KEY] for row in reordered_df.where("is_test").collect()} == set(
        holdout[KEY]
    )
    assert {
        row[KEY] for row in stratified_split(df, seed=1).where("is_test").collect()
    } != set(holdout[KEY])


def test_forest_holdout_accuracy_is_comparable_to_nearest_centroid(
    spark, small_dir, customers
):
    result = (
        validation.forest_audit(spark, small_dir).toArrow().to_pandas().sort_values(KEY)
    )
    assert list(result[KEY]) == list(customers[KEY])
    x = customers[list(FEATURES)].to_numpy()
    labels = customers.segment.to_numpy()
    is_test = result.is_test.to_numpy()
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    baseline_predictions = brute_force.squared_distances(
        x, brute_force.segment_means(x[~is_test], labels[~is_test])
    ).argmin(axis=1)
    assert is_test.sum() == math.ceil(len(x) / 4)
    assert (result.predicted_segment == labels)[is_test].mean() >= (
        baseline_predictions == labels
    )[is_test].mean() - 0.04


def test_confusion_matrix_is_consistent_and_preserves_segment_ids(spark):
    x, labels = make_blobs([120, 50, 31], gap=3)
    audit = audit_segments(
        to_dataframe(spark, x, labels * 150 + 2),
        feature_names(x),
        ForestSettings(trees=20),
    )
    report = audit.holdout_accuracy().first()
    assert (report.n_train, report.n_test) == (150, 51)
    assert report.confusion == sorted(report.confusion)
    assert {cell.predicted_segment for cell in report.confusion} == {2, 152, 302}
    assert report.n_correct == sum(
        n for segment, predicted, n in report.confusion if segment == predicted
    )
    assert report.accuracy == report.n_correct / 51 > 0.85


def test_forest_separates_segments_with_equal_means(spark):
    x = np.random.default_rng(2).uniform(0, 4, size=(8000, 15))
    labels = x[:, :2].astype(int).sum(axis=1) % 4
    audit = audit_segments(
        to_dataframe(spark, x, labels), feature_names(x), ForestSettings(trees=30)
    )
    assert audit.holdout_accuracy().first().accuracy > 0.75


def test_sample_quotas_are_capped_and_fully_include_small_segments():
    assert allocate_sample_quotas({0: 10**9, 1: 10**8, 2: 7}, 3000) == {
        0: 2639,
        1: 354,
        2: 7,
    }
    assert allocate_sample_quotas({0: 500, 1: 7}, 3000) == {0: 500, 1: 7}
    assert allocate_sample_quotas({0: 2, 1: 1}, 3000) == {0: 2, 1: 1}


def test_forest_trains_on_sample_and_scores_full_holdout(spark):
    x, labels = make_blobs([3000, 1500, 12], gap=8)
    settings = ForestSettings(trees=20, max_training_rows=300)
    audit = audit_segments(to_dataframe(spark, x, labels), feature_names(x), settings)
    report = audit.holdout_accuracy().first()
    assert (audit.forest.model.getNumTrees, report.n_test) == (20, 1128)
    assert report.accuracy > 0.99 and (2, 2, 3) in report.confusion


def test_forest_is_independent_of_partitioning(spark):
    x, labels = make_blobs([200, 100], gap=2)
    df = to_dataframe(spark, x, labels)
    settings = ForestSettings(trees=3, max_training_rows=200)
    model, repartitioned_model = (
        fit_forest(input_df, feature_names(x), settings).model
        for input_df in (df, df.repartition(3))
    )
    assert (
        model.toDebugString.splitlines()[1:]
        == repartitioned_model.toDebugString.splitlines()[1:]
    )


def test_audit_skips_forest_for_single_segment(spark):
    audit = audit_segments(
        to_dataframe(spark, np.eye(3), np.array([1, 1, 1])), ["f0"], ForestSettings()
    )
    assert {
        (row.is_test, row.predicted_segment) for row in audit.predictions().collect()
    } == {(False, None)}
    assert tuple(audit.holdout_accuracy().first()) == (0, 0, 0, 0.0, [])


def test_auditor_agrees_with_reference_forest_and_leaves_segment_unchanged(
    spark, small_dir, customers
):
    audited = scoring.score_with_auditor(spark, small_dir).collect()
    unaudited = dict(
        scoring.score_batch(spark, small_dir).select("request_id", "segment").collect()
    )
    assert sorted((row.request_id, row.segment) for row in audited) == sorted(
        unaudited.items()
    )
    assert np.mean([row.segment == row.supervised_segment for row in audited]) > 0.85

    scaler = Tables(spark, small_dir).model().scaler
    training = customers.sample(frac=0.75, random_state=1)
    x = (training[list(FEATURES)].to_numpy() - scaler.means) / scaler.scales
    requests = (
        scoring.prepare_requests(spark, small_dir)
        .toArrow()
        .to_pandas()
        .sort_values("request_id")
    )
    reference_predictions = brute_force.predict_random_forest(
        x, training.segment.to_numpy(), requests[list(FEATURES)].to_numpy()
    )
    assert (
        np.mean(
            reference_predictions == [row.supervised_segment for row in sorted(audited)]
        )
        >= 0.9
    )


def test_tree_node_statistics_are_exact(spark, small_dir, customers):
    rows_by_node = {1: customers}
    for node in sorted(validation.surrogate_tree(spark, small_dir).collect()):
        rows = rows_by_node.pop(node.node_id)
        counts = np.bincount(rows.segment, minlength=customers.segment.nunique())
        assert (node.n_customers, node.segment_counts) == (len(rows), list(counts))
        assert node.majority_segment == counts.argmax()
        assert node.gini == pytest.approx(1 - ((counts / len(rows)) ** 2).sum())
        if node.feature:
            left_mask = rows[node.feature] <= node.threshold
            rows_by_node |= {
                2 * node.node_id: rows[left_mask],
                2 * node.node_id + 1: rows[~left_mask],
            }
    assert not rows_by_node


def test_rules_have_exact_support_and_match_greedy_tree_accuracy(
    spark, small_dir, customers
):
    rules = validation.segment_rules(spark, small_dir).collect()
    for rule in rules:
        covered = duckdb.from_df(customers).filter(rule.rule_text).df()
        assert (rule.support, rule.purity) == (
            len(covered),
            (covered.segment == rule.segment).mean(),
        )
    n_greedy_correct = brute_force.count_greedy_tree_correct(
        customers[list(FEATURES)].to_numpy(), customers.segment.to_numpy(), 3
    )
    assert sum(rule.support for rule in rules) == len(customers)
    assert sum(
        rule.support * rule.purity for rule in rules
    ) >= n_greedy_correct - 0.01 * len(customers)


@pytest.mark.parametrize(
    "labels", [[4, 4, 4, 4], [7, 4, 7, 4]], ids=["one_segment", "nothing_to_split_on"]
)
def test_tree_without_splits_has_single_rule(spark, labels):
    df = to_dataframe(spark, np.ones((4, 2)), np.array(labels))
    assert tuple(segment_rules(fit_tree(df, ["f0", "f1"]), df).first()) == (
        "TRUE",
        4,
        4,
        labels.count(4) / 4,
    )


def test_fit_tree_raises_on_empty_input(spark):
    with pytest.raises(NotEnoughDataError):
        fit_tree(to_dataframe(spark, np.ones((0, 1)), np.zeros(0, dtype=int)), ["f0"])
