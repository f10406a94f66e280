"""Tests for distributed order statistics and quantiles against NumPy reference results."""

import numpy as np
import pyarrow as pa
import pytest

from cohortloom.functions.sql import bigint_array
from cohortloom.operators import selection
from cohortloom.operators.quantiles import (
    FIVE_NUMBER_QUANTILES,
    compute_distributions,
    compute_grouped_and_pooled_distributions,
    compute_grouped_distributions,
)
from cohortloom.operators.selection import SeriesKey, order_statistics
from cohortloom.workspace import materialize
from tests.brute_force import is_within_rank_error

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def columns() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(3)
    normal = rng.normal(size=NUM_ROWS)
    return {
        "normal": normal,
        "narrow": 1e9 + normal * 1e-4,
        "wide": np.sign(normal) * 10 ** rng.uniform(-320, 305, NUM_ROWS),
        "one_hot_value": np.where(rng.random(NUM_ROWS) < 0.4, 0.123456, normal),
        "counts": rng.poisson(0.3, NUM_ROWS).astype(float),
        "mostly_missing": np.where(rng.random(NUM_ROWS) < 0.6, np.nan, normal),
        "some_missing": np.where(rng.random(NUM_ROWS) < 0.15, np.nan, np.exp(normal)),
    }


@pytest.fixture(scope="module")
def groups() -> np.ndarray:
    """Return skewed group IDs: one very large group, plus groups of one to seven rows."""
    small_groups = np.repeat(np.arange(1, 8), np.arange(1, 8))
    return np.concatenate([small_groups, np.full(NUM_ROWS - len(small_groups), 40)])


@pytest.fixture(scope="module")
def table(spark, columns, groups):
    arrays = {
        name: pa.array(values, from_pandas=True) for name, values in columns.items()
    }
    return materialize(
        spark.createDataFrame(pa.table({**arrays, "g": groups})).repartition(5), "test"
    )


def five_number_summary(dist) -> list[float]:
    return [dist.quantile(q) for q in FIVE_NUMBER_QUANTILES]


@pytest.mark.parametrize(
    "parts", [selection.BUCKETS_PER_SPLIT, 64], ids=["few_passes", "many_passes"]
)
def test_quantiles_are_exact_for_raw_imputed_and_clipped_values(
    table, columns, monkeypatch, parts
):
    monkeypatch.setattr(selection, "BUCKETS_PER_SPLIT", parts)
    for name, dist in compute_distributions(table, list(columns)).items():
        values = columns[name]
        imputed = np.where(np.isnan(values), np.nanmedian(values), values)
        clipped = imputed.clip(*dist.filled().fences)
        assert dist.missing == np.isnan(values).sum()
        np.testing.assert_allclose(
            five_number_summary(dist),
            np.nanquantile(values, FIVE_NUMBER_QUANTILES),
            rtol=1e-15,
        )
        np.testing.assert_allclose(
            five_number_summary(dist.filled()),
            np.quantile(imputed, FIVE_NUMBER_QUANTILES),
            rtol=1e-15,
        )
        np.testing.assert_allclose(
            five_number_summary(dist.filled().clipped()),
            np.quantile(clipped, FIVE_NUMBER_QUANTILES),
            rtol=1e-15,
        )


def test_grouped_quantiles_are_exact(table, columns, groups):
    for (group, name), dist in compute_grouped_distributions(
        table, ["normal", "mostly_missing"], "g"
    ).items():
        values = columns[name][groups == group]
        if np.isnan(values).all():
            assert dist.median is None and dist.fences == (None, None)
        else:
            imputed = np.where(np.isnan(values), np.nanmedian(values), values)
            assert five_number_summary(dist) == pytest.approx(
                np.nanquantile(values, FIVE_NUMBER_QUANTILES), rel=1e-12
            )
            assert five_number_summary(dist.filled()) == pytest.approx(
                np.quantile(imputed, FIVE_NUMBER_QUANTILES), rel=1e-12
            )


@pytest.mark.parametrize(
    "parts", [selection.BUCKETS_PER_SPLIT, 64], ids=["few_passes", "many_passes"]
)
def test_pooled_quantiles_are_exact_and_do_not_affect_grouped_results(
    table, columns, monkeypatch, parts
):
    monkeypatch.setattr(selection, "BUCKETS_PER_SPLIT", parts)
    grouped, pooled = compute_grouped_and_pooled_distributions(
        table, list(columns), "g", "some_missing > 0.5"
    )
    for name, values in columns.items():
        values = values[columns["some_missing"] > 0.5]
        assert pooled[name].missing == np.isnan(values).sum()
        np.testing.assert_allclose(
            five_number_summary(pooled[name]),
            np.nanquantile(values, FIVE_NUMBER_QUANTILES),
            rtol=1e-15,
        )

    def summarize(distributions) -> dict:
        return {
            key: (dist.count, dist.missing, five_number_summary(dist))
            for key, dist in distributions.items()
        }

    assert summarize(grouped) == summarize(
        compute_grouped_distributions(table, list(columns), "g")
    )


def test_pooled_distribution_has_no_quantiles_when_filter_matches_no_rows(table):
    grouped, pooled = compute_grouped_and_pooled_distributions(
        table.where("g = 1"), ["normal"], "g", "g > 1"
    )
    assert list(grouped) == [SeriesKey(1, "normal")] and pooled["normal"].fences == (
        None,
        None,
    )


def test_approx_quantiles_stay_within_rank_error_for_any_group_size(
    table, columns, groups
):
    for (group, name), dist in compute_grouped_distributions(
        table, list(columns), "g", exact=False
    ).items():
        values = columns[name][groups == group]
        for q in FIVE_NUMBER_QUANTILES if dist.count else ():
            imputed = np.where(np.isnan(values), dist.median, values)
            assert is_within_rank_error(dist.quantile(q), values[~np.isnan(values)], q)
            assert is_within_rank_error(dist.filled().quantile(q), imputed, q)


def test_order_statistics_preserve_int64_precision(spark):
    values = [-(2**63), -1, 0, *range(2**63 - 500, 2**63)]
    df = spark.createDataFrame(pa.table({"v": values[::-1]}))
    ranks = [0, 1, 2, 3, 250, 251, 502]
    result = order_statistics(df, ["v"], bigint_array(ranks))[SeriesKey(0, "v")]
    assert result.values == {rank: values[rank] for rank in ranks}


def test_empty_table_has_no_quantiles(table):
    assert (
        compute_distributions(table.where("g < 0"), ["normal"])["normal"].median is None
    )
