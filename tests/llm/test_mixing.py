"""Tests for source mixing: word targets, exponentially tilted sampling rates and rounding to copy counts."""

import random

import numpy as np
import pytest

from cohortloom.llm import queries
from cohortloom.llm.mixing import (
    mix_sources,
    allocate_word_targets,
    make_cyclic_weights,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns
from tests.test_plans import get_query_plan


def test_redistributes_shortfall_from_capped_sources():
    weights = make_cyclic_weights(3, 1, 2)(["a", "b", "c", None])
    assert weights == {"a": 3, "b": 1, "c": 2, None: 3}
    source_sizes = {"a": 10, "b": 500, "c": 290, None: 0}
    assert allocate_word_targets(source_sizes, weights, 1.5, 2) == {
        "a": 20,
        "b": 600,
        "c": 580,
        None: 0,
    }
    assert allocate_word_targets(
        {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 2}, 1, 3
    ) == {"a": 100, "b": 200, "c": 0}
    assert allocate_word_targets({"a": 10, "b": 10}, {"a": 1, "b": 1}, 5, 2) == {
        "a": 20,
        "b": 20,
    }


def test_rates_are_exponential_in_size_and_copies_meet_targets(spark):
    rng = random.Random(3)
    sources = rng.choices(["grow", "shrink", "vanish", "sliver"], [1, 3, 1, 1], k=3000)
    rows = [
        (n, "w " * int(1 + rng.lognormvariate(3, 1.2)), None, source)
        for n, source in enumerate(sources)
    ]
    weights = {"grow": 4, "shrink": 3, "sliver": 0.02}
    mixture = mix_sources(documents(spark, rows), weights, epochs=0.7, max_copies=3)
    plan = mixture.plan.toArrow().to_pandas()
    assert plan.groupby("source").target.first().sum() == pytest.approx(
        0.7 * plan["size"].sum()
    )
    assert ((plan.copies - plan.rate).abs() < 1).all() and plan.copies.max() == 3
    for source, group in plan.groupby("source"):
        assert (group.rate * group["size"]).sum() == pytest.approx(
            group.target.iloc[0], rel=1e-5
        )
        assert (
            abs((group.copies * group["size"]).sum() - group.target.iloc[0])
            <= group["size"].max() / 2
        )
        unclipped = group[group.rate.between(1e-200, 3, inclusive="neither")]
        assert (
            source == "vanish"
            or np.ptp(np.log(unclipped.rate) / unclipped["size"]) < 1e-9
        )
    assert abs(plan.copies.sum() - plan.rate.sum()) < 100

    assert sorted(row.doc_id for row in mixture.documents.collect()) == sorted(
        plan.doc_id.repeat(plan.copies)
    )
    assert "Exchange hash" not in get_query_plan(
        mixture.documents
    ) and "Python" not in get_query_plan(mixture.documents)
    reordered_mixture = mix_sources(
        documents(spark, rows[::-1]).repartition(5), weights, epochs=0.7, max_copies=3
    )
    assert sorted(reordered_mixture.plan.collect()) == sorted(mixture.plan.collect())


def test_duplicate_rows_are_sampled_individually(spark):
    plan = mix_sources(
        documents(spark, [(1, "three equal words")] * 400), {None: 1}, epochs=1.25
    ).plan
    assert dict(plan.groupBy("copies").count().collect()) == {1: 300, 2: 100}


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    mixture = mix_sources(docs, make_cyclic_weights(1), epochs=2)
    assert_same_rows(
        mixture.documents.collect(),
        [row for row in docs.collect() if (row.text or "").strip()] * 2,
    )
    assert mixture.plan.count() == len(EDGE_CASE_ROWS)
    empty_mixture = mix_sources(docs.limit(0), make_cyclic_weights(1))
    assert (empty_mixture.plan.collect(), empty_mixture.documents.collect()) == ([], [])


def test_source_mixture_query_samples_one_and_a_half_epochs(spark, small_dir):
    plan = queries.source_mixture(spark, small_dir).toArrow().to_pandas()
    source_stats = plan.groupby("source").agg(
        target=("target", "first"), taken=("taken", "sum"), longest=("size", "max")
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * plan["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.longest / 2
    ).all()
    assert (plan.taken <= 2 * plan["size"]).all()
    assert (plan.source_size == plan.groupby("source")["size"].transform("sum")).all()
