"""Tests for the physical plan properties that the jobs rely on to scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame

from cohortloom.operators.scoring import build_responses
from cohortloom.queries import cleaning, ingest, scoring, segments, stored_model
from cohortloom.sources.tables import REQUESTS_TABLE, Tables

JIT_LIMIT_BYTES = 8000


@pytest.fixture(scope="module")
def at_scale(spark):
    """Return a session with automatic broadcast joins and AQE disabled, so all tables are planned as large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def test_dedup_shuffles_each_source_once_and_partially_aggregates_usage(
    at_scale, small_dir
):
    plan = get_query_plan(ingest.dedup_keep_first(at_scale, small_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "partial_min_by" in plan and "Window" not in plan


@pytest.mark.parametrize("query", [ingest.join_sources, ingest.duplicate_key_rows])
def test_joins_that_keep_duplicate_keys_are_salted(at_scale, small_dir, query):
    assert re.search(
        r"hashpartitioning\(id_cliente#\d+L, _slice",
        get_query_plan(query(at_scale, small_dir)),
    )


def test_scoring_has_no_shuffle_or_python_udf(at_scale, small_dir):
    tables = Tables(at_scale, small_dir)
    plan = get_query_plan(build_responses(tables.read(REQUESTS_TABLE), tables.model()))
    assert "Exchange" not in plan and "Python" not in plan


def test_validation_filter_does_not_repeat_json_parsing(at_scale, small_dir):
    assert (
        get_query_plan(scoring.prepare_requests(at_scale, small_dir)).count(
            "from_json("
        )
        == 2
    )


def test_predicate_pushdown_and_column_pruning_apply(at_scale, small_dir):
    assert "EqualTo(segment,2)" in get_query_plan(
        segments.filter_segment(at_scale, small_dir)
    )
    assert "ReadSchema: struct<segment:bigint>" in get_query_plan(
        segments.segment_sizes(at_scale, small_dir)
    )
    assert "gasto_mensual" not in get_query_plan(
        ingest.duplicate_key_preview(at_scale, small_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.dedup_keep_first,
        cleaning.quality_report,
        stored_model.assign_segments,
        segments.segment_box_outliers,
        scoring.recommend_strategy,
        scoring.score_with_cleaning,
    ],
)
def test_codegen_methods_stay_below_jit_limit(at_scale, small_dir, query):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        get_query_plan(query(at_scale, small_dir), "codegen"),
    )
    assert 0 < max(map(int, method_sizes)) < JIT_LIMIT_BYTES
