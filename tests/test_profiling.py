"""Tests for segment personas, traits, maps and the reporting jobs."""

import json
from pathlib import Path
from unittest.mock import Mock

import pytest

from cohortloom.errors import InvalidSourceError, NotEnoughDataError
from cohortloom.frames import create_small_dataframe
from cohortloom.operators import profiling, quantiles
from cohortloom.operators.boxplots import compute_exact_box_stats
from cohortloom.operators.maps import get_default_axes
from cohortloom.plans import reporting
from cohortloom.plans.reporting import refresh_dashboard, write_campaign_lists
from cohortloom.queries import scoring, segments, segments_sql
from cohortloom.schema import HOURS, SPEND
from cohortloom.sources.published import (
    PublishedRun,
    RunFolder,
    as_run_documents,
    open_run,
)
from cohortloom.sources.tables import Tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.counting import with_read_counter
from tests.toy_model import MODEL, requests


def make_symmetric_customers(spark, spend_delta: float, usage_delta: float):
    """Create two customers symmetric around a mean of 100, so segment 0 has exactly the given deltas."""
    rows = [
        (1, 0, 100.0 + spend_delta, 100.0 + usage_delta),
        (2, 1, 100.0 - spend_delta, 100.0 - usage_delta),
    ]
    return create_small_dataframe(
        spark,
        rows,
        f"id_cliente bigint, segment bigint, {SPEND} double, {HOURS} double",
    )


@pytest.mark.parametrize(
    ("spend", "usage", "persona"),
    [
        (10.1, 10.1, "high_value"),
        (10.04, 11, "stable"),
        (-11, -11, "low_value"),
        (6, -6, "infrequent_use"),
        (5, -6, "stable"),
    ],
)
def test_personas_apply_strict_thresholds_to_rounded_deltas(
    spark, spend, usage, persona
):
    profile = profiling.profile_segments(
        make_symmetric_customers(spark, spend, usage), [SPEND, HOURS]
    )
    assert (
        profiling.segment_personas(profile).filter("segment = 0").first().persona
        == persona
    )


def test_missing_feature_has_zero_delta(spark):
    personas_df = profiling.segment_personas(
        profiling.profile_segments(make_symmetric_customers(spark, 50, 50), [SPEND])
    )
    assert tuple(personas_df.filter("segment = 0").first()) == (
        0,
        50.0,
        0.0,
        "stable",
        "loyalty",
    )


def test_tied_traits_follow_feature_order(spark):
    report_df = profiling.segment_report(
        profiling.profile_segments(
            make_symmetric_customers(spark, 12, 12), [HOURS, SPEND]
        )
    )
    row = report_df.filter("segment = 0").first()
    assert (row.share_text, row.lacking) == ("50.0%", "in line with the mean")
    assert row.dominant == f"{HOURS} (+12.0%), {SPEND} (+12.0%)"


def test_filter_segment_returns_all_rows_for_none_and_no_rows_for_unknown_segment(
    spark, awkward_dir
):
    assert (
        segments.filter_segment(spark, awkward_dir, None).count()
        == Tables(spark, awkward_dir).labelled().count()
    )
    assert segments.filter_segment(spark, awkward_dir, 99).isEmpty()


@pytest.mark.parametrize(
    ("features", "axes"),
    [
        (["a", SPEND, HOURS], (HOURS, SPEND)),
        ([SPEND, "ingreso_mensual", HOURS], (HOURS, "ingreso_mensual")),
        (["a", "b", "c"], ("a", "b")),
        (["a"], ("a", "a")),
    ],
)
def test_map_axes_fall_back_to_first_features(features, axes):
    assert get_default_axes(features) == axes


def test_overwriting_campaign_lists_removes_stale_partitions(spark, out):
    write_campaign_lists(make_symmetric_customers(spark, 20, 20), out)
    assert len(list(Path(out).glob("campaigns/next_action=*"))) == 2
    assert write_campaign_lists(make_symmetric_customers(spark, 1, 1), out).count() == 2
    assert [
        partition_dir.name
        for partition_dir in Path(out).glob("campaigns/next_action=*")
    ] == ["next_action=loyalty"]


def test_dashboard_refresh_overwrites_previous_output_and_succeeds_without_rules(
    spark, awkward_dir, out, caplog
):
    first_manifest = dict(segments.dashboard_refresh(spark, awkward_dir, out).collect())
    assert_matches_sql(
        spark.read.parquet(f"{out}/segment_report"),
        segments_sql.SEGMENT_REPORT,
        awkward_dir,
    )
    assert_matches_sql(
        spark.read.parquet(f"{out}/segment_sizes"),
        segments_sql.SEGMENT_SIZES,
        awkward_dir,
    )
    assert_matches_sql(
        spark.read.parquet(f"{out}/feature_ranges"),
        segments_sql.FEATURE_RANGES,
        awkward_dir,
    )
    assert not spark.read.parquet(f"{out}/segment_rules").isEmpty()

    tables = Tables(spark, awkward_dir)
    incomplete_df = tables.labelled().selectExpr(
        "* EXCEPT (edad)", "double(NULL) AS edad"
    )
    second_manifest = dict(
        refresh_dashboard(
            tables.published_run()._replace(customers=incomplete_df), out
        ).collect()
    )
    assert second_manifest["segment_report"] == first_manifest["segment_report"]
    assert second_manifest["segment_map_components"] == len(tables.model().segments)
    assert spark.read.parquet(f"{out}/segment_rules").isEmpty()
    assert "could not be explained" in caplog.text


def test_dashboard_rejects_run_without_customers_or_features(spark, awkward_dir, out):
    run = Tables(spark, awkward_dir).published_run()
    with pytest.raises(NotEnoughDataError):
        refresh_dashboard(
            run._replace(customers=run.customers.filter("segment < 0")), out
        )
    with pytest.raises(InvalidSourceError):
        refresh_dashboard(
            run._replace(customers=run.customers.select("id_cliente", "segment")), out
        )
    with pytest.raises(NotEnoughDataError):
        open_run(spark, RunFolder(out))
    assert not Path(out).exists()


def test_reports_require_only_customers_file(spark, tmp_path, out, monkeypatch):
    run = RunFolder(str(tmp_path))
    header = f"Unnamed: 0,segment,{SPEND},id_cliente,pc1,pc2"
    Path(run.customers).write_text(
        f"{header}\n0,0,10,1,0.5,1\n1,0,30,2,,1\n2,1,80,3,2,3\n"
    )
    # Simulate a truncated metrics JSON file and a failure while fitting the tree.
    Path(run.metrics).write_text('{"k_optimo"')
    monkeypatch.setattr(reporting, "fit_tree", lambda *_: next(iter(())))
    manifest = dict(reporting.write_run_outputs(open_run(spark, run), out).collect())
    assert (
        len(manifest),
        manifest["model_info"],
        manifest["campaign_lists"],
        manifest["export_run_records"],
    ) == (15, 0, 3, 3)

    def read_output(name: str) -> list[tuple]:
        return sorted(map(tuple, spark.read.parquet(f"{out}/{name}").collect()))

    assert read_output("feature_ranges") == [(SPEND, 10, 80, 40)]
    assert read_output("segment_sizes") == [(0, 2, 66.7), (1, 1, 33.3)]
    assert read_output("segment_map_components") == [
        ("customer", 1, 0, 0.5, 1),
        ("customer", 3, 1, 2, 3),
    ]
    assert read_output("run_quality_comparison")[-1] == ("rows", None, None, 3)
    assert read_output("segment_rules") == []


def make_run_with_dirty_data(spark, features: list[str] | None = None) -> PublishedRun:
    """Create a run with no model and dirty data: missing values, a null key, a duplicate row, a key in two segments."""
    rows = [
        *((key, 100.0 + key, 50.0 + key, 0) for key in range(1, 7)),
        *((key, 10.0 + key, 1.0 + key, -1) for key in range(6, 11)),
        (1, 101.0, 51.0, 0),
        (None, 9000.0, 52.0, 0),
        (11, None, 2.0, -1),
        (12, float("nan"), float("inf"), 3),
    ]
    customers_df = create_small_dataframe(
        spark,
        rows,
        f"id_cliente bigint, {SPEND} double, {HOURS} double, segment bigint",
    )
    documents = as_run_documents(
        spark, json.dumps({"feature_columns": features}) if features else None
    )
    return PublishedRun(
        customers_df, customers_df.drop("id_cliente").filter("false"), documents, None
    )


@pytest.mark.parametrize(
    ("features", "n_profiles"),
    [(None, 1), ([SPEND], 2)],
    ids=["all_features", "hours_left_out"],
)
def test_run_outputs_recompute_profile_only_when_persona_feature_is_missing(
    spark, out, monkeypatch, features, n_profiles
):
    monkeypatch.setattr(
        profiling, "profile_segments", Mock(wraps=profiling.profile_segments)
    )
    reporting.write_run_outputs(make_run_with_dirty_data(spark, features), out)
    assert profiling.profile_segments.call_count == n_profiles
    action_counts_df = (
        spark.read.csv(f"{out}/campaigns", header=True).groupBy("next_action").count()
    )
    assert dict(action_counts_df.collect()) == {
        "premium_retention": 7,
        "reactivation": 6,
        "loyalty": 1,
    }


def test_precomputed_profile_gives_same_campaign_lists_in_single_scan(
    spark, tmp_path, out
):
    run = make_run_with_dirty_data(spark)
    customers_df, rows_read = with_read_counter(run.customers)
    campaigns_df = write_campaign_lists(customers_df, out, reporting.profile_run(run))
    assert_same_rows(
        campaigns_df.collect(),
        write_campaign_lists(run.customers, f"{tmp_path}/alone").collect(),
    )
    assert rows_read.value == run.customers.count()


def test_dashboard_computes_all_quartiles_in_one_order_statistics_call(
    spark, out, monkeypatch
):
    run = make_run_with_dirty_data(spark)
    monkeypatch.setattr(
        quantiles, "order_statistics", Mock(wraps=quantiles.order_statistics)
    )
    refresh_dashboard(run, out)
    assert quantiles.order_statistics.call_count == 1
    assert tuple(spark.read.parquet(f"{out}/published_quality").first()) == (
        15,
        3,
        1,
        13,
        1,
    )
    expected_df = compute_exact_box_stats(run.customers, [SPEND, HOURS])
    assert_same_rows(
        spark.read.parquet(f"{out}/segment_box_stats").collect(), expected_df.collect()
    )


def test_drop_incomplete_removes_rows_with_null_nan_or_infinity(spark, tmp_path):
    rows = [(1, 0.0, 1.0, 0)] * 2 + [
        (2, None, 1.0, 0),
        (3, 1.0, float("nan"), 1),
        (4, float("-inf"), 1.0, 1),
    ]
    df = create_small_dataframe(
        spark,
        rows,
        f"id_cliente bigint, {SPEND} double, {HOURS} double, segment bigint",
    )
    df.write.parquet(f"{tmp_path}/labelled_customers.parquet")
    assert (
        list(map(tuple, segments.drop_incomplete(spark, str(tmp_path)).collect()))
        == rows[:2]
    )


def test_recommendations_depend_on_persona_not_segment_id(spark, tmp_path):
    tables = {
        "labelled_customers": make_symmetric_customers(spark, 20, 20),
        "model_scaler": MODEL.feature_table(spark),
        "model_centres": MODEL.centre_table(spark),
        "score_requests": requests(spark, (1, 1, 7, 10), (2, 1, 8, 90), (3, 1, 9)),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    recommendations = sorted(
        map(tuple, scoring.recommend_by_persona(spark, str(tmp_path)).collect())
    )
    assert recommendations == [
        (1, 7, 0, "premium_retention"),
        (2, 8, 1, "reactivation"),
    ]
