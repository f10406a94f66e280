"""Tests for joins, deduplication, imputation and outlier clipping, using tables small enough to verify by hand."""

import csv
import gzip
import json
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from cohortloom.errors import InvalidSourceError
from cohortloom.frames import create_small_dataframe
from cohortloom.operators import audit, quantiles
from cohortloom.operators.cleaning import CleaningRule, fit_cleaning
from cohortloom.operators.integration import (
    Sources,
    find_duplicate_key_rows,
    deduplicate_customers,
)
from cohortloom.operators.keys import salted_join
from cohortloom.operators.quality import measure_quality, validate_sources
from cohortloom.plans.cleaning import clean_customers, write_outlier_audit
from cohortloom.plans.reporting import build_quality_report
from cohortloom.plans.training import standardize
from cohortloom.queries.cleaning import clean_customers_approx, iqr_fences_approx
from cohortloom.queries.ingest_sql import DEDUPLICATED_ROWS
from cohortloom.sources.files import read_csv
from cohortloom.sources.published import RunFolder
from tests.brute_force import is_within_rank_error
from tests.comparing import assert_same_rows, run_sql
from tests.counting import with_read_counter

USAGE_SCHEMA = "line_no bigint, id_cliente bigint, hours string"


def make_sources(spark, hours: list) -> Sources:
    usage = create_small_dataframe(
        spark, [(key, key, value) for key, value in enumerate(hours)], USAGE_SCHEMA
    )
    return Sources(usage, usage.select("id_cliente"))


def test_iqr_fences_are_computed_after_median_imputation(spark):
    cleaning = fit_cleaning(make_sources(spark, ["1", "2", "3", "4", "100", None]))
    assert cleaning.rules == {"hours": CleaningRule(fill_value=3, lo=0, hi=6)}
    assert dict(cleaning.clean_table().collect()) == {
        0: 1,
        1: 2,
        2: 3,
        3: 4,
        4: 6,
        5: 3,
    }
    assert audit.outlier_audit(cleaning).count() == 12


def test_zero_iqr_yields_constant_feature_with_zero_z_score(spark):
    scaler, points = standardize(fit_cleaning(make_sources(spark, ["0.1"] * 6 + ["9"])))
    assert (scaler.means, scaler.scales) == ((0.1,), (1.0,))
    assert {row.hours for row in points.frame.collect()} == {0.0}


def test_deduplication_keeps_first_row_even_if_later_rows_are_more_complete(spark):
    usage = create_small_dataframe(
        spark,
        [(9, 1, "5"), (4, 1, "n/a"), (5, 2, "7"), (1, 3, "8"), (2, None, "9")],
        USAGE_SCHEMA,
    )
    profiles = create_small_dataframe(
        spark, [(1, 30), (2, 40), (4, 50), (None, 60)], "id_cliente bigint, age int"
    )
    sources = Sources(usage, profiles)
    assert_same_rows(
        deduplicate_customers(sources).collect(),
        [(1, 4, 2, None, 30.0), (2, 5, 1, 7.0, 40.0)],
    )
    assert_same_rows(
        find_duplicate_key_rows(sources).select("line_no", "is_kept").collect(),
        [(4, True), (9, False)],
    )


def test_summary_counts_many_to_many_join_fanout(spark):
    usage = create_small_dataframe(
        spark, [(1, 1, "5"), (2, 1, "6"), (3, 2, "7")], USAGE_SCHEMA
    )
    profiles = create_small_dataframe(
        spark, [(8, 1, "3"), (7, 1, "2"), (9, 1, "4"), (1, 2, "1")], USAGE_SCHEMA
    )
    cleaning = fit_cleaning(Sources(usage, profiles))
    summary = audit.cleaning_summary(cleaning).first()
    assert (
        summary.rows_before_dedup,
        summary.duplicate_rows_count,
        summary.duplicate_ids_preview,
    ) == (7, 6, [1])
    assert summary.numeric_columns == ["hours_x", "hours_y"]
    assert_same_rows(cleaning.clean_table().collect(), [(1, 5.0, 2.0), (2, 7.0, 1.0)])
    retained_df = find_duplicate_key_rows(Sources(usage, profiles)).where("is_kept")
    assert_same_rows(retained_df.collect(), [(1, 1, 6, True, "5", 2.0)])


def test_salted_join_matches_regular_join_on_skewed_keys(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id AS line", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )
    lookup_df = spark.range(0, 2000).selectExpr("id AS k", "-id AS label")
    joined_df = salted_join(
        skewed_df, lookup_df.hint("merge"), "k", spread_by="line", rows_per_slice=50
    )
    assert_same_rows(joined_df.collect(), skewed_df.join(lookup_df, "k").collect())


def test_duplicate_row_count_excludes_first_occurrence(spark):
    df = create_small_dataframe(
        spark, [(1, None)] * 3 + [(2, 1.0)], "id bigint, x double"
    )
    assert tuple(measure_quality(df, ["x"]).first()) == (4, 3, 2, 1, 0)
    assert tuple(measure_quality(df.where("id > 5"), ["x"]).first()) == (0, 0, 0, 0, 0)


@pytest.mark.parametrize("n_rows", [1, 2, 4, 7, 30])
def test_fitted_post_cleaning_fences_match_fences_measured_on_clean_table(
    spark, n_rows
):
    rng = np.random.default_rng(n_rows)
    features = [f"f{i}" for i in range(8)]
    values = rng.standard_cauchy((n_rows, len(features)))
    values[1:][
        rng.random(values[1:].shape) < np.linspace(0, 0.9, len(features))
    ] = np.nan
    schema = ", ".join(
        [
            "line_no bigint",
            "id_cliente bigint",
            *(f"{name} double" for name in features),
        ]
    )
    usage = create_small_dataframe(
        spark, [(key, key, *row) for key, row in enumerate(values)], schema
    )
    cleaning = fit_cleaning(Sources(usage, usage.select("id_cliente")))
    for name, measured in quantiles.compute_distributions(
        cleaning.clean_table(), features
    ).items():
        assert cleaning.cleaned[name].fences == measured.fences


def test_detects_outlier_after_clipping_without_third_order_statistics_call(
    spark, monkeypatch
):
    monkeypatch.setattr(
        quantiles, "order_statistics", Mock(wraps=quantiles.order_statistics)
    )
    report = build_quality_report(make_sources(spark, ["1", "1", None, "100"]))
    expected = [
        ("rows", 4, 4),
        ("null_cells", 1, 0),
        ("duplicate_rows", 0, 0),
        ("outliers", 0, 1),
    ]
    assert_same_rows(report.collect(), expected)
    assert quantiles.order_statistics.call_count == 2


def test_quality_report_scans_usage_only_for_hot_key_detection_and_join(spark):
    rows = [
        (1, 1, "5"),
        (2, 1, "5.0"),
        (3, 2, None),
        (3, 2, None),
        (4, None, "1"),
        (5, 3, "2"),
        (None, 4, "n/a"),
    ]
    usage, rows_read = with_read_counter(
        create_small_dataframe(spark, rows, USAGE_SCHEMA)
    )
    profiles = create_small_dataframe(
        spark,
        [(1, 30), (2, 40), (2, None), (4, 35), (None, 60)],
        "id_cliente bigint, age int",
    )
    expected = [
        ("rows", 7, 3),
        ("null_cells", 7, 0),
        ("duplicate_rows", 3, 0),
        ("outliers", 0, 0),
    ]
    assert_same_rows(build_quality_report(Sources(usage, profiles)).collect(), expected)
    assert rows_read.value == 2 * len(rows)


def test_quality_report_raises_without_customers(spark):
    with pytest.raises(InvalidSourceError, match="no customer in common"):
        build_quality_report(make_sources(spark, []))


def test_outlier_audit_csv_is_formatted_per_customer_with_header_in_every_file(
    spark, out
):
    usage = spark.range(50).selectExpr(
        "id AS line_no",
        "id AS id_cliente",
        """exp(id) AS `hours, "net"`""",
        "1 / nullif(id, 0) AS `it's`",
    )
    cleaning = fit_cleaning(Sources(usage, usage.select("id_cliente")))
    assert audit.format_outlier_audit_csv(cleaning).count() == 50
    write_outlier_audit(
        replace(cleaning, customers=cleaning.customers.repartition(3)), out
    )
    csv_texts = [
        gzip.decompress(file.read_bytes()).decode() for file in Path(out).glob("part-*")
    ]
    records_by_file = [list(csv.reader(text.splitlines())) for text in csv_texts]
    assert len(records_by_file) >= 3 and all(
        records[0] == ["variable", "valor", "etapa"] for records in records_by_file
    )
    written_rows = [
        (name, float(value), stage)
        for records in records_by_file
        for name, value, stage in records[1:]
    ]
    assert len(written_rows) == 200 and sorted(written_rows) == sorted(
        map(tuple, audit.outlier_audit(cleaning).collect())
    )


def test_validation_reports_failed_checks_and_raises_in_strict_mode(spark):
    valid_sources = make_sources(spark, ["1"])
    invalid_sources = Sources(valid_sources.usage, valid_sources.profiles.toDF("id"))
    failed_checks = {
        (row.check_name, row.subject)
        for row in validate_sources(invalid_sources).collect()
        if not row.passed
    }
    assert failed_checks == {
        ("absent_columns", "profiles"),
        ("customers", "joined"),
        ("numbers", "hours"),
        ("numbers", "id"),
    }
    with pytest.raises(
        InvalidSourceError, match=r"absent_columns \(profiles\), customers \(joined\)"
    ):
        validate_sources(invalid_sources, strict=True)
    assert validate_sources(valid_sources, strict=True).count() == 5


def test_approx_fences_are_within_rank_error_and_counts_are_exact(spark, medium_dir):
    deduplicated = run_sql(DEDUPLICATED_ROWS, medium_dir).to_pandas()
    for row in iqr_fences_approx(spark, medium_dir).collect():
        imputed = deduplicated[row.feature].fillna(row.fill_value)
        assert row.n_missing == deduplicated[row.feature].isna().sum()
        assert is_within_rank_error(
            row.fill_value, deduplicated[row.feature].dropna(), 0.5
        )
        assert is_within_rank_error(row.q1, imputed, 0.25) and is_within_rank_error(
            row.q3, imputed, 0.75
        )
        assert row.n_outliers == (~imputed.between(row.lo, row.hi)).sum()


def test_saved_cleaning_rules_reproduce_approx_clean_table(spark, medium_dir, out):
    deduplicated = (
        run_sql(DEDUPLICATED_ROWS, medium_dir).to_pandas().sort_values("id_cliente")
    )
    cleaned = (
        clean_customers_approx(spark, medium_dir, out)
        .toArrow()
        .to_pandas()
        .sort_values("id_cliente")
    )
    assert list(cleaned.line_no) == list(deduplicated.line_no)
    for row in read_csv(spark, RunFolder(out).cleaning_rules).collect():
        assert row.is_estimate == "true"
        expected = (
            deduplicated[row.feature]
            .fillna(float(row.fill_value))
            .clip(float(row.lo), float(row.hi))
        )
        np.testing.assert_allclose(cleaned[row.feature], expected)
