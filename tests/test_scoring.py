"""Tests for the batch scoring jobs."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from cohortloom.errors import ModelNotFoundError
from cohortloom.frames import create_small_dataframe
from cohortloom.operators.assignment import recompute_centres
from cohortloom.operators.cleaning import CleaningRule
from cohortloom.operators.model import SegmentModel
from cohortloom.operators.scaling import Scaler
from cohortloom.operators.scoring import with_strategy
from cohortloom.plans.scoring import merge_scores, score_requests, validate_requests
from cohortloom.queries import scoring, stored_model
from cohortloom.schema import REQUEST_SCHEMA, SPEND
from cohortloom.workspace import materialize
from tests.comparing import assert_same_rows
from tests.toy_model import MODEL, requests


def test_requests_are_split_into_responses_and_quarantine(spark, out):
    requests_df = requests(
        spark,
        (1, 1, 7, 50),
        (2, 1, None, "50.1"),
        (2, 1, None, "50.1"),
        (3, 1, 7),
        (4, 1, 7, "lots"),
    )
    responses_df, quarantine_df = score_requests(requests_df, MODEL, out)
    scored_rows = responses_df.select(
        "request_id", "segment", "supervised_segment"
    ).collect()
    assert_same_rows(
        scored_rows, [(1, 0, None), (2, 1, None), (2, 1, None), (4, 0, None)]
    )
    rejected_rows = quarantine_df.select(
        "request_id", "payload", "reason", "missing_keys"
    ).collect()
    assert_same_rows(rejected_rows, [(3, "{}", "missing_keys", [SPEND])])


def test_empty_batch_produces_empty_outputs(spark, out):
    assert all(df.isEmpty() for df in score_requests(requests(spark), MODEL, out))


def test_validation_writes_rejected_payloads_to_separate_table(spark, out):
    validate_requests(requests(spark, (1, 1, 7, 50), (2, 1, 7)), MODEL.features, out)
    assert_same_rows(
        spark.read.parquet(f"{out}/rejected").collect(),
        [(2, "missing_keys", [SPEND], "{}")],
    )


def test_cleaning_imputes_stored_median_and_requires_cleaning_rules(spark, out):
    null_spend_df = requests(spark, (1, 1, 7, None))
    model_with_rules = replace(MODEL, rules={SPEND: CleaningRule(60.0, 10.0, 90.0)})
    assert (
        score_requests(null_spend_df, model_with_rules, out, clean=True)
        .responses.first()
        .segment
        == 1
    )
    assert (
        score_requests(null_spend_df, model_with_rules, out).responses.first().segment
        == 0
    )
    with pytest.raises(ModelNotFoundError):
        score_requests(null_spend_df, MODEL, out, clean=True)


@pytest.mark.parametrize(
    "query",
    [scoring.score_batch, scoring.score_stream, stored_model.resegment_and_report],
)
def test_jobs_raise_when_model_is_missing(spark, small_dir, tmp_path, query):
    for table in (
        "score_requests",
        "usage_export",
        "subscriber_profiles",
        "model_scaler",
    ):
        (tmp_path / f"{table}.parquet").symlink_to(Path(small_dir, f"{table}.parquet"))
    with pytest.raises(ModelNotFoundError, match="model_centres"):
        query(spark, str(tmp_path))


def test_strategy_mapping_is_configurable(spark):
    scored_df = spark.range(3).toDF("segment")
    assert dict(with_strategy(scored_df, {2: "it's time"}, "wait").collect()) == {
        0: "wait",
        1: "wait",
        2: "it's time",
    }
    assert set(dict(with_strategy(scored_df, {}, "wait").collect()).values()) == {
        "wait"
    }


def test_rerunning_interrupted_load_is_idempotent(spark, out):
    first_batch = requests(spark, (1, 1, 7, 10), (1, 1, 7, 10))
    second_batch = requests(spark, (1, 1, 7, 10), (2, 2, 7, 90))
    merge_scores(first_batch, MODEL, out, load_no=1)
    merge_scores(second_batch, MODEL, out, load_no=2)
    Path(out, "load_no=2", "_SUCCESS").unlink()
    assert merge_scores(first_batch, MODEL, out, load_no=1).count() == 1

    merge_scores(second_batch, MODEL, out, load_no=2)
    flipped_model = replace(MODEL, centres=-MODEL.centres)
    merged_df = merge_scores(second_batch, flipped_model, out, load_no=3).select(
        "request_id", "segment", "load_no"
    )
    assert_same_rows(merged_df.collect(), [(1, 0, 1), (2, 1, 2)])


def test_scoring_supports_model_with_many_features(spark, out):
    features = tuple(f"f{index}" for index in range(50))
    model = SegmentModel(
        Scaler(features, (0.0,) * 50, (1.0,) * 50),
        (0, 1),
        np.eye(50)[-2:],
        np.zeros((2, 50)),
    )
    payload = json.dumps(dict.fromkeys(features, 0) | {features[-1]: "1"})
    requests_df = create_small_dataframe(spark, [(1, None, 7, payload)], REQUEST_SCHEMA)
    assert (
        merge_scores(materialize(requests_df, "test"), model, out, load_no=1)
        .first()
        .segment
        == 1
    )


def test_recompute_centres_updates_only_non_empty_segments(spark):
    labelled_df = create_small_dataframe(
        spark, [(1, 70.0), (1, 90.0), (8, 0.0)], f"segment bigint, {SPEND} double"
    )
    assert recompute_centres(MODEL, labelled_df).centres.tolist() == [[-1.0], [3.0]]
