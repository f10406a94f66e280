"""Queries that validate and score requests, in batch or streaming mode."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohortloom.frames import MAX_SEGMENTS, collect_bounded
from cohortloom.operators import scoring
from cohortloom.operators.cleaning import fit_cleaning
from cohortloom.operators.coercion import get_complete_customers
from cohortloom.operators.forest import ForestSettings, audit_segments
from cohortloom.operators.profiling import PERSONAS
from cohortloom.operators.quality import feature_ranges, check_feature_ranges
from cohortloom.operators.scoring import (
    REQUEST_ID,
    filter_accepted_requests,
    deduplicate_requests,
)
from cohortloom.plans.scoring import score_requests, validate_requests
from cohortloom.queries import segments
from cohortloom.schema import (
    KEY,
    REQUEST_SCHEMA,
    SEGMENT,
    USAGE_SCHEMA,
    feature_columns,
)
from cohortloom.sources.model_store import load_model, save_model
from cohortloom.sources.published import RunFolder
from cohortloom.sources.tables import (
    PROFILES_TABLE,
    REQUESTS_TABLE,
    USAGE_TABLE,
    Tables,
)
from cohortloom.streaming import customers, monitors, scorer
from cohortloom.streaming.job import file_stream
from cohortloom.workspace import resolve_output_folder, materialize


def validate_payloads(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each request's validation status and missing feature keys."""
    tables = Tables(spark, data_dir)
    scaler, _ = tables.scaler_and_loadings()
    return validate_requests(
        tables.requests(), scaler.features, resolve_output_folder(spark, out)
    )


def prepare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted request's scaled model inputs and its count of imputed values."""
    tables = Tables(spark, data_dir)
    scaler, _ = tables.scaler_and_loadings()
    prepared_df = scoring.impute_and_scale(
        filter_accepted_requests(tables.requests(), scaler.features), scaler
    )
    return deduplicate_requests(
        prepared_df.select(REQUEST_ID, "n_filled", *scaler.features)
    )


def score_batch(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Assign a segment to each accepted request and quarantine the rejected ones."""
    tables = Tables(spark, data_dir)
    scoring_result = score_requests(
        tables.requests(), tables.model(), resolve_output_folder(spark, out)
    )
    return scoring_result.responses.select(REQUEST_ID, KEY, "payload", SEGMENT)


def recommend_strategy(
    spark: SparkSession,
    data_dir: str,
    strategies: Mapping[int, str] = scoring.STRATEGIES,
    default: str = scoring.DEFAULT_STRATEGY,
) -> DataFrame:
    """Return each accepted request with its segment and that segment's commercial strategy."""
    tables = Tables(spark, data_dir)
    model = tables.model()
    scored_df = scoring.score_values(
        filter_accepted_requests(tables.requests(), model.features), model
    )
    return scoring.with_strategy(
        deduplicate_requests(scored_df.select(REQUEST_ID, KEY, SEGMENT)),
        strategies,
        default,
    )


def recommend_by_persona(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `recommend_strategy`, but based on personas, which stay stable when segment IDs change."""
    actions_df = segments.segment_personas(spark, data_dir).select(
        SEGMENT, "next_action"
    )
    strategies = dict(collect_bounded(actions_df, MAX_SEGMENTS, "segments"))
    return recommend_strategy(
        spark, data_dir, strategies, default=PERSONAS[-1].next_action
    )


def score_with_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each accepted request with and without the imputation and clipping used in training."""
    tables = Tables(spark, data_dir)
    model = replace(
        tables.model(), rules=fit_cleaning(tables.sources()).require_usable().rules
    )
    scored_df = scoring.score_with_and_without_cleaning(
        filter_accepted_requests(tables.requests(), model.features), model
    )
    return deduplicate_requests(scored_df.select(REQUEST_ID, SEGMENT, "plain_segment"))


def score_with_auditor(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score each accepted request and add the prediction of a random forest trained on the published labels."""
    tables = Tables(spark, data_dir)
    model_dir = RunFolder(resolve_output_folder(spark, out)).model
    stored_model = tables.model()
    labelled_df = materialize(
        get_complete_customers(tables.labelled(), stored_model.features), "complete"
    )
    audit = audit_segments(
        stored_model.scaler.apply(labelled_df), stored_model.features, ForestSettings()
    )
    save_model(spark, replace(stored_model, forest=audit.forest), model_dir)

    model = load_model(spark, model_dir)
    accepted_df = filter_accepted_requests(tables.requests(), model.features).select(
        REQUEST_ID, *model.features
    )
    return scoring.with_forest_prediction(
        scoring.score_values(deduplicate_requests(accepted_df), model), model
    )


def request_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feature, the request values that are invalid or outside the published customers' range."""
    tables = Tables(spark, data_dir)
    labelled_df = tables.labelled()
    features = feature_columns(labelled_df)
    accepted_df = filter_accepted_requests(tables.requests(), features).select(
        REQUEST_ID, *features
    )
    return check_feature_ranges(
        deduplicate_requests(accepted_df), feature_ranges(labelled_df, features)
    )


def _read_request_stream(tables: Tables) -> DataFrame:
    return file_stream(tables.spark, tables.path(REQUESTS_TABLE), REQUEST_SCHEMA)


def score_stream(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score the requests received since the last run, write them to `out`, and return all responses."""
    tables = Tables(spark, data_dir)
    scoring_result = scorer.score_stream(
        _read_request_stream(tables), tables.model(), resolve_output_folder(spark, out)
    ).catch_up()
    return scoring_result.responses.select(REQUEST_ID, "requested_at", KEY, SEGMENT)


def stream_rejections(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update the daily counts of rejected requests by rejection reason."""
    tables = Tables(monitors.create_monitor_session(spark), data_dir)
    scaler, _ = tables.scaler_and_loadings()
    return monitors.monitor_daily_rejections(
        _read_request_stream(tables), scaler.features, resolve_output_folder(spark, out)
    ).catch_up()


def stream_daily_segments(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update each segment's daily request count and mean spend, titles and hours."""
    tables = Tables(monitors.create_monitor_session(spark), data_dir)
    return monitors.daily_segments(
        _read_request_stream(tables), tables.model(), resolve_output_folder(spark, out)
    ).catch_up()


def stream_current_segment(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update each customer's current segment from their latest accepted request."""
    tables = Tables(spark, data_dir)
    return customers.current_segments(
        _read_request_stream(tables), tables.model(), resolve_output_folder(spark, out)
    ).catch_up()


def stream_segment_usage(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Segment customers from the usage stream, using their first usage record and their profile."""
    tables = Tables(spark, data_dir)
    usage_stream = file_stream(spark, tables.path(USAGE_TABLE), USAGE_SCHEMA)
    job = customers.segments_from_usage(
        usage_stream,
        tables.read(PROFILES_TABLE),
        tables.model(),
        resolve_output_folder(spark, out),
    )
    return job.catch_up()
