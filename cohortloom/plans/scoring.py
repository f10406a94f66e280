"""Batch jobs that validate and score requests."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, TimestampType

from cohortloom.operators.model import SegmentModel
from cohortloom.operators.scoring import (
    IS_ACCEPTED,
    REQUEST_ID,
    filter_accepted_requests,
    build_responses,
    deduplicate_requests,
    parse_requests,
    score_values,
)
from cohortloom.plans.ingest import Locations
from cohortloom.plans.training import TrainingSettings, train
from cohortloom.schema import struct_type
from cohortloom.sources.answers import ScoringResponses, write_responses
from cohortloom.sources.files import write_parquet
from cohortloom.sources.model_store import load_model
from cohortloom.sources.numbered import NumberedPartitions
from cohortloom.sources.published import RunFolder

RESULTS_SCHEMA = struct_type(
    request_id=LongType(),
    requested_at=TimestampType(),
    id_cliente=LongType(),
    segment=LongType(),
    load_no=IntegerType(),
)


def score_requests(
    requests: DataFrame, model: SegmentModel, folder: str, clean: bool = False
) -> ScoringResponses:
    """Score requests and write the responses and rejected requests to `folder/answers`."""
    return write_responses(build_responses(requests, model, clean), f"{folder}/answers")


def validate_requests(
    requests: DataFrame, features: Sequence[str], folder: str
) -> DataFrame:
    """Validate every request without scoring it, and return the validation results.

    Results are written to `folder/verdicts`, and rejected requests with their payloads to
    `folder/rejected`. Each payload is parsed once, and only rejected payloads are stored.
    """
    validated_df = parse_requests(requests, features).selectExpr(
        REQUEST_ID,
        "verdict",
        "missing_keys",
        f"if({IS_ACCEPTED}, NULL, payload) AS payload",
    )
    results_df = write_parquet(validated_df, f"{folder}/verdicts")
    write_parquet(results_df.filter(f"NOT {IS_ACCEPTED}"), f"{folder}/rejected")
    return results_df.drop("payload")


def merge_scores(
    requests: DataFrame,
    model: SegmentModel,
    folder: str,
    load_no: int,
    clean: bool = False,
) -> DataFrame:
    """Append scores for accepted requests not yet in the results table at `folder`, and return the table.

    The merge is insert-only. Retry an interrupted load with the same `load_no`;
    rerunning a committed load is a no-op. Concurrent loads are not supported.
    """
    partitions = NumberedPartitions(requests.sparkSession, folder, "load_no")
    if not partitions.is_committed(load_no):
        scored_df = score_values(
            filter_accepted_requests(requests, model.features), model, clean
        )
        deduplicated_df = deduplicate_requests(
            scored_df.select(RESULTS_SCHEMA.names[:-1])
        )
        existing_ids = partitions.read(RESULTS_SCHEMA).select(REQUEST_ID)
        write_parquet(
            deduplicated_df.join(existing_ids, REQUEST_ID, "left_anti"),
            partitions.path(load_no),
        )
    return partitions.read(RESULTS_SCHEMA)


class TrainAndScoreResult(NamedTuple):
    """The newly segmented customers, the reloaded model and its scoring responses."""

    customers: DataFrame
    model: SegmentModel
    answers: ScoringResponses


def train_then_score(
    spark: SparkSession,
    locations: Locations,
    requests: DataFrame,
    run: RunFolder,
    settings: TrainingSettings = TrainingSettings(),
) -> TrainAndScoreResult:
    """Train and publish, then score pending requests with the published model.

    If training fails, the error propagates and nothing is scored; there is no fallback to a previous model.
    """
    segmentation = train(spark, locations, run, settings)
    model = load_model(spark, run.model)
    return TrainAndScoreResult(
        segmentation.customers, model, score_requests(requests, model, run.root)
    )
