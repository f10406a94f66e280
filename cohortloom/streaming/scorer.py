"""Streaming request scoring that produces the same responses as the batch job."""

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.operators.model import SegmentModel
from cohortloom.operators.scoring import build_responses
from cohortloom.sources.answers import (
    OUTCOME,
    ScoringResponses,
    with_outcome,
    write_responses,
)
from cohortloom.sources.model_store import ModelRegistry
from cohortloom.sources.numbered import NumberedPartitions
from cohortloom.streaming.job import StreamJob


def score_stream(
    requests: DataFrame, model: SegmentModel, folder: str
) -> StreamJob[ScoringResponses]:
    """Append responses and rejected requests to `folder/answers`. The job is stateless."""
    spark = requests.sparkSession
    path = f"{folder}/answers"
    responses_df = with_outcome(build_responses(requests, model))
    writer = (
        responses_df.writeStream.format("parquet")
        .partitionBy(OUTCOME)
        .option("path", path)
    )
    return StreamJob(
        writer,
        folder,
        lambda: ScoringResponses.split(
            spark.read.schema(responses_df.schema).parquet(path)
        ),
    )


def score_with_latest_model(
    requests: DataFrame, registry: ModelRegistry, folder: str
) -> StreamJob[ScoringResponses]:
    """Score each micro-batch with the latest fully written model, and record its `model_version`.

    Writes are idempotent: a committed batch is skipped when it is replayed after a restart, so it is
    never rescored by a newer model.
    """
    batch_partitions = NumberedPartitions(
        requests.sparkSession, f"{folder}/answers", "batch"
    )
    load_model = lru_cache(maxsize=1)(registry.load)

    def score(df: DataFrame) -> DataFrame:
        version = registry.latest_version()
        return build_responses(df, load_model(version)).withColumn(
            "model_version", F.lit(version)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_partitions.is_committed(batch_id):
            write_responses(score(batch_df), batch_partitions.path(batch_id))

    schema = with_outcome(score(requests)).schema
    writer = requests.writeStream.foreachBatch(process_batch)
    return StreamJob(
        writer, folder, lambda: ScoringResponses.split(batch_partitions.read(schema))
    )
