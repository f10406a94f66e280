"""Streaming jobs that keep each customer's segment up to date.

One row per customer is too large for the state store, so state is kept in the output table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType

from cohortloom.operators.integration import (
    Sources,
    deduplicate_customers,
    with_line_number,
)
from cohortloom.operators.keys import deduplicate_by_key
from cohortloom.operators.model import SegmentModel
from cohortloom.operators.scoring import (
    REQUEST_ID,
    filter_accepted_requests,
    score_values,
)
from cohortloom.schema import KEY, LINE_NO, SEGMENT, struct_type
from cohortloom.sources.bucketed import write_buckets
from cohortloom.sources.keyed_table import KeyedTable
from cohortloom.streaming.job import StreamJob


def current_segments(
    requests: DataFrame, model: SegmentModel, folder: str
) -> StreamJob[DataFrame]:
    """Build a job that segments each customer by their latest accepted request, breaking ties by highest request ID."""
    accepted_df = filter_accepted_requests(
        requests.filter(f"{KEY} IS NOT NULL"), model.features
    )
    scored_df = score_values(accepted_df, model).select(
        KEY, REQUEST_ID, "requested_at", SEGMENT
    )
    table = KeyedTable(
        requests.sparkSession,
        f"{folder}/table",
        scored_df.schema,
        [KEY],
        ["requested_at", REQUEST_ID],
    )
    return StreamJob(
        scored_df.writeStream.foreachBatch(table.upsert), folder, table.read
    )


def segments_from_usage(
    usage: DataFrame, profiles: DataFrame, model: SegmentModel, folder: str
) -> StreamJob[DataFrame]:
    """Build a job that segments each customer by their profile and their usage row with the lowest `line_no`.

    Arrival order does not affect the result. Profiles are bucketed by key in `folder/profile_buckets`
    when the job is created, and each micro-batch reads only the buckets for its own customers. The
    batch is deduplicated to one row per customer before the join, so a hot key cannot skew the join.
    """
    unique_profiles = deduplicate_by_key(
        with_line_number(profiles), [KEY], [LINE_NO]
    ).drop(LINE_NO)
    profile_buckets = write_buckets(unique_profiles, KEY, f"{folder}/profile_buckets")
    schema = struct_type(id_cliente=LongType(), line_no=LongType(), segment=LongType())
    table = KeyedTable(
        usage.sparkSession, f"{folder}/table", schema, [KEY], [LINE_NO], keep_last=False
    )

    def score_and_upsert(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            score_values(
                deduplicate_customers(
                    Sources(batch_df, profile_buckets.rows_for(batch_df))
                ),
                model,
            ),
            batch_id,
        )

    return StreamJob(
        usage.writeStream.foreachBatch(score_and_upsert), folder, table.read
    )
