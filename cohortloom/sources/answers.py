"""Scoring output: responses and quarantined requests, stored as two partitions of one table.

A single write produces both, so each payload is parsed once and the two outputs stay in sync.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortloom.operators.scoring import IS_ACCEPTED, SUPERVISED_SEGMENT
from cohortloom.schema import SEGMENT
from cohortloom.sources.files import write_parquet

OUTCOME = "outcome"


class ScoringResponses(NamedTuple):
    """Accepted requests with their segments, and rejected ones with `reason` and `missing_keys`."""

    responses: DataFrame
    quarantine: DataFrame

    @staticmethod
    def split(df: DataFrame) -> ScoringResponses:
        responses = df.filter(f"{OUTCOME} = 'responses'").drop(
            OUTCOME, "verdict", "missing_keys"
        )
        quarantine = df.filter(f"{OUTCOME} = 'quarantine'").drop(
            OUTCOME, SEGMENT, SUPERVISED_SEGMENT
        )
        return ScoringResponses(
            responses, quarantine.withColumnRenamed("verdict", "reason")
        )


def with_outcome(scored_df: DataFrame) -> DataFrame:
    """Add the `outcome` partition column to the output of `build_responses`."""
    return scored_df.selectExpr(
        "*", f"if({IS_ACCEPTED}, 'responses', 'quarantine') AS {OUTCOME}"
    )


def write_responses(scored_df: DataFrame, folder: str) -> ScoringResponses:
    """Overwrite the scoring output in `folder` and return it as read back from storage."""
    return ScoringResponses.split(
        write_parquet(with_outcome(scored_df), folder, partition_by=[OUTCOME])
    )
