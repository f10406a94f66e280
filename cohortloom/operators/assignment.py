"""Assign customers to the segments of a fitted model."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.frames import MAX_SEGMENTS, collect_bounded, with_columns
from cohortloom.functions.geometry import min_squared_distance, nearest_segment
from cohortloom.functions.sql import array, struct
from cohortloom.operators.model import SegmentModel
from cohortloom.schema import SEGMENT

SQUARED_DISTANCE = "squared_distance"


def with_nearest_centre(
    df: DataFrame, model: SegmentModel, output_col: str = SEGMENT
) -> DataFrame:
    """Add each row's nearest segment and its `squared_distance` to that centre in scaled space.

    Features must be in their original units and have no missing values. Does not shuffle or join.
    """
    scaled_cols = {
        f"_z{index}": expr for index, expr in enumerate(model.scaler.scaled_values())
    }
    assignment_cols = {
        output_col: nearest_segment(list(scaled_cols), model.segments, model.centres),
        SQUARED_DISTANCE: min_squared_distance(list(scaled_cols), model.centres),
    }
    return with_columns(with_columns(df, scaled_cols), assignment_cols).drop(
        *scaled_cols
    )


def with_segment(
    df: DataFrame, model: SegmentModel, output_col: str = SEGMENT
) -> DataFrame:
    """Add the segment of each row's nearest centre, breaking ties by the lowest segment id."""
    return with_nearest_centre(df, model, output_col).drop(SQUARED_DISTANCE)


def compute_segment_inertia(customers: DataFrame, model: SegmentModel) -> DataFrame:
    """Return the customer count and inertia of each segment, along with the total inertia."""
    segment_stats = array(
        struct(
            {
                SEGMENT: f"{segment}L",
                "n_customers": f"count_if({SEGMENT} = {segment}L)",
                "inertia": f"coalesce(sum(if({SEGMENT} = {segment}L, {SQUARED_DISTANCE}, 0)), 0)",
                "total_inertia": f"coalesce(sum({SQUARED_DISTANCE}), 0)",
            }
        )
        for segment in model.segments
    )
    return (
        with_nearest_centre(customers, model)
        .selectExpr(f"{segment_stats} AS figures")
        .selectExpr("inline(figures)")
    )


def recompute_centres(model: SegmentModel, labelled_df: DataFrame) -> SegmentModel:
    """Move each centre to the mean of its customers, who must have no missing values. Empty segments are unchanged."""
    mean_expr = array(f"avg({expr})" for expr in model.scaler.scaled_values())
    means = dict(
        collect_bounded(
            labelled_df.groupBy(SEGMENT).agg(F.expr(mean_expr)),
            MAX_SEGMENTS,
            "segments",
        )
    )
    centres = [
        means.get(segment, centre)
        for segment, centre in zip(model.segments, model.centres)
    ]
    return replace(model, centres=np.array(centres))
