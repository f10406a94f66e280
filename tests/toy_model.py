"""A synthetic single-feature model and a scoring request builder for tests."""

import json
from datetime import UTC, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortloom.frames import create_small_dataframe
from cohortloom.operators.model import SegmentModel
from cohortloom.operators.scaling import Scaler
from cohortloom.schema import REQUEST_SCHEMA, SPEND

# Spend up to 50 is segment 0, and anything above is segment 1.
MODEL = SegmentModel(
    Scaler((SPEND,), (50.0,), (10.0,)),
    (0, 1),
    np.array([[-1.0], [1.0]]),
    np.array([[1.0], [0.0]]),
)


def requests(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a DataFrame of scoring requests from (request_id, day, customer_id, spend) tuples.

    `day` is a day in March 2025. If `spend` is omitted, its key is left out of the JSON payload.
    """
    records = (
        (
            request_id,
            datetime(2025, 3, day, 1, tzinfo=UTC),
            customer_id,
            json.dumps(dict(zip([SPEND], spend))),
        )
        for request_id, day, customer_id, *spend in rows
    )
    return create_small_dataframe(spark, records, REQUEST_SCHEMA)
