"""A fitted segmentation model: the parameters needed for scoring, whose size does not grow with the data."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from cohortloom.errors import ModelNotFoundError
from cohortloom.frames import (
    MAX_FEATURES,
    MAX_SEGMENTS,
    collect_bounded,
    create_small_dataframe,
)
from cohortloom.operators.cleaning import CleaningRule
from cohortloom.operators.forest import Forest
from cohortloom.operators.scaling import SCALER_SCHEMA, Scaler
from cohortloom.schema import SEGMENT, double_fields, struct_type

FEATURE_TABLE_SCHEMA = f"{SCALER_SCHEMA}, pc1_loading double, pc2_loading double"


def centre_schema(features: tuple[str, ...]) -> StructType:
    """Return the schema of a table with one centre per segment."""
    return struct_type(segment=LongType(), **double_fields(features))


def read_feature_table(features_df: DataFrame) -> tuple[Scaler, np.ndarray]:
    """Read the scaler and the component loadings from a table with `FEATURE_TABLE_SCHEMA`."""
    rows = sorted(
        collect_bounded(features_df, MAX_FEATURES, "features"),
        key=lambda row: row.feature_pos,
    )
    if not rows:
        raise ModelNotFoundError("no model: its scaler has no features")
    scaler = Scaler(
        *zip(*((row.feature, row.mean_value, row.scale_value) for row in rows))
    )
    return scaler, np.array([(row.pc1_loading, row.pc2_loading) for row in rows]).T


@dataclass(frozen=True)
class SegmentModel:
    """A fitted model. Centres are scaled and in ascending segment order; loadings have one row per component.

    `forest` cross-checks segment assignments, and `rules` reapply the training-time cleaning; both are optional.
    """

    scaler: Scaler
    segments: tuple[int, ...]
    centres: np.ndarray
    loadings: np.ndarray
    forest: Forest | None = None
    rules: dict[str, CleaningRule] | None = None

    @staticmethod
    def from_tables(features_df: DataFrame, centres_df: DataFrame) -> SegmentModel:
        """Build a model from its feature and centre tables. Features are matched by name, regardless of row order."""
        scaler, loadings = read_feature_table(features_df)
        if missing_features := [
            name for name in scaler.features if name not in centres_df.columns
        ]:
            raise ModelNotFoundError(
                f"no model: its centres lack {', '.join(missing_features)}"
            )
        rows = sorted(
            collect_bounded(centres_df, MAX_SEGMENTS, "centres"),
            key=lambda row: row[SEGMENT],
        )
        if not rows:
            raise ModelNotFoundError("no model: it has no centres")
        centres = np.array([[row[name] for name in scaler.features] for row in rows])
        return SegmentModel(
            scaler, tuple(row[SEGMENT] for row in rows), centres, loadings
        )

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    def feature_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its position, mean, scale and component loadings."""
        rows = (
            (*row, *weights)
            for row, weights in zip(self.scaler.rows(), self.loadings.T.tolist())
        )
        return create_small_dataframe(spark, rows, FEATURE_TABLE_SCHEMA)

    def centre_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per segment with its centre in scaled units."""
        rows = (
            (segment, *centre)
            for segment, centre in zip(self.segments, self.centres.tolist())
        )
        return create_small_dataframe(spark, rows, centre_schema(self.features))

    def centroids(self, spark: SparkSession) -> DataFrame:
        """Return one row per segment with its centre in original units, representing its typical customer."""
        return self.scaler.restore(self.centre_table(spark))
