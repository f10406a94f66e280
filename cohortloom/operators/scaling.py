"""Feature standardization, so that no feature dominates a distance because of its units."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.frames import (
    collect_bounded,
    create_small_dataframe,
    unpivot_features,
    with_columns,
)
from cohortloom.functions.sql import double, quote

SCALER_SCHEMA = "feature string, feature_pos int, mean_value double, scale_value double"


@dataclass(frozen=True)
class Scaler:
    """The mean and standard deviation of each feature, in feature order."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def scaled_values(self) -> list[str]:
        """Return one SQL expression per feature that converts it from original units to a z-score."""
        return [
            f"(({quote(name)} - {double(mean)}) / {double(scale)})"
            for name, mean, scale in zip(self.features, self.means, self.scales)
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the features with their z-scores."""
        return with_columns(df, dict(zip(self.features, self.scaled_values())))

    def restore(self, df: DataFrame) -> DataFrame:
        """Convert z-scores back to original units."""
        inverse_exprs = {
            name: f"{quote(name)} * {double(scale)} + {double(mean)}"
            for name, mean, scale in zip(self.features, self.means, self.scales)
        }
        return with_columns(df, inverse_exprs)

    def rows(self) -> list[tuple[str, int, float, float]]:
        """Return the scaler's parameters as rows matching `SCALER_SCHEMA`."""
        return list(
            zip(
                self.features, range(1, len(self.features) + 1), self.means, self.scales
            )
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(spark, self.rows(), SCALER_SCHEMA)


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Compute each feature's mean and population standard deviation in one pass.

    A constant feature is detected by comparing its minimum and maximum, since its computed standard
    deviation may not be exactly 0. It uses its value as the mean and 1 as the scale, so it
    standardizes to exactly 0.
    """
    moments_df = (
        unpivot_features(df, features)
        .groupBy("position")
        .agg(
            F.expr("if(min(value) < max(value), avg(value), min(value))"),
            F.expr("if(min(value) < max(value), stddev_pop(value), 1.0D)"),
        )
    )
    means = [0.0] * len(features)
    scales = [1.0] * len(features)
    for position, mean, stddev in collect_bounded(
        moments_df, len(features), "features"
    ):
        means[position], scales[position] = mean or 0.0, stddev or 1.0
    return Scaler(tuple(features), tuple(means), tuple(scales))
