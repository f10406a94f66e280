"""Build the tables used to plot customers and centroids on 2D segment maps."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.frames import with_columns
from cohortloom.functions.geometry import dot
from cohortloom.functions.sql import double, quote
from cohortloom.operators.coercion import complete_rows
from cohortloom.operators.model import SegmentModel
from cohortloom.operators.pca import with_components
from cohortloom.operators.scaling import Scaler
from cohortloom.schema import (
    COMPONENTS,
    HOURS,
    INCOME,
    KEY,
    SEGMENT,
    SPEND,
    feature_columns,
)

CELL_WIDTH = 0.25


def get_default_axes(features: Sequence[str]) -> tuple[str, str]:
    """Return hours as x and income (or else spend) as y, falling back to the first features if these are missing."""
    x = next(name for name in (HOURS, *features) if name in features)
    y = next(
        name for name in (INCOME, SPEND, *features[1:], *features) if name in features
    )
    return x, y


def build_feature_map(
    customers_df: DataFrame,
    centroids_df: DataFrame,
    axes: tuple[str, str] | None = None,
    key: str = KEY,
) -> DataFrame:
    """Return customers and centroids with two features as `x` and `y`, dropping customers missing either value."""
    axes = axes or get_default_axes(feature_columns(customers_df))
    axis_exprs = [f"{quote(feature)} AS {axis}" for feature, axis in zip(axes, "xy")]
    return _union_customers_and_centroids(
        complete_rows(customers_df, axes), centroids_df, axis_exprs, key
    )


def build_component_map(
    customers_df: DataFrame, model: SegmentModel, key: str = KEY
) -> DataFrame:
    """Project customers with no missing features, and the model's centres, onto its two principal components."""
    projected_df = with_components(
        complete_rows(customers_df, model.features), model.scaler, model.loadings
    )
    scaled_columns = [quote(name) for name in model.features]
    centres_df = with_columns(
        model.centre_table(customers_df.sparkSession),
        {
            name: dot(scaled_columns, weights)
            for name, weights in zip(COMPONENTS, model.loadings)
        },
    )
    return _union_customers_and_centroids(projected_df, centres_df, COMPONENTS, key)


def build_published_component_map(customers_df: DataFrame, key: str = KEY) -> DataFrame:
    """Build the map from stored component columns when there is no model. The result is empty if they are missing."""
    missing_components = {
        name: double(None) for name in COMPONENTS if name not in customers_df.columns
    }
    complete_df = complete_rows(
        with_columns(customers_df, missing_components), COMPONENTS
    )
    return complete_df.selectExpr(
        "'customer' AS kind", quote(key), SEGMENT, *COMPONENTS
    )


def build_density_map(
    customers_df: DataFrame,
    scaler: Scaler,
    loadings: np.ndarray,
    cell_width: float = CELL_WIDTH,
) -> DataFrame:
    """Bin the component map into counts per segment and grid cell, so it stays small enough to plot at any scale."""
    projected_df = with_components(
        complete_rows(customers_df, scaler.features), scaler, loadings
    )
    cell_columns = (
        F.expr(f"floor({component} / {double(cell_width)}) AS cell_{axis}")
        for component, axis in zip(COMPONENTS, "xy")
    )
    return projected_df.groupBy(SEGMENT, *cell_columns).agg(
        F.count("*").alias("n_customers")
    )


def _union_customers_and_centroids(
    customers_df: DataFrame,
    centroids_df: DataFrame,
    axis_exprs: Sequence[str],
    key: str,
) -> DataFrame:
    customer_points_df = customers_df.selectExpr(
        "'customer' AS kind", quote(key), SEGMENT, *axis_exprs
    )
    centroid_points_df = centroids_df.selectExpr(
        "'centroid' AS kind", SEGMENT, *axis_exprs
    )
    return customer_points_df.unionByName(centroid_points_df, allowMissingColumns=True)
