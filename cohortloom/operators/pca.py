"""Two-component PCA used to plot the segment map."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from cohortloom.frames import (
    collect_bounded,
    create_small_dataframe,
    unpivot_features,
    with_columns,
)
from cohortloom.functions.geometry import dot
from cohortloom.functions.sql import array, quote
from cohortloom.operators.scaling import Scaler
from cohortloom.schema import COMPONENTS, double_fields, struct_type

LOADING_TIE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PrincipalComponents:
    """Unit-norm loadings, one row per component, and each component's explained variance ratio."""

    loadings: np.ndarray
    variance_ratios: np.ndarray


def fit_components(
    scaled_df: DataFrame, features: Sequence[str]
) -> PrincipalComponents:
    """Compute the scatter matrix of standardized features in one pass, and take its top eigenvectors.

    Each component's sign is set so that its largest absolute loading is positive, which makes runs comparable.
    """
    n_features = len(features)
    aliased_columns = [
        f"{quote(name)} AS _x{index}" for index, name in enumerate(features)
    ]
    product_sums = array(f"sum(value * _x{index})" for index in range(n_features))
    scatter_df = (
        unpivot_features(scaled_df, features, *aliased_columns)
        .groupBy("position")
        .agg(F.expr(product_sums))
    )

    scatter = np.zeros((max(n_features, len(COMPONENTS)),) * 2)
    for position, sums in collect_bounded(scatter_df, n_features, "features"):
        scatter[position, :n_features] = sums
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    top_indices = np.argsort(-eigenvalues, kind="stable")[: len(COMPONENTS)]
    loadings = np.array(
        [_normalize_sign(eigenvectors[:n_features, index]) for index in top_indices]
    )
    return PrincipalComponents(
        loadings, eigenvalues[top_indices].clip(min=0) / (np.trace(scatter) or 1.0)
    )


def _normalize_sign(vector: np.ndarray) -> np.ndarray:
    max_abs_index = np.argmax(
        np.abs(vector) >= np.abs(vector).max() - LOADING_TIE_TOLERANCE
    )
    return (vector if vector[max_abs_index] >= 0 else -vector) + 0.0


def with_components(df: DataFrame, scaler: Scaler, loadings: np.ndarray) -> DataFrame:
    """Append `pc1` and `pc2` to rows whose features are in original units."""
    scaled_exprs = scaler.scaled_values()
    return with_columns(
        df,
        {
            name: dot(scaled_exprs, weights)
            for name, weights in zip(COMPONENTS, loadings)
        },
    )


def build_explained_variance_table(
    spark: SparkSession, components: PrincipalComponents, features: Sequence[str]
) -> DataFrame:
    """Return one row per component with its individual, cumulative and total explained variance ratios and loadings."""
    ratios = components.variance_ratios
    component_stats = np.column_stack(
        [
            ratios.round(4),
            ratios.cumsum().round(4),
            np.full(len(ratios), ratios.sum()),
            components.loadings.round(6) + 0.0,
        ]
    )
    column_names = ["variance_ratio", "cumulative_ratio", "total_ratio", *features]
    return create_small_dataframe(
        spark,
        (
            (component_number, *row)
            for component_number, row in enumerate(component_stats.tolist(), start=1)
        ),
        struct_type(component=IntegerType(), **double_fields(column_names)),
    )
