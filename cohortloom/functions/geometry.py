"""Distances and projections, unrolled into arithmetic expressions that support code generation."""

from collections.abc import Iterable, Sequence

from cohortloom.functions.sql import array, bigint_array, double


def dot(values: Sequence[str], weights: Iterable[float]) -> str:
    """Return the dot product of `values` and `weights`."""
    terms = (
        f"{value} * {double(weight)}"
        for value, weight in zip(values, weights, strict=True)
    )
    return f"({' + '.join(terms)})"


def squared_distance(values: Sequence[str], centroid: Iterable[float]) -> str:
    """Return the squared Euclidean distance from `values` to `centroid`."""
    terms = (
        f"pow({value} - {double(coord)}, 2.0D)"
        for value, coord in zip(values, centroid, strict=True)
    )
    return f"({' + '.join(terms)})"


def min_squared_distance(
    values: Sequence[str], centroids: Sequence[Iterable[float]]
) -> str:
    """Return the squared distance from `values` to the nearest centroid."""
    distances = [squared_distance(values, centroid) for centroid in centroids]
    return f"least({', '.join(distances)}, {double(float('inf'))})"


def nearest_segment(
    values: Sequence[str], segments: Iterable[int], centroids: Sequence[Iterable[float]]
) -> str:
    """Return the segment of the nearest centroid, choosing the first on ties.

    Each distance appears twice, so subexpression elimination computes it once in a separate method.
    A single method containing all of them would exceed the JIT size limit and run ten times slower.
    """
    distances = array(squared_distance(values, centroid) for centroid in centroids)
    position = f"array_position({distances}, {min_squared_distance(values, centroids)})"
    return f"get({bigint_array(segments)}, int({position}) - 1)"
