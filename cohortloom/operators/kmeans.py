"""K-Means with multiple initializations and values of K, all sharing the same passes over the data.

MLlib's K-Means takes one K and one initialization per fit, and cannot warm-start from stored centres.
Ten initializations for seven values of K would cost it about two thousand passes. Here each run first
converges on the micro-clusters, which needs no pass, and Lloyd's iterations over all customers then
update all runs together, each until it converges. A sweep takes as many passes as its slowest run.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType

from cohortloom.errors import NotEnoughDataError
from cohortloom.frames import create_small_dataframe
from cohortloom.operators.microclusters import MicroClusters
from cohortloom.operators.points import (
    Points,
    sum_by_group,
    augment_points,
    nearest_centre_indices,
    augment_query_points,
    split_row_blocks,
)
from cohortloom.operators.scaling import Scaler
from cohortloom.schema import double_fields, struct_type

SEEDING_CANDIDATES = 4
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class KMeansSettings:
    """K-Means settings. A fit has converged when the total squared centre shift is at most `tolerance`."""

    seed: int = 29
    starts: int = 10
    max_iterations: int = 300
    tolerance: float = 1e-4


@dataclass(frozen=True)
class Clustering:
    """Cluster centres, with the count, inertia and mean of the points assigned to each."""

    centres: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray
    means: np.ndarray

    @staticmethod
    def from_sums(centres: np.ndarray, sums: np.ndarray) -> Clustering:
        """Build a clustering from per-cluster sums of augmented points. An empty cluster's mean is its centre."""
        sizes = sums[:, :1]
        means = np.divide(sums[:, 1:-1], sizes, out=centres.copy(), where=sizes > 0)
        inertias = (augment_query_points(centres) * sums).sum(axis=1)
        inertias[inertias < ROUNDING_TOLERANCE * sums[:, -1]] = 0.0
        return Clustering(centres, sizes.ravel().astype(np.int64), inertias, means)

    @property
    def k(self) -> int:
        return len(self.centres)

    @property
    def inertia(self) -> float:
        return float(self.inertias.sum())

    @property
    def movement(self) -> float:
        """The total squared centre shift that the next iteration would produce."""
        return float(((self.means - self.centres) ** 2).sum())

    def ordered_by(self, feature_index: int) -> Clustering:
        """Renumber the segments in ascending order of one feature, so that segment IDs are stable across runs."""
        order = np.argsort(self.centres[:, feature_index], kind="stable")
        return Clustering(
            self.centres[order],
            self.sizes[order],
            self.inertias[order],
            self.means[order],
        )

    def to_frame(
        self, spark: SparkSession, scaler: Scaler, segments: Iterable[int]
    ) -> DataFrame:
        """Return one row per segment with `n_customers`, `inertia` and the centre in original units."""
        segment_stats = zip(
            segments, self.sizes.tolist(), self.inertias.tolist(), self.centres.tolist()
        )
        schema = struct_type(
            segment=LongType(),
            n_customers=LongType(),
            inertia=DoubleType(),
            **double_fields(scaler.features),
        )
        return scaler.restore(
            create_small_dataframe(
                spark, ((*row, *centre) for *row, centre in segment_stats), schema
            )
        )


def evaluate_centres(
    points: Points, centre_sets: Sequence[np.ndarray]
) -> list[Clustering]:
    """Assign every customer to the nearest centre of each set in a single pass. Ties go to the lowest index.

    The distance matrix has one row per centre, so the minimum is vectorized along whole rows
    for consecutive sets of the same size.
    """
    centres = np.vstack(centre_sets)
    end_offsets = np.cumsum([len(centre_set) for centre_set in centre_sets])
    half_squared_norms = (centres**2).sum(axis=1, keepdims=True) / 2
    size_groups = [(len(list(group)), k) for k, group in groupby(centre_sets, len)]

    def compute_cluster_sums(x: np.ndarray) -> np.ndarray:
        distances, offset = centres @ x.T, 0
        np.subtract(half_squared_norms, distances, out=distances)
        for n_sets, k in size_groups:
            group_distances = distances[offset : offset + n_sets * k].reshape(
                n_sets, k, len(x)
            )
            is_member = group_distances == group_distances.min(axis=1, keepdims=True)
            if np.count_nonzero(is_member) > n_sets * len(x):
                is_member &= is_member.cumsum(axis=1) == 1
            # Overwrite the distances with the membership mask in place, so the block stays in the CPU cache.
            group_distances[:], offset = is_member, offset + n_sets * k
        return distances @ augment_points(x)

    shape = (len(centres), len(points.features) + 2)
    sums = points.total(
        lambda batch: sum(
            map(compute_cluster_sums, split_row_blocks(batch.x, sum(shape)))
        ),
        shape,
    )
    return list(
        map(Clustering.from_sums, centre_sets, np.split(sums, end_offsets[:-1]))
    )


def fit_each_k(
    points: Points,
    micro_clusters: MicroClusters,
    k_values: Sequence[int],
    settings: KMeansSettings,
) -> list[Clustering]:
    """Return the fit with the lowest final inertia for each K, in the order of `k_values`."""
    with points.cached():
        fits = evaluate_centres(
            points,
            [
                initial_centres
                for k in k_values
                for initial_centres in _distinct_starts(micro_clusters, k, settings)
            ],
        )
        for _ in range(1, settings.max_iterations):
            updates = [
                (fit, _update_centres(fit, micro_clusters.landmarks)) for fit in fits
            ]
            unconverged = {
                index: centres
                for index, (fit, centres) in enumerate(updates)
                if ((centres - fit.centres) ** 2).sum() > settings.tolerance
            }
            if not unconverged:
                break
            for index, fit in zip(
                unconverged, evaluate_centres(points, list(unconverged.values()))
            ):
                fits[index] = fit
    return [
        min((fit for fit in fits if fit.k == k), key=lambda fit: fit.inertia)
        for k in k_values
    ]


def fit_kmeans(
    points: Points, micro_clusters: MicroClusters, k: int, settings: KMeansSettings
) -> Clustering:
    """Fit `k` non-empty segments, keeping the best of `settings.starts` initializations."""
    if len(micro_clusters.landmarks) < k:
        raise NotEnoughDataError(
            f"{k} segments need {k} customers that differ in their features"
        )
    return fit_each_k(points, micro_clusters, [k], settings)[0]


def refit(
    points: Points, centres: np.ndarray, settings: KMeansSettings
) -> tuple[Clustering, int]:
    """Warm-start Lloyd's algorithm from `centres`; return the clustering and the iteration count.

    Centres keep their order, and the centre of an empty cluster is left unchanged.
    """
    with points.cached():
        (fit,) = evaluate_centres(points, [centres])
        iterations, centre_shift = 0, np.inf
        while (
            centre_shift > settings.tolerance and iterations < settings.max_iterations
        ):
            iterations, centre_shift = iterations + 1, fit.movement
            (fit,) = evaluate_centres(points, [fit.means])
    return fit, iterations


def _squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance from each row of `x` to each centre."""
    return ((x[:, None, :] - centres) ** 2).sum(axis=2)


def _update_centres(fit: Clustering, landmarks: np.ndarray) -> np.ndarray:
    """Return the cluster means, relocating each empty cluster to the landmark farthest from its nearest centre."""
    centres = fit.means.copy()
    for empty_index in np.flatnonzero(fit.sizes == 0):
        min_distances = _squared_distances(landmarks, centres).min(axis=1)
        if not np.isclose(min_distances.max(), 0):
            centres[empty_index] = landmarks[min_distances.argmax()]
    return centres


def _distinct_starts(
    micro_clusters: MicroClusters, k: int, settings: KMeansSettings
) -> list[np.ndarray]:
    """Run K-Means on the micro-clusters once per initialization, and deduplicate the resulting centre sets."""
    rng = np.random.default_rng([settings.seed, k])
    means = micro_clusters.means
    unique_centre_sets: dict[bytes, np.ndarray] = {}
    for _ in range(settings.starts):
        centres = _init_centres(means, micro_clusters.sizes, k, rng)
        for _ in range(settings.max_iterations):
            fit = Clustering.from_sums(
                centres,
                sum_by_group(
                    nearest_centre_indices(means, centres), micro_clusters.sums, k
                ),
            )
            centres = fit.means
            if not fit.movement:
                break
        centres = centres[np.lexsort(centres.T[::-1])]
        unique_centre_sets[centres.round(9).tobytes()] = centres
    return list(unique_centre_sets.values())


def _init_centres(
    x: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with weighted, greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    centre_indices = [rng.choice(len(x), p=weights / weights.sum())]
    min_distances = _squared_distances(x, x[centre_indices])[:, 0]
    while len(centre_indices) < k:
        sampling_weights = weights * min_distances if min_distances.any() else weights
        candidates = rng.choice(
            len(x), SEEDING_CANDIDATES, p=sampling_weights / sampling_weights.sum()
        )
        candidate_distances = np.minimum(
            min_distances[:, None], _squared_distances(x, x[candidates])
        )
        best = (weights @ candidate_distances).argmin()
        centre_indices.append(candidates[best])
        min_distances = candidate_distances[:, best]
    return x[centre_indices]
