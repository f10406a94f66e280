"""Summarize all customers as a fixed number of weighted micro-clusters.

Each micro-cluster stores a BIRCH clustering feature (Zhang et al., 1996): count, linear sum and squared sum.
The summary provides the initial centres for K-Means and the input to Ward's hierarchical clustering.
"""

from dataclasses import dataclass

import numpy as np

from cohortloom.errors import NotEnoughDataError
from cohortloom.operators.points import (
    SINGLE_SEGMENT_LABELLING,
    PointBatch,
    Points,
    sum_by_group,
    augment_points,
    nearest_centre_indices,
)

NUM_MICRO_CLUSTERS = 1_000


@dataclass(frozen=True)
class MicroClusters:
    """Customers grouped by nearest landmark; `sums` holds the sum of augmented points for each landmark.

    `is_lossless` is true if every customer's features exactly equal those of their landmark.
    """

    landmarks: np.ndarray
    sums: np.ndarray
    is_lossless: bool

    @property
    def sizes(self) -> np.ndarray:
        return self.sums[:, 0]

    @property
    def means(self) -> np.ndarray:
        return self.sums[:, 1:-1] / self.sums[:, :1]


def build_micro_clusters(
    points: Points, seed: int, size: int = NUM_MICRO_CLUSTERS
) -> MicroClusters:
    """Sample landmarks in one pass, then aggregate customers by nearest landmark in a second."""
    if not points.count:
        raise NotEnoughDataError("there are no customers to cluster")
    (landmarks,) = points.landmarks([SINGLE_SEGMENT_LABELLING], size, seed)

    def aggregate_batch(batch: PointBatch) -> np.ndarray:
        assignments = nearest_centre_indices(batch.x, landmarks)
        differs_from_landmark = (batch.x != landmarks[assignments]).any(axis=1)
        return sum_by_group(
            assignments,
            np.column_stack([augment_points(batch.x), differs_from_landmark]),
            len(landmarks),
        )

    totals = points.total(aggregate_batch, (len(landmarks), len(points.features) + 3))
    is_non_empty = totals[:, 0] > 0
    return MicroClusters(
        landmarks[is_non_empty],
        totals[is_non_empty, :-1],
        is_lossless=not totals[:, -1].any(),
    )
