"""Ward's hierarchical clustering (Ward, 1963) as a challenger model to K-Means.

Merging individual customers takes quadratic time, so Spark first aggregates them into micro-clusters.
These are merged by Ward's criterion, weighted by size, and Spark then labels every customer by
their micro-cluster. If the micro-clusters are lossless, the result is the exact Ward clustering.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.errors import NotEnoughDataError
from cohortloom.operators.microclusters import MicroClusters
from cohortloom.operators.points import Labelling, Points
from cohortloom.schema import SEGMENT


def fit_ward_labelling(micro_clusters: MicroClusters, k: int) -> Labelling:
    """Merge the micro-clusters into `k` segments and return the resulting labelling."""
    if len(micro_clusters.landmarks) < k:
        raise NotEnoughDataError(
            f"{k} segments need {k} customers that differ in their features"
        )
    return Labelling.by_nearest(
        micro_clusters.landmarks,
        _merge_clusters(micro_clusters.means, micro_clusters.sizes.copy(), k),
    )


def assign_ward_segments(
    points: Points, micro_clusters: MicroClusters, k: int
) -> DataFrame:
    """Return each customer's Ward segment and an `is_exact` flag for the clustering. No segment is empty."""
    if points.count < k:
        raise NotEnoughDataError(f"{k} segments need {k} customers")
    n_distinct = len(micro_clusters.landmarks)
    labelled_df = points.label(fit_ward_labelling(micro_clusters, min(k, n_distinct)))
    if n_distinct < k:
        labelled_df = _fill_empty_segments(
            labelled_df, points.key, range(n_distinct, k)
        )
    return labelled_df.withColumn("is_exact", F.lit(micro_clusters.is_lossless))


def _fill_empty_segments(
    labelled_df: DataFrame, key: str, empty_segments: range
) -> DataFrame:
    """Move one customer with duplicate features into each empty segment.

    Any duplicate is a valid choice, because merges of duplicates all tie at zero cost.
    """
    seen_segments, duplicate_keys = set(), []
    for customer_key, segment in labelled_df.orderBy(key).take(empty_segments.stop):
        if segment in seen_segments:
            duplicate_keys.append(customer_key)
        seen_segments.add(segment)
    segment_col = F.col(SEGMENT)
    for customer_key, segment in zip(duplicate_keys, empty_segments):
        segment_col = F.when(F.col(key) == customer_key, segment).otherwise(segment_col)
    return labelled_df.withColumn(SEGMENT, segment_col)


def _merge_clusters(means: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """Repeatedly merge the two clusters that least increase the sum of squares, until `k` remain.

    Each cluster caches its nearest neighbour by merge cost. A merged cluster is never nearer than both
    of its parts, so a merge only invalidates the clusters whose neighbour was one of those parts.
    """
    labels = np.arange(len(means))
    neighbours = np.zeros_like(labels)
    costs = np.zeros(len(means))
    is_active = np.ones(len(means), dtype=bool)
    stale_clusters = labels.copy()
    for _ in range(len(means) - k):
        for cluster in stale_clusters:
            deltas = means - means[cluster]
            merge_costs = (
                np.einsum("ij,ij->i", deltas, deltas)
                * sizes
                * sizes[cluster]
                / (sizes + sizes[cluster])
            )
            merge_costs[~is_active] = merge_costs[cluster] = np.inf
            neighbours[cluster], costs[cluster] = (
                merge_costs.argmin(),
                merge_costs.min(),
            )
        target = costs.argmin()
        source = neighbours[target]
        pair = [target, source]
        means[target], sizes[target] = (
            np.average(means[pair], axis=0, weights=sizes[pair]),
            sizes[pair].sum(),
        )
        labels[labels == source] = target
        is_active[source], costs[source] = False, np.inf
        stale_clusters = np.flatnonzero(
            is_active & ((neighbours == target) | (neighbours == source))
        )
    return np.unique(labels, return_inverse=True)[1]
