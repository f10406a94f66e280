"""Estimate every customer's Euclidean silhouette in time linear in the number of customers.

The silhouette needs each customer's mean distance to each segment, which naively requires all
pairwise distances. MLlib avoids that by using squared distances, and so reports a different, higher score.

Here each segment is partitioned into compact cells: first by nearest pivot, then into shells by
distance from the pivot, which isolates duplicates and extreme outliers in their own cells. A cell's
moments give the exact mean and variance of the squared distance from any point to its members, and
the mean distance is estimated by modelling the squared distance as gamma-distributed. Every customer
is both scored and used as a reference point, and the mean score is typically within 0.001 of the
all-pairs value. The method is the same at every data size; more pivots per segment improve accuracy
at a proportional cost.

Only the nearest other segment affects a score. Segment-level moments give lower and upper bounds on
each mean distance, so segments that cannot be the nearest are pruned without evaluating their cells.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame

from cohortloom.frames import segment_counts, create_small_dataframe, with_columns
from cohortloom.functions.sql import index_in
from cohortloom.operators.points import (
    PointBatch,
    Labelling,
    Points,
    augment_points,
    nearest_centre_indices,
    augment_query_points,
)
from cohortloom.operators.profiling import ALL_CUSTOMERS_LABEL
from cohortloom.schema import KEY, SEGMENT

# Pivots per segment. Errors average out over all customers, but less so within a small segment.
PIVOTS_FOR_OVERALL_SCORE = 10
PIVOTS_FOR_SEGMENT_SCORES = 24

# Shell boundaries, as distances from the pivot in standard deviations.
SHELL_RADII = 2.0 ** np.arange(-5, 13)
N_SHELLS = len(SHELL_RADII) + 1

# Mean distances below this are floating-point error between identical points.
DISTANCE_EPSILON = 1e-6
# Rounding tolerance for comparing bounds, since distances to cells use single precision.
BOUND_MARGIN = 1.001

# Blocks limit how many points' terms are in memory at once; matmul chunks are sized to fit the CPU cache.
POINTS_PER_BLOCK = 2_500
POINTS_PER_MATMUL = 128


@dataclass(frozen=True)
class Silhouette:
    """Per-segment sizes and silhouette score sums for one labelling."""

    sizes: np.ndarray
    sums: np.ndarray

    @property
    def mean(self) -> float:
        return float(self.sums.sum() / self.sizes.sum())


@dataclass(frozen=True)
class _CellMoments:
    """The IDs, member counts and moments of non-empty cells, with one column per cell.

    A squared distance is the dot product of `augment_query_points(x)` and `augment_points(y)`, which is
    linear in the augmented member. Its mean therefore needs only the members' mean, `first`, and its
    variance only their covariance matrix, `second`. That matrix is stored as its upper triangle, with
    the off-diagonal entries doubled.
    """

    numbers: np.ndarray
    counts: np.ndarray
    first: np.ndarray
    second: np.ndarray

    @staticmethod
    def from_products(
        cell_ids: np.ndarray, products: np.ndarray, width: int
    ) -> _CellMoments:
        """Build moments from summed outer products.

        An augmented point starts with 1, so each cell's products start with the count and the linear sums.
        """
        rows, columns = np.triu_indices(width)
        non_empty = products[:, 0] > 0
        means = products[non_empty] / products[non_empty, :1]
        first = means[:, :width]
        covariance = (means - first[:, rows] * first[:, columns]) * np.where(
            rows == columns, 1, 2
        )
        return _CellMoments(
            cell_ids[non_empty],
            products[non_empty, 0],
            first.T.copy(),
            covariance.T.copy(),
        )

    def moments(
        self, terms: np.ndarray, row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean and variance of the squared distance from each selected point to each cell."""
        mean, variance = np.empty((2, len(row_indices), len(self.numbers)))
        for start in range(0, len(row_indices), POINTS_PER_MATMUL):
            chunk = slice(start, start + POINTS_PER_MATMUL)
            chunk_terms = terms.take(row_indices[chunk], axis=0)
            np.matmul(chunk_terms[:, : len(self.first)], self.first, out=mean[chunk])
            np.matmul(
                chunk_terms[:, len(self.first) :], self.second, out=variance[chunk]
            )
        return mean, variance

    def distance_sums(
        self,
        terms: np.ndarray,
        row_indices: np.ndarray,
        cell_ids: np.ndarray | None = None,
    ) -> np.ndarray:
        """Estimate the sum of each selected point's distances to all members.

        Pass `cell_ids` when the points are themselves members. A point's distance to itself is known
        to be 0, so the point is excluded from the moments of its own cell.
        """
        mean, variance = self.moments(terms, row_indices)
        distances = _estimate_mean_distance(mean, variance)
        if cell_ids is not None:
            cell_indices = np.searchsorted(self.numbers, cell_ids[row_indices])
            own_cell = (np.arange(len(row_indices)), cell_indices)
            counts = self.counts[cell_indices]
            scale = counts / np.maximum(counts - 1, 1)
            mean_to_others = _estimate_mean_distance(
                scale * mean[own_cell],
                scale * (variance[own_cell] - (scale - 1) * mean[own_cell] ** 2),
            )
            distances[own_cell] = mean_to_others * (counts - 1) / counts
        return distances @ self.counts


@dataclass(frozen=True)
class _SegmentMoments:
    """Moments for one labelling: cell-level in `cells`, and segment-level (one cell per segment) in `wholes`."""

    cells: list[_CellMoments]
    wholes: _CellMoments

    @property
    def sizes(self) -> np.ndarray:
        return np.array([cells.counts.sum() for cells in self.cells])

    def contenders(self, terms: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return, per non-empty segment, a mask of the points for which it may be the nearest other segment.

        If the squared distance has mean m and variance v, the mean distance is at most sqrt(m) (Jensen)
        and at least sqrt(m^3 / (m^2 + v)) (Hoelder). The same bounds hold for the cell-based estimate.
        """
        mean, variance = (
            moment.T.copy()
            for moment in self.wholes.moments(terms, np.arange(len(terms)))
        )
        mean = mean.clip(min=DISTANCE_EPSILON**2)
        is_other = self.wholes.numbers[:, None] != labels
        lower_bound = mean / (1 + variance.clip(min=0) / mean**2)
        return is_other & (
            lower_bound <= BOUND_MARGIN * np.where(is_other, mean, np.inf).min(axis=0)
        )

    def score_sums(
        self, terms: np.ndarray, labels: np.ndarray, cell_ids: np.ndarray
    ) -> np.ndarray:
        """Sum (b - a) / max(a, b) per segment. The score is 0 for singleton segments and when a = b = 0."""
        sizes = self.sizes
        within = np.zeros(len(labels))
        between = np.full(len(labels), np.inf)
        for segment, is_candidate in zip(
            self.wholes.numbers, self.contenders(terms, labels)
        ):
            cells = self.cells[segment]
            members = np.flatnonzero(labels == segment)
            candidates = np.flatnonzero(is_candidate)
            within[members] = cells.distance_sums(terms, members, cell_ids) / max(
                sizes[segment] - 1, 1
            )
            between[candidates] = np.minimum(
                between[candidates],
                cells.distance_sums(terms, candidates) / sizes[segment],
            )
        denominator = np.maximum(within, between)
        is_defined = (
            (sizes[labels] > 1)
            & np.isfinite(denominator)
            & (denominator > DISTANCE_EPSILON)
        )
        scores = np.divide(
            between - within, denominator, out=np.zeros(len(labels)), where=is_defined
        )
        return np.bincount(labels, scores, len(sizes))


def _expand_quadratic_terms(x: np.ndarray) -> np.ndarray:
    """Return each augmented query point, followed by the upper triangle of its outer product with itself."""
    queries = augment_query_points(x)
    return np.hstack(
        [
            queries,
            *(queries[:, i, None] * queries[:, i:] for i in range(queries.shape[1])),
        ]
    )


def _estimate_mean_distance(mean: np.ndarray, variance: np.ndarray) -> np.ndarray:
    """Estimate the mean distance as the root mean squared distance, corrected for variance.

    With c = variance / mean^2, the correction factor for a gamma variable is approximately
    (1 + c/2 + c^2/8) ** -1/4. The moments need double precision; the factor does not.
    """
    mean = mean.astype(np.float32).clip(min=1e-14)
    c = (variance.astype(np.float32) / (mean * mean)).clip(0, 1e12)
    return np.sqrt(mean / np.sqrt(1 + c * (0.5 + 0.125 * c)))


def silhouettes(
    points: Points,
    labellings: Sequence[Labelling],
    seed: int = 29,
    pivots: int = PIVOTS_FOR_OVERALL_SCORE,
) -> list[Silhouette]:
    """Score several labellings of the same points in three shared passes, using `pivots` pivots per segment."""
    end_offsets = list(accumulate(labelling.n_segments for labelling in labellings))
    landmarks = points.landmarks(labellings, pivots, seed)
    pivots_by_labelling = [
        landmarks[start:end] for start, end in pairwise([0, *end_offsets])
    ]
    segment_moments = _compute_cell_moments(points, labellings, pivots_by_labelling)

    def score_batch(batch: PointBatch) -> np.ndarray:
        labels = np.array([labelling.of(batch) for labelling in labellings])
        cell_ids = _assign_cells(batch.x, labels, pivots_by_labelling)
        sums = np.zeros(end_offsets[-1])
        for start in range(0, len(batch.x), POINTS_PER_BLOCK):
            block = slice(start, start + POINTS_PER_BLOCK)
            terms, block_inputs = _expand_quadratic_terms(batch.x[block]), zip(
                segment_moments, labels[:, block], cell_ids[:, block]
            )
            sums += np.concatenate(
                [
                    moments.score_sums(terms, *assignments)
                    for moments, *assignments in block_inputs
                ]
            )
        return sums

    totals = np.split(points.total(score_batch, (end_offsets[-1],)), end_offsets[:-1])
    return [
        Silhouette(moments.sizes, sums)
        for moments, sums in zip(segment_moments, totals)
    ]


def silhouette_by_segment(
    scaled_df: DataFrame,
    features: Sequence[str],
    key: str = KEY,
    pivots: int = PIVOTS_FOR_SEGMENT_SCORES,
) -> DataFrame:
    """Return the mean silhouette of labelled customers, per segment and overall.

    `scaled_df` must have one row per customer, with standardized features. Scores are null if there
    is only one segment.
    """
    counts = segment_counts(scaled_df, SEGMENT)
    total = sum(counts.values())
    scores: list[float | None] = [None] * (len(counts) + 1)
    if len(counts) > 1:
        indexed_df = with_columns(scaled_df, {SEGMENT: index_in(counts, SEGMENT)})
        points = Points(indexed_df, features, total, key, carry=[SEGMENT])
        labelling = Labelling(
            len(counts), lambda batch: batch.columns[SEGMENT].to_numpy()
        )
        (result,) = silhouettes(points, [labelling], pivots=pivots)
        scores = [result.mean, *(result.sums / result.sizes).tolist()]
    rows = zip(
        [ALL_CUSTOMERS_LABEL, *map(str, counts)], [total, *counts.values()], scores
    )
    return create_small_dataframe(
        scaled_df.sparkSession,
        rows,
        "audience string, n_customers bigint, silhouette double",
    )


def _assign_cells(
    x: np.ndarray, labels: np.ndarray, pivots: list[list[np.ndarray]]
) -> np.ndarray:
    """Return each point's cell ID under each labelling. IDs are ordered by labelling, segment, pivot and shell."""
    cell_ids = np.zeros(labels.shape, np.int64)
    pivot_offset = 0
    for labelling_cell_ids, segment_labels, pivots_by_segment in zip(
        cell_ids, labels, pivots
    ):
        for segment, segment_pivots in enumerate(pivots_by_segment):
            if len(members := np.flatnonzero(segment_labels == segment)):
                member_points = x[members]
                pivot = nearest_centre_indices(member_points, segment_pivots)
                deltas = member_points - segment_pivots[pivot]
                shell = np.searchsorted(
                    SHELL_RADII, np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
                )
                labelling_cell_ids[members] = (pivot_offset + pivot) * N_SHELLS + shell
            pivot_offset += len(segment_pivots)
    return cell_ids


def _compute_cell_moments(
    points: Points, labellings: Sequence[Labelling], pivots: list[list[np.ndarray]]
) -> list[_SegmentMoments]:
    """Compute the moments of every cell of every labelling in one pass."""
    width = len(points.features) + 2
    end_offsets = list(
        accumulate(
            len(segment_pivots) * N_SHELLS
            for pivots_by_segment in pivots
            for segment_pivots in pivots_by_segment
        )
    )
    triu_indices = np.ravel_multi_index(np.triu_indices(width), (width, width))
    shape = (end_offsets[-1], len(triu_indices))

    def sum_products(batch: PointBatch) -> np.ndarray:
        products = np.zeros(shape)
        augmented = augment_points(batch.x)
        for cell_ids in _assign_cells(
            batch.x, np.array([labelling.of(batch) for labelling in labellings]), pivots
        ):
            sorted_points, (unique_ids, counts) = augmented[
                np.argsort(cell_ids)
            ], np.unique(cell_ids, return_counts=True)
            for cell_id, (start, end) in zip(
                unique_ids, pairwise([0, *counts.cumsum()])
            ):
                cell_points = sorted_points[start:end]
                products[cell_id] = (cell_points.T @ cell_points).take(triu_indices)
        return products

    products = points.total(sum_products, shape)
    ranges = pairwise([0, *end_offsets])
    segment_moments = []
    for labelling in labellings:
        cell_ids_by_segment = [
            np.arange(*next(ranges)) for _ in range(labelling.n_segments)
        ]
        cells = [
            _CellMoments.from_products(ids, products[ids], width)
            for ids in cell_ids_by_segment
        ]
        segment_products = np.array(
            [products[ids].sum(axis=0) for ids in cell_ids_by_segment]
        )
        segment_moments.append(
            _SegmentMoments(
                cells,
                _CellMoments.from_products(
                    np.arange(len(segment_products)), segment_products, width
                ),
            )
        )
    return segment_moments
