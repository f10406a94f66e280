"""Distributed passes over customer feature vectors, used by clustering and cluster validation.

Comparing each row with hundreds of centres is a matrix product, which NumPy computes far faster
than column expressions. Each task therefore reduces its batches to a few partial sums, which Spark
then combines. The size of a collected result never depends on the number of rows.

Converting rows to a matrix costs more than the arithmetic of most passes, so it is done only once.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

import cohortloom
from cohortloom.functions.sql import quote
from cohortloom.schema import KEY, SEGMENT

# Pickle task functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(cohortloom)

CACHE_BLOCK_SIZE = 1 << 16
MAX_UNSHUFFLED_SUMS = 1 << 18
SUMS_PER_SLICE = 1 << 10
MIN_POINTS_PER_TASK = 10_000
MAX_VALUES_PER_TASK = 1 << 24


@dataclass(frozen=True)
class PointBatch:
    """A batch of rows within a task: the feature matrix and the accompanying columns."""

    x: np.ndarray
    columns: pa.RecordBatch


@dataclass(frozen=True)
class Labelling:
    """An assignment of points to segments, numbered from 0."""

    n_segments: int
    of: Callable[[PointBatch], np.ndarray]

    @staticmethod
    def by_nearest(
        centres: np.ndarray, segments: np.ndarray | None = None
    ) -> Labelling:
        """Assign each point the segment of its nearest centre, which defaults to the centre's index."""
        labels = np.arange(len(centres)) if segments is None else segments
        return Labelling(
            int(labels.max()) + 1,
            lambda batch: labels[nearest_centre_indices(batch.x, centres)],
        )


SINGLE_SEGMENT_LABELLING = Labelling(
    1, lambda batch: np.zeros(len(batch.x), dtype=np.int64)
)


@dataclass(frozen=True)
class Points:
    """A table of `count` customers with standardized, non-null features and a unique key.

    `frame` is read several times and must have a deterministic row order, so it should be a
    projection of a stored table. The `carry` columns are passed to tasks along with the features.
    Sampling landmarks with `seed` reuses the same matrices as the sums; any other seed rereads `frame`.
    """

    frame: DataFrame
    features: Sequence[str]
    count: int
    key: str = KEY
    carry: Sequence[str] = ()
    seed: int = 29

    def _select(self, *extra_exprs: str) -> DataFrame:
        """Select the features, followed by the `carry` columns and `extra_exprs`.

        Features are aliased by position because `mapInArrow` misreads names that contain dots.
        """
        feature_exprs = (
            f"{quote(name)} AS _x{index}" for index, name in enumerate(self.features)
        )
        return self.frame.selectExpr(
            *feature_exprs, *map(quote, self.carry), *extra_exprs
        )

    @cached_property
    def _matrices(self) -> RDD:
        """The fields of every `PointBatch`, partitioned round-robin so each pass runs in full waves of tasks."""
        n_features = len(self.features)
        carry_cols = [*self.carry, "_draw"]
        n_cores = self.frame.sparkSession.sparkContext.defaultParallelism
        n_waves = self.count * n_features // (n_cores * MAX_VALUES_PER_TASK) + 1
        n_tasks = min(n_waves * n_cores, self.count // MIN_POINTS_PER_TASK + 1)

        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for index, batch in enumerate(
                _to_numpy_batches(batches, n_features), TaskContext.get().partitionId()
            ):
                fields = pickle.dumps((batch.x, batch.columns.select(carry_cols)))
                yield pa.record_batch(
                    {
                        "task": pa.array([index % n_tasks], pa.int32()),
                        "fields": [fields],
                    }
                )

        sample_hash_expr = (
            f"CAST(xxhash64({self.seed}L, {quote(self.key)}) AS DOUBLE) AS _draw"
        )
        serialized_df = self._select(sample_hash_expr).mapInArrow(
            serialize_partition, "task int, fields binary"
        )
        return serialized_df.repartitionById(n_tasks, "task").rdd.map(
            lambda row: pickle.loads(row.fields)
        )

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Persist the matrices until the outermost `cached` block exits. Lost partitions are recomputed."""
        if self._matrices.is_cached:
            yield
            return
        try:
            self._matrices.persist(StorageLevel.MEMORY_AND_DISK).count()
            yield
        finally:
            self._matrices.unpersist()

    def total(
        self, batch_fn: Callable[[PointBatch], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Apply `batch_fn` to every batch and sum the resulting arrays, which have a fixed `shape`.

        Partial sums are combined in a shuffle only when there are enough of them to justify one.
        """

        def sum_partition(
            matrices: Iterator[tuple],
        ) -> Iterator[tuple[int, np.ndarray]]:
            sums = np.zeros(math.prod(shape))
            for batch in starmap(PointBatch, matrices):
                sums += batch_fn(batch).ravel()
            for start in range(0, len(sums), SUMS_PER_SLICE):
                yield start // SUMS_PER_SLICE, sums[start : start + SUMS_PER_SLICE]

        slices_rdd = self._matrices.mapPartitions(sum_partition)
        totals = np.zeros(math.prod(shape))
        if (slices_rdd.getNumPartitions() - 1) * len(totals) > MAX_UNSHUFFLED_SUMS:
            slices_rdd = slices_rdd.reduceByKey(operator.add, partitionFunc=int)
        for slice_index, sums in slices_rdd.collect():
            totals[
                slice_index * SUMS_PER_SLICE : (slice_index + 1) * SUMS_PER_SLICE
            ] += sums
        return totals.reshape(shape)

    def landmarks(
        self, labellings: Sequence[Labelling], per_segment: int, seed: int
    ) -> list[np.ndarray]:
        """Sample up to `per_segment` distinct points from every segment of every labelling.

        Sampling uses a hash of the key, so it does not depend on storage order or task retries. A
        point with many duplicates is more likely to be sampled, but appears at most once per sample.
        """
        n_groups = sum(labelling.n_segments for labelling in labellings)
        empty_sample = np.empty((0, 1 + len(self.features)))

        def merge_samples(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return _sample_distinct_points(np.vstack([left, right]), per_segment)

        def sample_partition(
            matrices: Iterator[tuple],
        ) -> Iterator[tuple[int, np.ndarray]]:
            samples = [empty_sample] * n_groups
            for batch in starmap(PointBatch, matrices):
                rows = np.column_stack(
                    [batch.columns["_draw"].to_numpy(), batch.x + 0.0]
                )
                samples = list(
                    map(
                        merge_samples,
                        samples,
                        (rows[mask] for mask in segment_masks(batch, labellings)),
                    )
                )
            return enumerate(samples)

        points = self if seed == self.seed else replace(self, seed=seed)
        sampled = (
            points._matrices.mapPartitions(sample_partition)
            .reduceByKey(merge_samples, partitionFunc=int)
            .collectAsMap()
        )
        return [
            np.ascontiguousarray(sampled[group][:, 1:]) for group in range(n_groups)
        ]

    def label(self, labelling: Labelling) -> DataFrame:
        """Return the key and assigned segment of every point."""
        n_features, key = len(self.features), self.key

        def label_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _to_numpy_batches(batches, n_features):
                yield pa.record_batch(
                    {key: batch.columns[key], SEGMENT: labelling.of(batch)}
                )

        schema = StructType([self.frame.schema[key]]).add(SEGMENT, LongType())
        return self._select(quote(key)).mapInArrow(label_partition, schema)


def _to_numpy_batches(
    batches: Iterator[pa.RecordBatch], n_features: int
) -> Iterator[PointBatch]:
    for batch in batches:
        if batch.num_rows:
            yield PointBatch(
                np.column_stack(
                    [column.to_numpy() for column in batch.columns[:n_features]]
                ),
                batch,
            )


def _sample_distinct_points(rows: np.ndarray, sample_size: int) -> np.ndarray:
    """Deduplicate `[hash, *point]` rows by point and return up to `sample_size` with the lowest hashes."""
    first_seen: dict[bytes, int] = {}
    for index in np.argsort(rows[:, 0]):
        first_seen.setdefault(rows[index, 1:].tobytes(), index)
        if len(first_seen) == sample_size:
            break
    return rows[list(first_seen.values())]


def segment_masks(
    batch: PointBatch, labellings: Sequence[Labelling]
) -> Iterator[np.ndarray]:
    """Yield a boolean row mask for each segment of each labelling, in order."""
    for labelling in labellings:
        yield from labelling.of(batch) == np.arange(labelling.n_segments)[:, None]


def split_row_blocks(x: np.ndarray, n_targets: int) -> list[np.ndarray]:
    """Split `x` into row blocks whose distances to `n_targets` points fit in the CPU cache."""
    block_size = max(64, CACHE_BLOCK_SIZE // n_targets)
    return [x[start : start + block_size] for start in range(0, len(x), block_size)]


def nearest_centre_indices(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centre, breaking ties by lowest index."""
    half_norms = (centres**2).sum(axis=1) / 2
    return np.concatenate(
        [
            (half_norms - block @ centres.T).argmin(axis=1)
            for block in split_row_blocks(x, len(centres))
        ]
    )


def augment_points(x: np.ndarray) -> np.ndarray:
    """Map each point to `[1, x, |x|^2]`, so summing over a group gives its count, sum and sum of squares."""
    return np.column_stack([np.ones(len(x)), x, np.einsum("ij,ij->i", x, x)])


def augment_query_points(x: np.ndarray) -> np.ndarray:
    """Map each point to `[|x|^2, -2x, 1]`, whose dot product with `augment_points(y)` is `|x - y|^2`."""
    return np.column_stack([np.einsum("ij,ij->i", x, x), -2 * x, np.ones(len(x))])


def sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of `values` by group."""
    if n_groups <= values.shape[1]:
        return (groups == np.arange(n_groups)[:, None]).astype(float) @ values
    return np.column_stack(
        [np.bincount(groups, column, n_groups) for column in values.T]
    )
