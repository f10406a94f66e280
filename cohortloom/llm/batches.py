"""Helpers for applying a function to a text column on the executors, in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import cohortloom

SLICE_BYTES = 1 << 20

# Pickle this library by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(cohortloom)


def map_text_batches(
    df: DataFrame, batch_fn: Callable[[pa.Array], Iterable[Sequence]], schema_ddl: str
) -> DataFrame:
    """Replace the non-null `text` column with the columns in `schema_ddl`, computed by `batch_fn`.

    `batch_fn` receives about 1 MB of complete documents and returns one sequence per new column.
    """
    added_schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(added_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            result = batch.drop_columns(["text"])
            for field, values in zip(
                arrow_fields, batch_fn(batch["text"]), strict=True
            ):
                result = result.append_column(field, pa.array(values, field.type))
            yield result

    return df.mapInArrow(
        process_partition, StructType([*df.drop("text").schema, *added_schema])
    )


def make_batch_mapper(
    row_fn: Callable[[str], tuple],
) -> Callable[[pa.Array], Iterable[Sequence]]:
    """Wrap a function that maps one text to one row as a batch function for `map_text_batches`."""
    return lambda texts: zip(*map(row_fn, texts.to_pylist()), strict=True)


def lazy_per_task(factory: Callable[[], Any]) -> Callable[[], Any]:
    """Return a getter that lazily initializes a non-serializable object once per task."""
    cache = []

    def get_or_create() -> Any:
        if not cache:
            cache.append(factory())
        return cache[0]

    return get_or_create


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with at most `max_bytes` of `text`, excluding each slice's first row."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // max_bytes
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, length in zip(
            starts, np.diff(starts, append=batch.num_rows), strict=True
        ):
            yield batch.slice(start, length)


def get_text_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their n + 1 boundary offsets."""
    lengths = pc.binary_length(texts).to_numpy()
    return b"".join(texts.cast(pa.large_binary()).to_pylist()), np.cumulative_sum(
        lengths, include_initial=True
    )
