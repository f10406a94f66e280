"""Assign consecutive global row numbers without an unpartitioned window."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.frames import collect_bounded, create_small_dataframe
from cohortloom.llm.documents import row_hash, row_struct
from cohortloom.workspace import materialize

MAX_PARTITIONS = 2_000_000
# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
ROW_BITS = 33


def number_rows(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return each row as a `row` struct with a zero-based `row_no`, along with the total row count.

    Rows are ordered by `doc_id` (nulls first), then by row hash, so the numbering is independent of
    the input's physical layout. Identical rows get consecutive numbers, and a large run of them is
    split across tasks by input partition. The sorted rows are materialized once, which keeps the
    numbers stable across task retries.
    """
    sort_cols = ("doc_id", "content", "origin")
    keyed = docs.select(
        row_struct(),
        "doc_id",
        row_hash(docs).alias("content"),
        F.spark_partition_id().alias("origin"),
    )
    ordered = keyed.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    local_index = F.monotonically_increasing_id() % (1 << ROW_BITS)
    indexed = materialize(
        ordered.select(
            "row", F.spark_partition_id().alias("part"), local_index.alias("place")
        ),
        "numbered",
    )
    with_offsets, total = with_partition_offsets(indexed, F.lit(1))
    return (
        with_offsets.select(
            "row", (F.col("part_start") + F.col("place")).alias("row_no")
        ),
        total,
    )


def with_partition_offsets(
    materialized_df: DataFrame, size: Column
) -> tuple[DataFrame, int]:
    """Add `part_start`, the sum of `size` over all rows with a lower `part`, and also return the grand total.

    Only one value per partition is collected to the driver.
    """
    partition_totals = dict(
        sorted(
            collect_bounded(
                materialized_df.groupBy("part").agg(F.sum(size)),
                MAX_PARTITIONS,
                "partitions",
            )
        )
    )
    *offsets, total = accumulate(partition_totals.values(), initial=0)
    lookup = create_small_dataframe(
        materialized_df.sparkSession,
        zip(partition_totals, offsets, strict=True),
        "part int, part_start long",
    )
    return materialized_df.join(F.broadcast(lookup), "part"), total
