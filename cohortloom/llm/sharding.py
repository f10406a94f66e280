"""Deterministically shuffle a corpus into shards balanced by row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.feistel import permute_index, integer_divide
from cohortloom.llm.numbering import number_rows


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based `shard` and a consecutive `slot` within it, replacing existing columns with those names.

    Rows are numbered in `doc_id` order, and a Feistel permutation keyed by `seed` maps each number
    to a position p. The shard is p mod `n_shards` and the slot is p div `n_shards`, so shard row
    counts differ by at most one, and the same rows and seed give the same result on any cluster.

    Rows with null ids or null text, and duplicate rows, each get their own slot. With fewer rows
    than shards, the last shards are empty. Only `doc_id` is required; other columns are passed through.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, n_rows = number_rows(docs.drop("shard", "slot"))
    position = F.col("position")
    return numbered.select(
        "row", permute_index(F.col("row_no"), n_rows, seed).alias("position")
    ).select(
        "row.*",
        (position % n_shards).cast("int").alias("shard"),
        integer_divide(position, n_shards).alias("slot"),
    )


def sort_by_shard_and_slot(sharded: DataFrame) -> DataFrame:
    """Sort rows by shard and slot. Range partitioning on both lets a large shard span multiple tasks."""
    return sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new Parquet table partitioned by shard. Within each `shard=N`, file name order matches slot order."""
    sort_by_shard_and_slot(sharded).write.partitionBy("shard").parquet(output_dir)
