"""Exact-size stratified holdout splits that are independent of partitioning and row order."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

from cohortloom.frames import segment_counts, with_columns
from cohortloom.functions.sql import array, bigint_array, index_in, quote
from cohortloom.operators.selection import order_statistics
from cohortloom.schema import KEY, SEGMENT

IS_TEST = "is_test"
TEST_FRACTION = 0.25


def compute_holdout_quotas(
    sizes: Mapping[int, int], test_fraction: float = TEST_FRACTION
) -> dict[int, int]:
    """Allocate `ceil(test_fraction * n)` holdout rows across the segments."""
    return allocate_proportionally(
        sizes, math.ceil(test_fraction * sum(sizes.values()))
    )


def allocate_proportionally(
    sizes: Mapping[int, int], sample_size: int
) -> dict[int, int]:
    """Allocate `sample_size` rows in proportion to segment size, using the largest-remainder method."""
    total = sum(sizes.values()) or 1
    quotas = {segment: size * sample_size // total for segment, size in sizes.items()}
    by_remainder = sorted(
        sizes,
        key=lambda segment: (-(sizes[segment] * sample_size % total), -sizes[segment]),
    )
    for segment in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[segment] += 1
    return quotas


def stratified_split(
    customers_df: DataFrame,
    key: str = KEY,
    test_fraction: float = TEST_FRACTION,
    seed: int = 29,
) -> DataFrame:
    """Add an `is_test` column to a materialized table with one row per customer."""
    return with_holdout_flag(
        customers_df,
        compute_holdout_quotas(segment_counts(customers_df, SEGMENT), test_fraction),
        key,
        seed,
    )


def with_holdout_flag(
    customers_df: DataFrame, quotas: Mapping[int, int], key: str, seed: int
) -> DataFrame:
    """Flag each segment's quota of customers as `is_test`."""
    return with_columns(
        customers_df, {IS_TEST: build_sample_predicate(customers_df, quotas, key, seed)}
    )


def build_sample_predicate(
    customers_df: DataFrame, quotas: Mapping[int, int], key: str, seed: int
) -> str:
    """Build a SQL predicate that selects each segment's quota of customers by lowest seeded key hash.

    `row_number` would sort a whole segment in one task, so the cutoff hash is found by distributed
    selection instead, and the predicate compares each row's hash with that cutoff.
    """
    if not any(quotas.values()):
        return "false"
    hash_expr = f"xxhash64({seed}L, {quote(key)})"
    cutoff_rank_expr = (
        f"{bigint_array(quotas.values())}[int({index_in(quotas, 'grp')})] - 1"
    )
    hashes_df = customers_df.selectExpr(SEGMENT, f"{hash_expr} AS draw")
    cutoffs = order_statistics(
        hashes_df, ["draw"], array([cutoff_rank_expr]), by=SEGMENT
    )
    return " OR ".join(
        f"({SEGMENT} = {series.group}L AND {hash_expr} <= {cutoff}L)"
        for series, stats in cutoffs.items()
        for cutoff in stats.values.values()
    )
