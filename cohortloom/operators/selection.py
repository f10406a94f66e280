"""Compute exact order statistics for many columns at once, without sorting them.

Spark's exact `percentile` collects every distinct value of a column in one task. Here the first
pass builds a coarse histogram to locate the bucket that contains each requested rank. Each
subsequent pass splits only those buckets, until the rank falls on a bucket's minimum or maximum.
Every pass is an aggregation with map-side combine into a bounded number of buckets and returns
one row per rank, so neither a large row count nor skewed values create a bottleneck.

Two passes are enough for about a million rows, and four for a trillion. If a small rank error is
allowed, the first pass usually resolves every rank.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortloom.frames import (
    collect_bounded,
    create_small_dataframe,
    unpivot_features,
    with_columns,
)
from cohortloom.functions.sql import array, bigint_array, double, quote

COARSE_BITS = 7
SINGLE_PASS_BITS = 11
BUCKETS_PER_SPLIT = 1 << 16
MAX_RANKS = 100_000

# Extra group for pooled rows, which also count in their own group. The minimum int avoids ID collisions.
POOLED_GROUP_ID = -(1 << 31)


class SeriesKey(NamedTuple):
    """Identifies one column within one group of rows. Ungrouped data uses group 0."""

    group: int
    column: str


@dataclass
class OrderStatistics:
    """The non-null count, null count and value at each requested (zero-based) rank of a series."""

    count: int
    missing: int
    values: dict[int, float] = field(default_factory=dict)


class _Bucket(NamedTuple):
    """A histogram bucket of `size` values from `low` to `high`, starting at rank `first_rank`."""

    series: SeriesKey
    first_rank: int
    size: int
    low: float
    high: float


def order_statistics(
    frame: DataFrame,
    columns: Sequence[str],
    ranks: str,
    by: str | None = None,
    rank_error: float = 0.0,
    pool: str | None = None,
) -> dict[SeriesKey, OrderStatistics]:
    """Return the values at the requested ranks of each series.

    `ranks` is a SQL array expression that may reference the series' `grp`, `n_values` and
    `n_missing`; out-of-range ranks are ignored. `rank_error` is the allowed rank error as a fraction
    of the series size. Rows from any group that match the SQL predicate `pool` also form the group
    `POOLED_GROUP_ID`, which needs no extra pass.

    The columns must be all finite doubles or all bigints, and `by` must be a low-cardinality column
    of small integers. `frame` is scanned once per pass, so it should be cheap to read.
    """
    stats_by_series: dict[SeriesKey, OrderStatistics] = {}
    rank_buckets: list[tuple[int, _Bucket]] = []
    bucket_expr = _round_to_significant_bits(
        "value", SINGLE_PASS_BITS if rank_error else COARSE_BITS
    )
    values_df = _unpivot_with_groups(frame, columns, by, pool)
    keys = ["grp", "position"]
    histogram_df = (
        _build_pooled_histogram(values_df, keys, bucket_expr)
        if pool
        else _build_histogram(values_df, keys, bucket_expr)
    )
    for row in _find_rank_buckets(histogram_df, keys, ranks):
        series = SeriesKey(row.grp, columns[row.position])
        stats_by_series[series] = OrderStatistics(row.n_values, row.n_missing)
        if row.n_values:
            rank_buckets.append(
                (row.rank, _Bucket(series, row.first_rank, row.size, row.low, row.high))
            )

    while rank_buckets:
        unresolved: dict[_Bucket, list[int]] = defaultdict(list)
        for rank, bucket in rank_buckets:
            stats = stats_by_series[bucket.series]
            local_rank = rank - bucket.first_rank
            distance, nearest_bound = min(
                (local_rank, bucket.low), (bucket.size - 1 - local_rank, bucket.high)
            )
            if bucket.low == bucket.high or distance <= rank_error * stats.count:
                stats.values[rank] = nearest_bound
            else:
                unresolved[bucket].append(local_rank)
        rank_buckets = list(_split(frame, unresolved, by, pool)) if unresolved else []
    return stats_by_series


def _unpivot_with_groups(
    frame: DataFrame, columns: Sequence[str], by: str | None, pool: str | None
) -> DataFrame:
    """Unpivot `columns` to long format, adding the group ID `grp` and, if `pool` is set, a `_pooled` flag."""
    group_expr = f"CAST({quote(by) if by else 0} AS INT) AS grp"
    if not pool:
        return unpivot_features(frame, columns, group_expr)
    return unpivot_features(
        with_columns(frame, {"_pooled": pool}), columns, group_expr, "_pooled"
    )


def _union_pooled_rows(df: DataFrame) -> DataFrame:
    """Return all rows, plus a copy of each `_pooled` row in the group `POOLED_GROUP_ID`."""
    return with_columns(
        df, {"grp": f"explode(if(_pooled, array(grp, {POOLED_GROUP_ID}), array(grp)))"}
    )


def _round_to_significant_bits(value_expr: str, bits: int) -> str:
    """Build SQL that rounds to `bits` significant bits, giving order-preserving buckets at any magnitude.

    Uses Veltkamp splitting, which needs no logarithm. The input is clamped to prevent overflow.
    """
    clamped = f"least(greatest(CAST({value_expr} AS DOUBLE), -1e290D), 1e290D)"
    scaled = f"({clamped} * {double(2 ** (53 - bits) + 1)})"
    return f"{scaled} - ({scaled} - {clamped})"


def _build_histogram(
    values_df: DataFrame, keys: list[str], bucket_expr: str
) -> DataFrame:
    """Aggregate the row count, non-null count, minimum and maximum by `keys` and bucket."""
    return values_df.groupBy(*keys, F.expr(f"{bucket_expr} AS bucket")).agg(
        *map(
            F.expr,
            [
                "count(1) AS n_rows",
                "count(value) AS size",
                "min(value) AS low",
                "max(value) AS high",
            ],
        )
    )


def _build_pooled_histogram(
    values_df: DataFrame, keys: list[str], bucket_expr: str
) -> DataFrame:
    """Build a histogram with the pooled group rolled up from the others, so each value is aggregated once."""
    partial_df = _union_pooled_rows(
        _build_histogram(values_df, ["_pooled", *keys], bucket_expr)
    )
    return partial_df.groupBy(*keys, "bucket").agg(
        *map(
            F.expr,
            [
                "sum(n_rows) AS n_rows",
                "sum(size) AS size",
                "min(low) AS low",
                "max(high) AS high",
            ],
        )
    )


def _find_rank_buckets(
    histogram_df: DataFrame, keys: list[str], ranks: str
) -> list[Row]:
    """Collect the bucket containing each requested rank per key, in one pass. All-null keys are retained."""
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND"
    matched_df = (
        histogram_df.selectExpr(
            "*",
            f"sum(size) OVER ({window_prefix} CURRENT ROW) - size AS first_rank",
            f"sum(size) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS n_values",
            f"sum(n_rows - size) OVER ({window_prefix} UNBOUNDED FOLLOWING) AS n_missing",
        )
        .selectExpr("*", f"explode({ranks}) AS rank")
        .filter("rank >= first_rank AND rank < first_rank + size OR n_values = 0")
    )
    return collect_bounded(matched_df, MAX_RANKS, "ranks over all groups and columns")


def _split(
    frame: DataFrame,
    local_ranks: dict[_Bucket, list[int]],
    by: str | None,
    pool: str | None,
) -> Iterator[tuple[int, _Bucket]]:
    """Split each bucket into equal-width sub-buckets and yield each rank with the sub-bucket containing it.

    There is at most one bucket per requested rank, so `MAX_RANKS` bounds the broadcast size.
    """
    parents = list(local_ranks)
    columns = list(dict.fromkeys(parent.series.column for parent in parents))
    value_type = frame.schema[columns[0]].dataType.simpleString()
    ranges_df = create_small_dataframe(
        frame.sparkSession,
        (
            (
                index,
                parent.series.group,
                columns.index(parent.series.column),
                parent.low,
                parent.high,
            )
            for index, parent in enumerate(parents)
        ),
        f"parent int, grp int, position int, start {value_type}, stop {value_type}",
    )
    values_df = _unpivot_with_groups(frame, columns, by, pool)
    in_range_df = (
        (_union_pooled_rows(values_df) if pool else values_df)
        .join(F.broadcast(ranges_df), ["grp", "position"])
        .filter("value >= start AND value <= stop")
    )
    bucket_expr = f"floor((value - start) / (stop - start) * {BUCKETS_PER_SPLIT})"
    ranks_expr = (
        array(bigint_array(set(local_ranks[parent])) for parent in parents) + "[parent]"
    )
    for row in _find_rank_buckets(
        _build_histogram(in_range_df, ["parent"], bucket_expr), ["parent"], ranks_expr
    ):
        series, offset = parents[row.parent][:2]
        yield offset + row.rank, _Bucket(
            series, offset + row.first_rank, row.size, row.low, row.high
        )
