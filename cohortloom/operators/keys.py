"""Deduplication and joins that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.sql import quote, struct

ROWS_PER_SALT_BUCKET = 10_000
MAX_SALT_BUCKETS = 100_000
MAX_HOT_KEYS = 10_000


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep_last: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first (or last) row per key by `order_by`, and optionally count the rows per key.

    Uses an aggregation rather than a window, so partial aggregation limits each task's shuffle output
    to one row per key. Rows that tie on `order_by` should be exact duplicates.
    """
    row_struct = struct({name: quote(name) for name in df.columns if name not in keys})
    order_expr = ", ".join(map(quote, order_by))
    aggregates = [
        f"{'max_by' if keep_last else 'min_by'}({row_struct}, ({order_expr})) AS _kept"
    ]
    count_columns = [count_as] if count_as else []
    aggregates += [f"count(1) AS {quote(name)}" for name in count_columns]
    return (
        df.groupBy(*keys)
        .agg(*map(F.expr, aggregates))
        .select(*keys, "_kept.*", *count_columns)
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner-join on `key`, salting the hot keys of `skewed_df` to spread them across tasks.

    The rows of a hot key are assigned to salt buckets by the hash of `spread_by`, and its rows in
    `lookup_df` are replicated once per bucket. Only the `MAX_HOT_KEYS` most frequent keys are salted,
    which bounds the broadcast size; every other key uses a single bucket.
    """
    hot_keys_df = F.broadcast(
        skewed_df.filter(f"{quote(key)} IS NOT NULL")
        .groupBy(key)
        .agg(
            F.expr(
                f"least(ceil(count(1) / {rows_per_slice}), {MAX_SALT_BUCKETS}) AS _slices"
            )
        )
        .filter("_slices > 1")
        .orderBy(F.desc("_slices"), key)
        .limit(MAX_HOT_KEYS)
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(hot_keys_df, key, "left")
            .selectExpr("*", f"{salt_expr} AS _slice")
            .drop("_slices")
        )

    salted_df = add_salt(
        skewed_df, f"pmod(xxhash64({quote(spread_by)}), coalesce(_slices, 1))"
    )
    replicated_df = add_salt(
        lookup_df, "explode(sequence(0L, coalesce(_slices, 1) - 1))"
    )
    return salted_df.join(replicated_df, [key, "_slice"]).drop("_slice")
