"""Join usage rows with profiles and deduplicate to one row per customer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.errors import InvalidSourceError
from cohortloom.frames import select_by_name, with_columns
from cohortloom.functions.sql import quote
from cohortloom.operators.coercion import coerce_numeric
from cohortloom.operators.keys import deduplicate_by_key, salted_join
from cohortloom.schema import KEY, LINE_NO

N_ROWS = "n_rows"
PREVIEW_SIZE = 10


@dataclass
class Sources:
    """The two inputs of a training run. Every column except the join key and `line_no` is a feature.

    Both inputs may contain duplicate keys. `usage` is ordered by `line_no`; `profiles` is ordered by
    its own `line_no` if present, otherwise by read order. A feature name that appears in both gets
    the suffix `_x` in usage and `_y` in profiles.
    """

    usage: DataFrame
    profiles: DataFrame
    names: tuple[str, str] = ("usage", "profiles")
    key: str = KEY

    def __post_init__(self) -> None:
        if shared_features := set(self.usage_features) & set(self.profile_features):
            self.usage = self.usage.withColumnsRenamed(
                {name: f"{name}_x" for name in shared_features}
            )
            self.profiles = self.profiles.withColumnsRenamed(
                {name: f"{name}_y" for name in shared_features}
            )

    @property
    def usage_features(self) -> list[str]:
        return [name for name in self.usage.columns if name not in (self.key, LINE_NO)]

    @property
    def profile_features(self) -> list[str]:
        return [
            name for name in self.profiles.columns if name not in (self.key, LINE_NO)
        ]

    @property
    def features(self) -> list[str]:
        return self.usage_features + self.profile_features

    @property
    def without_key(self) -> list[str]:
        """The names of the sources that are missing the join key column."""
        named_dfs = zip(self.names, (self.usage, self.profiles))
        return [name for name, df in named_dfs if self.key not in df.columns]

    def require_key(self) -> None:
        if sources_missing_key := self.without_key:
            raise InvalidSourceError(
                f"column {self.key} is absent from {' and '.join(sources_missing_key)}"
            )


def with_line_number(df: DataFrame) -> DataFrame:
    """Add a `line_no` that increases in read order, unless `df` already has one."""
    return (
        df
        if LINE_NO in df.columns
        else df.withColumn(LINE_NO, F.monotonically_increasing_id())
    )


def join_sources(sources: Sources) -> DataFrame:
    """Inner-join usage with profiles, leaving usage values unchanged and casting profile features to double."""
    sources.require_key()
    profiles_df = coerce_numeric(
        sources.profiles.drop(LINE_NO), sources.profile_features
    )
    joined_df = salted_join(sources.usage, profiles_df, sources.key, spread_by=LINE_NO)
    return select_by_name(joined_df, LINE_NO, sources.key, *sources.features)


def deduplicate_customers(sources: Sources) -> DataFrame:
    """Return the first joined row per customer: key, `line_no`, `n_rows` and the features as doubles.

    `n_rows` is the customer's row count in the join without deduplication. Both sides are
    deduplicated before the join, so hot keys cannot skew it. Features are cast to double
    first, which avoids sorting or shuffling them as strings.
    """
    sources.require_key()
    key = sources.key
    usage_df = deduplicate_by_key(
        coerce_numeric(sources.usage, sources.usage_features),
        [key],
        [LINE_NO],
        count_as=N_ROWS,
    )
    numeric_profiles_df = coerce_numeric(
        with_line_number(sources.profiles), sources.profile_features
    )
    profiles_df = deduplicate_by_key(
        numeric_profiles_df, [key], [LINE_NO], count_as="_n_profiles"
    ).drop(LINE_NO)
    joined_df = with_columns(
        usage_df.join(profiles_df, key), {N_ROWS: f"{N_ROWS} * _n_profiles"}
    )
    return select_by_name(joined_df, key, LINE_NO, N_ROWS, *sources.features)


def find_duplicate_keys(sources: Sources) -> DataFrame:
    """Return the key, first `line_no` and `n_rows` of each customer with more than one joined row."""
    sources.require_key()
    key, profiles_df = sources.key, sources.profiles
    usage_counts_df = sources.usage.groupBy(key).agg(
        F.min(LINE_NO).alias(LINE_NO), F.count("*").alias("_n_usage")
    )
    profile_counts_df = profiles_df.groupBy(key).agg(F.count("*").alias("_n_profiles"))
    return (
        usage_counts_df.join(profile_counts_df, key)
        .selectExpr(quote(key), LINE_NO, f"_n_usage * _n_profiles AS {N_ROWS}")
        .filter(f"{N_ROWS} > 1")
    )


def find_duplicate_key_rows(sources: Sources) -> DataFrame:
    """Return all joined rows with a duplicate key, with its `n_rows`. `is_kept` flags the row deduplication keeps."""
    key = sources.key
    profiles_df = coerce_numeric(
        with_line_number(sources.profiles), sources.profile_features
    )
    first_profiles_df = profiles_df.groupBy(key).agg(
        F.when(F.count("*") > 1, F.min(LINE_NO)).alias("_first_profile")
    )
    duplicate_keys_df = (
        find_duplicate_keys(sources)
        .withColumnRenamed(LINE_NO, "_first_line")
        .join(first_profiles_df, key)
    )
    enriched_df = duplicate_keys_df.join(
        profiles_df.withColumnRenamed(LINE_NO, "_profile"), key
    )
    joined_df = salted_join(sources.usage, enriched_df, key, spread_by=LINE_NO)
    is_kept = f"{LINE_NO} = _first_line AND (_profile = _first_profile) IS NOT FALSE"
    return select_by_name(
        with_columns(joined_df, {"is_kept": is_kept}),
        LINE_NO,
        key,
        N_ROWS,
        "is_kept",
        *sources.features,
    )


def preview_duplicate_keys(
    customers_df: DataFrame, key: str = KEY, limit: int = PREVIEW_SIZE
) -> DataFrame:
    """Return the first `limit` duplicate keys by `line_no`, from `deduplicate_customers` or `find_duplicate_keys`."""
    return (
        customers_df.filter(f"{N_ROWS} > 1")
        .select(LINE_NO, key, N_ROWS)
        .orderBy(LINE_NO)
        .limit(limit)
        .agg(
            F.sort_array(F.collect_list(F.struct(LINE_NO, key, N_ROWS))).alias(
                "preview"
            )
        )
        .selectExpr("posexplode(preview) AS (place, entry)")
        .selectExpr(
            f"entry.{quote(key)}",
            "place + 1 AS preview_pos",
            f"entry.{LINE_NO} AS first_line_no",
            f"entry.{N_ROWS}",
        )
    )
