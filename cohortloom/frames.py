"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortloom.errors import TableTooLargeError
from cohortloom.functions.sql import array, quote, string, struct

MAX_SEGMENTS = 1_000
MAX_FEATURES = 1_000


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns in place and append new ones, like `DataFrame.withColumns` for SQL strings."""
    select_exprs = {name: quote(name) for name in df.columns}
    select_exprs |= {
        name: f"{expr} AS {quote(name)}" for name, expr in expressions.items()
    }
    return df.selectExpr(*select_exprs.values())


def select_by_name(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by their exact names, including names that contain dots."""
    return df.selectExpr(*map(quote, names))


def with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column for an expensive expression, evaluating it only once per row.

    Catalyst inlines a projected expression into each downstream filter that uses it, and infers
    exponentially many constraints from a filter on many derived columns. A generator blocks both
    optimizations, and exploding a single-element array preserves the row count.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {quote(name)}")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive parsing. Large inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], *id_exprs: str
) -> DataFrame:
    """Unpivot to long format: `id_exprs`, `position` (0-based index in `features`) and `value`."""
    return df.selectExpr(
        *id_exprs, f"posexplode({array(map(quote, features))}) AS (position, value)"
    )


def aggregate_per_feature(
    df: DataFrame,
    features: Iterable[str],
    build_aggregates: Callable[[str], Mapping[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate all features in a single pass, returning one row per group and feature.

    `build_aggregates` maps a feature name to its named aggregate expressions. The result contains `by`,
    `feature`, `feature_pos` (1-based) and the aggregates. Only the aggregated rows are unpivoted.
    """
    feature_structs = array(
        struct(
            {
                "feature": string(name),
                "feature_pos": str(position),
                **build_aggregates(name),
            }
        )
        for position, name in enumerate(features, start=1)
    )
    aggregated_df = df.groupBy(*by).agg(F.expr(f"{feature_structs} AS figures"))
    return aggregated_df.selectExpr(*map(quote, by), "inline(figures)")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from driver-side rows via Arrow, so reading it starts no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising `TableTooLargeError` rather than truncating if they exceed `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TableTooLargeError(f"expected at most {max_rows} {description}")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Collect `df` and mark it for a broadcast join if it has at most `max_rows` rows, else return it unchanged."""
    rows = df.take(max_rows + 1)
    return (
        df
        if len(rows) > max_rows
        else F.broadcast(create_small_dataframe(df.sparkSession, rows, df.schema))
    )


def broadcast_if_small_by_count(materialized_df: DataFrame, max_rows: int) -> DataFrame:
    """Like `broadcast_if_small`, but for narrow materialized tables. Uses a count, so rows stay in the JVM."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def segment_counts(df: DataFrame, segment_col: str) -> dict[int, int]:
    """Return the row count per segment, ordered by segment."""
    return dict(
        sorted(
            collect_bounded(df.groupBy(segment_col).count(), MAX_SEGMENTS, "segments")
        )
    )
