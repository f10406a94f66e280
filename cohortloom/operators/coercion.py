"""Cast feature columns of any type to double, normalizing missing values to null."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from cohortloom.frames import aggregate_per_feature, with_columns
from cohortloom.functions.numbers import (
    finite_or_null,
    is_blank,
    is_finite,
    parse_integer,
    parse_number,
)
from cohortloom.functions.sql import all_not_null, double, quote
from cohortloom.schema import KEY


def coerce_numeric(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast each feature to double. NaN, infinities and non-numeric strings become null."""
    string_columns = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }

    def cast_to_double(name: str) -> str:
        return (
            parse_number(quote(name))
            if name in string_columns
            else f"try_cast({quote(name)} AS DOUBLE)"
        )

    return with_columns(
        df, {name: finite_or_null(cast_to_double(name)) for name in features}
    )


def fill_constant(
    df: DataFrame, features: Iterable[str], value: float = 0.0
) -> DataFrame:
    """Replace nulls in numeric features with a constant."""
    return with_columns(
        df, {name: f"coalesce({quote(name)}, {double(value)})" for name in features}
    )


def is_complete(features: Iterable[str]) -> str:
    """Return a SQL predicate that is true when none of the numeric features is null."""
    return all_not_null(map(quote, features))


def complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast the features to double and drop rows in which any of them is missing."""
    return coerce_numeric(df, features).filter(is_complete(features))


def get_complete_customers(
    df: DataFrame, features: Sequence[str], key: str = KEY
) -> DataFrame:
    """Return complete rows deduplicated by key. Rows that share a key must be exact duplicates."""
    return complete_rows(df, features).dropDuplicates([key])


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values of each string column by type, and infer the narrowest type that fits the column."""
    count_columns = ("n_empty", "n_integer", "n_decimal", "n_text")

    def classify_value(value: str) -> str:
        return f"""CASE
            WHEN {parse_integer(value)} IS NOT NULL THEN {count_columns.index("n_integer")}
            WHEN {is_finite(parse_number(value))} THEN {count_columns.index("n_decimal")}
            WHEN {is_blank(value)} THEN {count_columns.index("n_empty")}
            ELSE {count_columns.index("n_text")}
        END"""

    classified_df = with_columns(
        df, {name: classify_value(quote(name)) for name in columns}
    )
    counts_df = aggregate_per_feature(
        classified_df,
        columns,
        lambda name: {
            label: f"count_if({quote(name)} = {code})"
            for code, label in enumerate(count_columns)
        },
    )
    return counts_df.selectExpr(
        "feature",
        """CASE
            WHEN n_text > 0 THEN 'string'
            WHEN n_decimal > 0 OR n_integer = 0 THEN 'double'
            ELSE 'bigint'
        END AS inferred_type""",
        *count_columns,
    )
