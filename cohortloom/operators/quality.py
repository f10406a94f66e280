"""Data quality checks and metrics for raw, cleaned and published tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cohortloom.errors import InvalidSourceError
from cohortloom.frames import (
    MAX_FEATURES,
    collect_bounded,
    aggregate_per_feature,
    create_small_dataframe,
)
from cohortloom.functions.numbers import is_outside
from cohortloom.functions.sql import array, count_true, double, quote, string, struct
from cohortloom.operators.coercion import coerce_numeric, is_complete
from cohortloom.operators.integration import Sources, deduplicate_customers
from cohortloom.operators.quantiles import Distribution, compute_distributions
from cohortloom.schema import double_fields, struct_type


def validate_sources(sources: Sources, strict: bool = False) -> DataFrame:
    """Check that both sources have the join key, the join is non-empty and the features are usable.

    Returns one row per check, with `check_name`, `subject`, `observed` and `passed`. In strict
    mode, any failure raises an `InvalidSourceError` that lists all failed checks.
    """
    spark = sources.usage.sparkSession
    features = sources.features
    if sources.without_key:
        customers_df = create_small_dataframe(
            spark, [], struct_type(**double_fields([sources.key, *features]))
        )
    else:
        customers_df = deduplicate_customers(sources)

    def build_check(
        name: str, subject: str, observed: str, condition: str = "> 0"
    ) -> str:
        labels = {"check_name": string(name), "subject": string(subject)}
        return struct(
            {**labels, "observed": observed, "passed": f"{observed} {condition}"}
        )

    checks = [
        *(
            build_check(
                "absent_columns", name, f"{sources.without_key.count(name)}L", "= 0"
            )
            for name in sources.names
        ),
        build_check("customers", "joined", "count(1)"),
        build_check("features", "joined", f"{len(features)}L"),
        *(build_check("numbers", name, f"count({quote(name)})") for name in features),
    ]
    report_df = customers_df.selectExpr(f"{array(checks)} AS checks").selectExpr(
        "inline(checks)"
    )
    if not strict:
        return report_df
    rows = collect_bounded(report_df, len(checks), "checks")
    if failed_checks := [
        f"{row.check_name} ({row.subject})" for row in rows if not row.passed
    ]:
        raise InvalidSourceError(f"failed checks: {', '.join(failed_checks)}")
    return create_small_dataframe(spark, rows, report_df.schema)


def measure_quality(
    numeric_df: DataFrame,
    features: Sequence[str],
    known: Mapping[str, Distribution] | None = None,
) -> DataFrame:
    """Return one row with `n_rows`, `null_cells`, `duplicate_rows`, `complete_rows` and `outlier_cells`.

    The features must already have been through `coerce_numeric`. Duplicates are the extra copies of
    rows that match on all columns. Outliers are cells of complete rows outside the Tukey fences of
    those same rows. Rows are compared by a 128-bit hash, so their values are never shuffled. If the
    exact distributions of the complete rows are passed as `known`, only one pass is needed.
    """
    complete_filter = is_complete(features)
    distributions = compute_distributions(
        numeric_df.filter(complete_filter), features, known=known
    )
    hash_inputs = ", ".join(
        f"isnull({name}), {name}" for name in map(quote, numeric_df.columns)
    )
    outlier_count = count_true(
        is_outside(quote(name), *distributions[name].fences) for name in features
    )
    hashed_df = numeric_df.selectExpr(
        f"xxhash64(1, {hash_inputs}) AS low_hash",
        f"xxhash64(2, {hash_inputs}) AS high_hash",
        count_true(f"{quote(name)} IS NULL" for name in features) + " AS gaps",
        f"{outlier_count} AS outside",
    )
    metric_exprs = {
        "n_rows": "count",
        "null_cells": "count * gaps",
        "duplicate_rows": "count - 1",
        "complete_rows": "if(gaps = 0, count, 0)",
        "outlier_cells": "if(gaps = 0, count * outside, 0)",
    }
    counts_df = hashed_df.groupBy(hashed_df.columns).count()
    return counts_df.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metric_exprs.items())
    )


def compare_quality(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two `measure_quality` results side by side, with one row per metric."""

    def unpivot_metrics(quality_df: DataFrame, value_col: str) -> DataFrame:
        return quality_df.selectExpr(f"""stack(4,
                'rows', n_rows,
                'null_cells', null_cells,
                'duplicate_rows', duplicate_rows,
                'outliers', outlier_cells
            ) AS (metric, {value_col})""")

    return unpivot_metrics(before_df, "before_value").join(
        unpivot_metrics(after_df, "after_value"), "metric"
    )


def feature_ranges(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's minimum, maximum and mean, the valid range and default for scoring input."""
    agg_functions = {"min_value": "min", "max_value": "max", "mean_value": "avg"}
    return aggregate_per_feature(
        coerce_numeric(df, features),
        features,
        lambda name: {
            alias: f"{function}({quote(name)})"
            for alias, function in agg_functions.items()
        },
    ).drop("feature_pos")


def check_feature_ranges(df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Count each feature's values that are null, or below, within or above its `feature_ranges` bounds."""
    ranges_by_feature = {
        row.feature: row for row in collect_bounded(ranges_df, MAX_FEATURES, "features")
    }

    def build_agg_exprs(name: str) -> dict[str, str]:
        column = quote(name)
        low = ranges_by_feature[name].min_value
        high = ranges_by_feature[name].max_value
        return {
            "min_value": double(low),
            "max_value": double(high),
            "n_unusable": f"count_if({column} IS NULL)",
            "n_below": f"count_if({column} < {double(low)})",
            "n_within": f"count({column}) - count_if({is_outside(column, low, high)})",
            "n_above": f"count_if({column} > {double(high)})",
        }

    return aggregate_per_feature(df, ranges_by_feature, build_agg_exprs).drop(
        "feature_pos"
    )
