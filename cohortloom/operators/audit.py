"""Audit tables for data cleaning: missing values, clipped outliers and the effect of clipping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.frames import aggregate_per_feature, create_small_dataframe
from cohortloom.functions.csv_text import as_cell
from cohortloom.functions.sql import array, double, quote, string, struct
from cohortloom.operators.cleaning import FittedCleaning
from cohortloom.operators.integration import N_ROWS, preview_duplicate_keys
from cohortloom.operators.quantiles import FIVE_NUMBER_QUANTILES, Distribution

# Stage labels used in the audit tables: before and after clipping.
BEFORE, AFTER = "antes", "despues"
OUTLIER_AUDIT_SCHEMA = "variable string, valor double, etapa string"


def build_rules_table(cleaning: FittedCleaning) -> DataFrame:
    """Return the median and fences applied to each feature, and whether they are approximate."""
    rows = (
        (name, *rule, not cleaning.is_exact) for name, rule in cleaning.rules.items()
    )
    schema = (
        "feature string, fill_value double, lo double, hi double, is_estimate boolean"
    )
    return create_small_dataframe(cleaning.customers.sparkSession, rows, schema)


def build_imputation_audit(cleaning: FittedCleaning) -> DataFrame:
    """Return each feature's imputed median and its null counts before and after imputation."""

    def build_agg_exprs(name: str) -> dict[str, str]:
        rule = cleaning.rules[name]
        return {
            "nulls_before": f"count_if({quote(name)} IS NULL)",
            "fill_value": double(rule.fill_value),
            "nulls_after": f"count_if({rule.filled(name)} IS NULL)",
        }

    return aggregate_per_feature(
        cleaning.customers, cleaning.features, build_agg_exprs
    ).drop("feature_pos")


def build_fence_audit(cleaning: FittedCleaning) -> DataFrame:
    """Return each feature's missing value count, median, quartiles, fences and outlier count."""

    def build_agg_exprs(name: str) -> dict[str, str]:
        rule = cleaning.rules[name]
        observed = cleaning.observed[name]
        return {
            "n_missing": f"{observed.missing}L",
            "fill_value": double(rule.fill_value),
            "q1": double(observed.filled().quantile(0.25)),
            "q3": double(observed.filled().quantile(0.75)),
            "lo": double(rule.lo),
            "hi": double(rule.hi),
            "n_outliers": f"count_if({rule.is_outlier(name)})",
        }

    return aggregate_per_feature(
        cleaning.customers, cleaning.features, build_agg_exprs
    ).drop("feature_pos")


def get_clipped_features(cleaning: FittedCleaning) -> list[str]:
    """Return the features changed by clipping. Uses the fitted min and max, so no rows are scanned."""
    return [
        name
        for name, observed in cleaning.observed.items()
        if observed.count
        and (
            observed.quantile(0.0) < cleaning.rules[name].lo
            or observed.quantile(1.0) > cleaning.rules[name].hi
        )
    ]


def outlier_audit(cleaning: FittedCleaning) -> DataFrame:
    """Return every customer's value before and after clipping, for each clipped feature."""
    rules = {name: cleaning.rules[name] for name in get_clipped_features(cleaning)}
    if not rules:
        return create_small_dataframe(
            cleaning.customers.sparkSession, [], OUTLIER_AUDIT_SCHEMA
        )
    value_exprs = (
        expr
        for name, rule in rules.items()
        for expr in (rule.filled(name), rule.cleaned(name))
    )
    return cleaning.customers.selectExpr(
        f"posexplode({array(value_exprs)}) AS (place, valor)"
    ).selectExpr(
        f"{array(map(string, rules))}[shiftright(place, 1)] AS variable",
        "valor",
        f"{array(map(string, (BEFORE, AFTER)))}[place & 1] AS etapa",
    )


def format_outlier_audit_csv(cleaning: FittedCleaning) -> DataFrame:
    """Format the `outlier_audit` rows as CSV records, concatenated into one `text` value per customer."""
    concat_args = []
    for name in get_clipped_features(cleaning):
        rule = cleaning.rules[name]
        for value_expr, stage in (
            (rule.filled(name), BEFORE),
            (rule.cleaned(name), AFTER),
        ):
            concat_args += [
                string(f"{as_cell(name)},"),
                f"CAST({value_expr} AS STRING)",
                string(f",{stage}"),
                string("\n"),
            ]
    if not concat_args:
        return create_small_dataframe(
            cleaning.customers.sparkSession, [], "text string"
        )
    return cleaning.customers.selectExpr(
        f"concat({', '.join(concat_args[:-1])}) AS text"
    )


def summarize_clipping_effect(cleaning: FittedCleaning) -> DataFrame:
    """Return the five-number summary and mean of each feature, before and after clipping."""
    stat_names = ("min_value", "q1", "median_value", "q3", "max_value")

    def build_stage_stats(
        stage: str, distribution: Distribution, value_expr: str
    ) -> str:
        quantiles = {
            stat: double(distribution.quantile(q))
            for stat, q in zip(stat_names, FIVE_NUMBER_QUANTILES)
        }
        return struct(
            {"etapa": string(stage), **quantiles, "mean_value": f"avg({value_expr})"}
        )

    def build_agg_exprs(name: str) -> dict[str, str]:
        rule = cleaning.rules[name]
        imputed = cleaning.observed[name].filled()
        before = build_stage_stats(BEFORE, imputed, rule.filled(name))
        return {
            "stages": array(
                [
                    before,
                    build_stage_stats(AFTER, imputed.clipped(), rule.cleaned(name)),
                ]
            )
        }

    stats_df = aggregate_per_feature(
        cleaning.customers, cleaning.features, build_agg_exprs
    )
    return stats_df.selectExpr("feature", "inline(stages)")


def cleaning_summary(cleaning: FittedCleaning) -> DataFrame:
    """Return a single-row summary of the cleaning step. Per-feature arrays follow the order of `numeric_columns`."""
    rules = cleaning.rules.items()
    n_columns = 1 + len(cleaning.features)
    preview = preview_duplicate_keys(cleaning.customers, cleaning.key).agg(
        F.sort_array(F.collect_list(F.struct("preview_pos", cleaning.key)))[
            cleaning.key
        ]
    )
    totals = cleaning.customers.selectExpr(
        f"coalesce(sum({N_ROWS}), 0) AS rows_before_dedup",
        "count(1) AS rows_after_cleaning",
        f"coalesce(sum({N_ROWS}) FILTER (WHERE {N_ROWS} > 1), 0) AS duplicate_rows_count",
        f"{n_columns} AS columns_before_cleaning",
        f"{n_columns} AS columns_after_cleaning",
        array(map(string, cleaning.features)) + " AS numeric_columns",
        array(f"count_if({quote(name)} IS NULL)" for name, _ in rules)
        + " AS nulls_before",
        array(f"count_if({rule.filled(name)} IS NULL)" for name, rule in rules)
        + " AS nulls_after",
        array(f"count_if({rule.is_outlier(name)})" for name, rule in rules)
        + " AS outlier_counts",
    )
    row_count_cols = totals.columns[:3]
    detail_cols = totals.columns[3:]
    return totals.select(
        *row_count_cols, preview.scalar().alias("duplicate_ids_preview"), *detail_cols
    )
