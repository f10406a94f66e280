"""Business profiles of segments: sizes, means, distinguishing traits and recommended actions.

`profile_segments` scans the customers once and returns one row per segment and feature. Most
other functions in this module work on that result.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.frames import (
    MAX_SEGMENTS,
    broadcast_if_small,
    aggregate_per_feature,
    create_small_dataframe,
)
from cohortloom.functions.numbers import percentage, round_half_even
from cohortloom.functions.sql import double, quote, string, struct
from cohortloom.operators.coercion import coerce_numeric
from cohortloom.schema import HOURS, KEY, SEGMENT, SPEND, TITLES

# The KPIs that the dashboard shows for each audience.
KPIS = (SPEND, TITLES, HOURS)
ALL_CUSTOMERS_LABEL = "all"

# Replaces an overall mean of 0 to avoid division by zero, since deltas are relative to that mean.
ZERO_MEAN_EPSILON = 0.001

# A feature is a trait of a segment if its absolute delta exceeds this percentage.
TRAIT_THRESHOLD_PCT = 5
TRAITS_PER_SIDE = 2
NO_TRAITS_LABEL = "in line with the mean"


class Persona(NamedTuple):
    """A commercial persona, its next action, and a SQL condition on a segment's percentage deltas."""

    name: str
    next_action: str
    condition: str


# Evaluated in order: a segment is assigned the first persona whose condition matches.
PERSONAS = (
    Persona("high_value", "premium_retention", "spend_delta > 10 AND usage_delta > 10"),
    Persona("low_value", "reactivation", "spend_delta < -10 AND usage_delta < -10"),
    Persona(
        "infrequent_use", "recommendations", "spend_delta > 5 AND usage_delta < -5"
    ),
    Persona("stable", "loyalty", "true"),
)


def filter_segment(customers: DataFrame, segment: int | None = None) -> DataFrame:
    """Return the customers in `segment`, or all customers if it is None."""
    return customers if segment is None else customers.filter(F.col(SEGMENT) == segment)


def profile_segments(customers: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the row count, non-null count, sum, minimum and maximum per segment and feature."""
    return aggregate_per_feature(
        coerce_numeric(customers, features),
        features,
        lambda name: {
            "n_customers": "count(1)",
            "n_values": f"count({quote(name)})",
            "total": f"sum({quote(name)})",
            "min_value": f"min({quote(name)})",
            "max_value": f"max({quote(name)})",
        },
        by=[SEGMENT],
    )


def segment_sizes(customers: DataFrame) -> DataFrame:
    """Return each segment's row count and its percentage of all rows."""
    return _with_share_pct(
        customers.groupBy(SEGMENT).agg(F.count("*").alias("n_customers"))
    )


def segment_sizes_from_profile(profile_df: DataFrame) -> DataFrame:
    """Compute `segment_sizes` from a profile, without rescanning the customers."""
    return _with_share_pct(profile_df.filter("feature_pos = 1"))


def _with_share_pct(sizes_df: DataFrame) -> DataFrame:
    return sizes_df.withColumn(
        "n_all", sizes_df.agg(F.sum("n_customers")).scalar()
    ).selectExpr(
        SEGMENT, "n_customers", f"{percentage('n_customers', 'n_all')} AS share_pct"
    )


def feature_ranges_from_profile(profile_df: DataFrame) -> DataFrame:
    """Return each feature's minimum, maximum and mean across all segments."""
    mean_expr = "try_divide(sum(total), sum(n_values)) AS mean_value"
    agg_exprs = (
        "min(min_value) AS min_value",
        "max(max_value) AS max_value",
        mean_expr,
    )
    return profile_df.groupBy("feature").agg(*map(F.expr, agg_exprs))


def segment_means(profile_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pivot the segment means to one column per feature, rounded to two decimals."""
    means_df = profile_df.selectExpr(
        SEGMENT,
        "feature",
        f"{round_half_even('try_divide(total, n_values)', 2)} AS mean",
    )
    mean_map_df = means_df.groupBy(SEGMENT).agg(
        F.expr("map_from_entries(collect_list((feature, mean))) AS means")
    )
    return mean_map_df.selectExpr(
        SEGMENT, *(f"means[{string(name)}] AS {quote(name)}" for name in features)
    )


def segment_kpis(profile_df: DataFrame, kpis: Sequence[str] = KPIS) -> DataFrame:
    """Return the mean of each KPI per segment and for all customers, rounded to one decimal."""
    totals_df = profile_df.filter(F.col("feature").isin(list(kpis))).selectExpr(
        f"explode(array(CAST({SEGMENT} AS STRING), {string(ALL_CUSTOMERS_LABEL)})) AS audience",
        "feature AS metric",
        "total",
        "n_values",
    )
    overall_rows = ((ALL_CUSTOMERS_LABEL, name) for name in kpis)
    placeholder_df = create_small_dataframe(
        profile_df.sparkSession, overall_rows, "audience string, metric string"
    )
    mean_expr = round_half_even("try_divide(sum(total), sum(n_values))", 1)
    return (
        totals_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("audience", "metric")
        .agg(F.expr(f"{mean_expr} AS mean_value"))
    )


def segment_zscores(profile_df: DataFrame) -> DataFrame:
    """Standardize the rounded segment means of each feature, weighting all segments equally."""
    feature_window = "OVER (PARTITION BY feature)"
    z_score_expr = f"""CASE
        WHEN mean_value IS NULL THEN NULL
        WHEN min(mean_value) {feature_window} = max(mean_value) {feature_window} THEN 0.0D
        ELSE try_divide(mean_value - avg(mean_value) {feature_window}, stddev_pop(mean_value) {feature_window})
    END"""
    mean_expr = round_half_even("try_divide(total, n_values)", 2)
    return profile_df.selectExpr(
        SEGMENT, "feature", f"{mean_expr} AS mean_value"
    ).selectExpr("*", f"{round_half_even(z_score_expr, 6)} AS z_score")


def _with_deltas(profile_df: DataFrame) -> DataFrame:
    """Append `delta_pct`, the percentage difference from the overall mean, and `n_all`, the customer count."""
    feature_window = "OVER (PARTITION BY feature)"
    overall_mean = (
        f"try_divide(sum(total) {feature_window}, sum(n_values) {feature_window})"
    )
    baseline = f"if(overall = 0, {double(ZERO_MEAN_EPSILON)}, overall)"
    delta_expr = round_half_even(
        f"(try_divide(total, n_values) - {baseline}) / {baseline} * 100", 1
    )
    return profile_df.selectExpr(
        "*", f"{overall_mean} AS overall", f"sum(n_customers) {feature_window} AS n_all"
    ).selectExpr("*", f"{delta_expr} AS delta_pct")


def _with_traits(deltas_df: DataFrame) -> DataFrame:
    """Append the `side` of each delta beyond the trait threshold, and its `trait_rank` on that side."""
    side_expr = f"""CASE
        WHEN delta_pct > {TRAIT_THRESHOLD_PCT} THEN 'dominant'
        WHEN delta_pct < -{TRAIT_THRESHOLD_PCT} THEN 'lacking'
    END"""
    rank_window = Window.partitionBy(SEGMENT, "side").orderBy(
        F.abs("delta_pct").desc(), "feature_pos"
    )
    return deltas_df.selectExpr("*", f"{side_expr} AS side").withColumn(
        "trait_rank", F.row_number().over(rank_window)
    )


def _with_persona(
    deltas_df: DataFrame, spend: str, usage: str, *extra_aggs: str
) -> DataFrame:
    """Aggregate to one row per segment and assign its persona. A missing feature has a delta of 0."""

    def build_delta_expr(feature: str) -> str:
        is_feature = f"feature = {string(feature)}"
        return (
            f"if(any({is_feature}), max(delta_pct) FILTER (WHERE {is_feature}), 0.0D)"
        )

    when_clauses = " ".join(
        f"WHEN {condition} THEN {struct({'persona': string(name), 'next_action': string(action)})}"
        for name, action, condition in PERSONAS
    )
    agg_exprs = (
        f"{build_delta_expr(spend)} AS spend_delta",
        f"{build_delta_expr(usage)} AS usage_delta",
        *extra_aggs,
    )
    segments_df = deltas_df.groupBy(SEGMENT).agg(*map(F.expr, agg_exprs))
    return segments_df.selectExpr("*", f"inline(array(CASE {when_clauses} END))")


def segment_deltas(profile_df: DataFrame) -> DataFrame:
    """Return each segment's percentage difference from the overall mean, per feature."""
    return _with_deltas(profile_df).select(SEGMENT, "feature", "delta_pct")


def segment_traits(profile_df: DataFrame) -> DataFrame:
    """Return each segment's top dominant (above-average) and lacking (below-average) features."""
    return (
        _with_traits(_with_deltas(profile_df))
        .filter(f"side IS NOT NULL AND trait_rank <= {TRAITS_PER_SIDE}")
        .select(SEGMENT, "side", "trait_rank", "feature", "delta_pct")
    )


def segment_personas(
    profile_df: DataFrame, spend: str = SPEND, usage: str = HOURS
) -> DataFrame:
    """Return each segment's spend and usage deltas, with the resulting persona and next action."""
    return _with_persona(_with_deltas(profile_df), spend, usage)


def segment_report(
    profile_df: DataFrame, spend: str = SPEND, usage: str = HOURS
) -> DataFrame:
    """Build one human-readable row per segment with its size, share, persona, traits and next action."""

    def format_traits(side: str) -> str:
        trait = (
            "(trait_rank, format_string('%s (%+.1f%%)', feature, delta_pct) AS text)"
        )
        top_traits = f"collect_list({trait}) FILTER (WHERE side = '{side}' AND trait_rank <= {TRAITS_PER_SIDE})"
        return f"array_join(sort_array({top_traits}).text, ', ') AS {side}"

    def default_if_empty(side: str) -> str:
        return f"if({side} = '', {string(NO_TRAITS_LABEL)}, {side}) AS {side}"

    segments_df = _with_persona(
        _with_traits(_with_deltas(profile_df).repartition(SEGMENT)),
        spend,
        usage,
        "max(n_customers) AS n_customers",
        "max(n_all) AS n_all",
        format_traits("dominant"),
        format_traits("lacking"),
    )
    return segments_df.selectExpr(
        SEGMENT,
        "n_customers",
        f"format_string('%.1f%%', {percentage('n_customers', 'n_all')}) AS share_text",
        "persona",
        default_if_empty("dominant"),
        default_if_empty("lacking"),
        "next_action",
    )


def campaign_members(
    customers: DataFrame, personas_df: DataFrame, key: str = KEY
) -> DataFrame:
    """Deduplicate customers by key and segment, and join their segment's persona and next action."""
    actions_df = broadcast_if_small(
        personas_df.select(SEGMENT, "persona", "next_action"), MAX_SEGMENTS
    )
    members_df = customers.select(key, SEGMENT).distinct()
    return members_df.join(actions_df, SEGMENT).select(
        key, SEGMENT, "persona", "next_action"
    )


def segment_migration(
    before_df: DataFrame, after_df: DataFrame, key: str = KEY
) -> DataFrame:
    """Count the customers present in both tables for each (`from_segment`, `to_segment`) pair.

    `before_df` may contain duplicate rows; `after_df` must have one row per customer.
    """
    from_df = before_df.groupBy(key).agg(F.min(SEGMENT).alias("from_segment"))
    to_df = after_df.select(key, F.col(SEGMENT).alias("to_segment"))
    return (
        from_df.join(to_df, key)
        .groupBy("from_segment", "to_segment")
        .agg(F.count("*").alias("n_customers"))
        .selectExpr(
            "*",
            "n_customers / sum(n_customers) OVER (PARTITION BY from_segment) AS from_share",
        )
    )
