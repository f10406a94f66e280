"""Jobs that build dashboard and marketing tables from a segmentation."""

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortloom.errors import InvalidSourceError, NotEnoughDataError, describe_error
from cohortloom.frames import select_by_name, create_small_dataframe
from cohortloom.functions.sql import string
from cohortloom.operators import maps, profiling, runs
from cohortloom.operators.assignment import with_segment
from cohortloom.operators.boxplots import compute_exact_box_stats
from cohortloom.operators.cleaning import fit_cleaning
from cohortloom.operators.coercion import (
    coerce_numeric,
    get_complete_customers,
    is_complete,
)
from cohortloom.operators.integration import Sources, join_sources
from cohortloom.operators.model import SegmentModel
from cohortloom.operators.quality import compare_quality, measure_quality
from cohortloom.operators.quantiles import compute_grouped_and_pooled_distributions
from cohortloom.operators.surrogate import fit_tree, segment_rules
from cohortloom.plans.ingest import Locations
from cohortloom.plans.training import TrainingSettings, train
from cohortloom.schema import KEY, LINE_NO, SEGMENT, feature_columns
from cohortloom.session import run_concurrently
from cohortloom.sources.files import (
    read_csv,
    read_json,
    write_csv,
    write_json,
    write_parquet,
)
from cohortloom.sources.published import (
    RunSchemas,
    PublishedRun,
    RunResults,
    RunFolder,
    open_run,
    read_export,
    write_export,
)
from cohortloom.workspace import materialize, temporary_tables

log = logging.getLogger(__name__)

RULES_SCHEMA = "rule_text string, segment bigint, support bigint, purity double"


class RunProfile(NamedTuple):
    """A run's reported features and their materialized `profile_segments` result."""

    features: list[str]
    table: DataFrame


def profile_run(run: PublishedRun) -> RunProfile:
    """Compute the segment profile shared by a run's reports. Raises if the run has no features or no customers."""
    customers = run.customers
    model = run.model
    history = runs.parse_runs(run.documents)
    recorded_features = (
        model.features
        if model
        else history.selectExpr("max_by(metrics.feature_columns, run_id)").first()[0]
    )
    features = feature_columns(customers, recorded_features)
    if not features:
        raise InvalidSourceError(
            "the published customers have none of the run's features"
        )
    profile = materialize(profiling.profile_segments(customers, features), "profile")
    if profile.isEmpty():
        raise NotEnoughDataError("the published run has no customers")
    return RunProfile(features, profile)


def refresh_dashboard(
    run: PublishedRun, folder: str, run_profile: RunProfile | None = None
) -> DataFrame:
    """Rebuild every dashboard table under `folder` and return a manifest of table names and row counts.

    Without a model, the component map falls back to the customers' `pc1` and `pc2` columns, if present.
    `segment_rules` is written on a best-effort basis: if no tree can be fitted, a warning is logged
    and the table is left empty. The other tables are unaffected.
    """
    customers = run.customers
    model = run.model
    history = runs.parse_runs(run.documents)
    features, profile = run_profile or profile_run(run)

    report_builders: dict[str, Callable[[], DataFrame]] = {
        "segment_map_features": lambda: maps.build_feature_map(
            customers, run.centroids
        ),
        "segment_map_components": lambda: (
            maps.build_component_map(customers, model)
            if model
            else maps.build_published_component_map(customers)
        ),
        "feature_ranges": lambda: profiling.feature_ranges_from_profile(profile),
        "segment_sizes": lambda: profiling.segment_sizes_from_profile(profile),
        "segment_means": lambda: profiling.segment_means(profile, features),
        "segment_kpis": lambda: profiling.segment_kpis(
            profile, feature_columns(customers, profiling.KPIS)
        ),
        "segment_zscores": lambda: profiling.segment_zscores(profile),
        "segment_report": lambda: profiling.segment_report(profile),
        "model_info": lambda: runs.model_info(history),
        "stored_k_curves": lambda: runs.k_curves(history),
    }
    spark = customers.sparkSession

    def write_report(name: str, build_report: Callable[[], DataFrame]) -> DataFrame:
        return _build_manifest_entry(
            name, write_parquet(build_report(), f"{folder}/{name}")
        )

    def write_quartile_reports() -> DataFrame:
        numeric_df = coerce_numeric(customers, features)
        segment_dists, pooled_dists = compute_grouped_and_pooled_distributions(
            numeric_df, features, SEGMENT, is_complete(features)
        )
        quality_entry, box_stats_entry = run_concurrently(
            spark,
            partial(
                write_report,
                "published_quality",
                lambda: measure_quality(numeric_df, features, pooled_dists),
            ),
            partial(
                write_report,
                "segment_box_stats",
                lambda: compute_exact_box_stats(customers, features, segment_dists),
            ),
        )
        return quality_entry.unionByName(box_stats_entry)

    def write_rules() -> None:
        try:
            with temporary_tables(spark, "complete") as materialize_temp:
                complete_df = materialize_temp(
                    get_complete_customers(customers, features)
                )
                write_parquet(
                    segment_rules(fit_tree(complete_df, features), complete_df),
                    f"{folder}/segment_rules",
                )
        except Exception as error:
            log.warning(
                "The segments could not be explained by rules. %s",
                describe_error(error),
            )
            write_parquet(
                create_small_dataframe(spark, [], RULES_SCHEMA),
                f"{folder}/segment_rules",
            )

    report_tasks = (
        partial(write_report, name, build_report)
        for name, build_report in report_builders.items()
    )
    _, *manifest_entries = run_concurrently(
        spark, write_rules, write_quartile_reports, *report_tasks
    )
    return reduce(DataFrame.unionByName, manifest_entries)


def write_run_reports(
    run: PublishedRun, folder: str, run_profile: RunProfile | None = None
) -> DataFrame:
    """Refresh the dashboard, write the pre- and post-cleaning data quality comparison, and return the manifest."""
    manifest = refresh_dashboard(run, folder, run_profile)
    name = "run_quality_comparison"
    quality_df = run.customers.sparkSession.read.parquet(f"{folder}/published_quality")
    comparison = runs.compare_quality_to_training(
        runs.parse_runs(run.documents), quality_df
    )
    return manifest.union(
        _build_manifest_entry(name, write_parquet(comparison, f"{folder}/{name}"))
    )


def write_run_outputs(run: PublishedRun, folder: str) -> DataFrame:
    """Write a run's reports, campaign lists and export, and return a manifest of the outputs."""
    run_profile = profile_run(run)
    manifest = write_run_reports(run, folder, run_profile)
    campaigns, records = run_concurrently(
        run.customers.sparkSession,
        lambda: write_campaign_lists(run.customers, folder, run_profile),
        lambda: export_run(run, f"{folder}/export"),
    )
    return manifest.union(_build_manifest_entry("campaign_lists", campaigns)).union(
        _build_manifest_entry("export_run_records", records)
    )


def train_then_report(
    spark: SparkSession,
    locations: Locations,
    run: RunFolder,
    folder: str,
    settings: TrainingSettings = TrainingSettings(),
) -> PublishedRun:
    """Train and publish, then write reports from the published files. If training fails, no report is modified."""
    train(spark, locations, run, settings)
    published_run = open_run(spark, run)
    write_run_reports(published_run, folder)
    return published_run


def _build_manifest_entry(name: str, report_df: DataFrame) -> DataFrame:
    return report_df.selectExpr(f"{string(name)} AS report_name", "count(1) AS n_rows")


def export_run(run: PublishedRun, folder: str) -> DataFrame:
    """Export a published run's customers, centroids and latest metrics using `export_records`."""
    metrics_text = runs.latest_metrics_text(runs.parse_runs(run.documents))
    return export_records(
        RunResults(run.customers, run.centroids, metrics_text), folder
    )


def export_records(results: RunResults, folder: str) -> DataFrame:
    """Export a run as JSON records, then read back and return its customers and centroids, tagged by `kind`."""
    features = feature_columns(results.centroids)
    write_export(results, folder)
    schemas = RunSchemas(features, has_components=False)
    customers, centroids, _ = read_export(
        results.customers.sparkSession, folder, schemas
    )
    records = customers.selectExpr("'customer' AS kind", "*").unionByName(
        centroids.selectExpr("'centroid' AS kind", "*"), allowMissingColumns=True
    )
    return select_by_name(records, "kind", KEY, SEGMENT, *features)


def resegment_and_report(
    sources: Sources, model: SegmentModel, folder: str
) -> DataFrame:
    """Clean the current sources and assign segments with a saved model, without retraining.

    Writes `folder/customers` as CSV and `folder/segment_report` as Parquet, and returns the report.
    """
    cleaning = fit_cleaning(sources)
    customers = with_segment(cleaning.clean_table(), model)
    report = profiling.segment_report(
        profiling.profile_segments(customers, cleaning.features)
    )
    saved_report, _ = run_concurrently(
        customers.sparkSession,
        lambda: write_parquet(report, f"{folder}/segment_report"),
        lambda: write_csv(customers, f"{folder}/customers"),
    )
    return saved_report


def write_campaign_lists(
    customers: DataFrame, folder: str, run_profile: RunProfile | None = None
) -> DataFrame:
    """Write customer lists as CSV to `folder/campaigns`, partitioned by action, then read back and return them.

    Passing a `run_profile` for these customers avoids an extra scan, provided its features cover every KPI.
    """
    kpis = feature_columns(customers, profiling.KPIS)
    if run_profile and set(kpis) <= set(run_profile.features):
        profile = run_profile.table
    else:
        profile = profiling.profile_segments(customers, kpis)
    members = profiling.campaign_members(customers, profiling.segment_personas(profile))
    write_csv(members, f"{folder}/campaigns", partition_by=["next_action"])
    return read_csv(customers.sparkSession, f"{folder}/campaigns", members.schema)


def build_quality_report(sources: Sources) -> DataFrame:
    """Compare row, null, duplicate and outlier counts between the raw join and the clean table.

    Usage values are parsed once, before the join, and reused for cleaning. This is safe because the join
    contains every usage row that cleaning could keep, and fan-out from duplicate profiles does not
    change any customer's first row.
    """
    features = sources.features
    numeric_df = coerce_numeric(sources.usage, sources.usage_features)
    joined_df = materialize(join_sources(replace(sources, usage=numeric_df)), "joined")

    def measure_raw_quality() -> DataFrame:
        return measure_quality(joined_df.drop(LINE_NO), features)

    def measure_clean_quality() -> DataFrame:
        cleaning = fit_cleaning(
            replace(sources, usage=select_by_name(joined_df, *numeric_df.columns))
        )
        return measure_quality(cleaning.clean_table(), features, cleaning.cleaned)

    return compare_quality(
        *run_concurrently(
            sources.usage.sparkSession, measure_raw_quality, measure_clean_quality
        )
    )


def archive_runs(documents: DataFrame, folder: str) -> DataFrame:
    """Archive parseable metrics documents as typed JSON records, then read back and return them.

    Records are written to `folder/runs`; malformed documents are quarantined in `folder/unreadable`.
    """
    spark = documents.sparkSession
    parsed_df = runs.parse_runs(documents)
    records = parsed_df.filter("readable").select("run_id", "metrics.*")
    run_concurrently(
        spark,
        lambda: write_json(records, f"{folder}/runs"),
        lambda: write_json(
            parsed_df.filter("NOT readable").select(documents.columns),
            f"{folder}/unreadable",
        ),
    )
    return read_json(spark, f"{folder}/runs", records.schema)
