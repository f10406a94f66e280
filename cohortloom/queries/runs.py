"""Queries on past training runs."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import runs
from cohortloom.plans.reporting import archive_runs, export_records
from cohortloom.queries import segments
from cohortloom.schema import feature_columns
from cohortloom.sources.published import RunResults
from cohortloom.sources.tables import Tables
from cohortloom.workspace import resolve_output_folder


def _load_parsed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.parse_runs(Tables(spark, data_dir).run_documents())


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stored run: K, silhouette, explained variance, takeaway and challenger models."""
    return runs.model_info(_load_parsed_runs(spark, data_dir))


def stored_k_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's inertia and silhouette score per K, for the elbow chart."""
    return runs.k_curves(_load_parsed_runs(spark, data_dir))


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select K for each run by the elbow method, falling back to the best silhouette score."""
    return runs.reselect_k(_load_parsed_runs(spark, data_dir))


def resolve_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's ordered feature list against the columns of the published customer table."""
    return runs.resolve_features(
        _load_parsed_runs(spark, data_dir),
        feature_columns(Tables(spark, data_dir).labelled()),
    )


def run_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Archive the metrics documents as typed JSON, and return the history of training runs."""
    return runs.run_history(
        archive_runs(
            Tables(spark, data_dir).run_documents(), resolve_output_folder(spark, out)
        )
    )


def run_quality_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest run's stored data quality metrics with those of the current published table."""
    return runs.compare_quality_to_training(
        _load_parsed_runs(spark, data_dir), segments.published_quality(spark, data_dir)
    )


def export_run_records(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the published run as JSON records, then read back and return its customers and centroids."""
    tables = Tables(spark, data_dir)
    export_dir = f"{resolve_output_folder(spark, out)}/export"
    model = tables.model()
    metrics_text = runs.latest_metrics_text(_load_parsed_runs(spark, data_dir))
    return export_records(
        RunResults(tables.labelled(), model.centroids(spark), metrics_text), export_dir
    )
