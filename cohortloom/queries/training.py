"""Queries that run the training job end to end."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortloom.functions.sql import array, quote
from cohortloom.operators.runs import parse_runs
from cohortloom.plans import reporting, scoring
from cohortloom.plans.ingest import Locations
from cohortloom.plans.training import train
from cohortloom.schema import SEGMENT, feature_columns
from cohortloom.sources.published import RunFolder, as_run_documents, read_metrics
from cohortloom.sources.tables import (
    PROFILE_DUMP_TABLE,
    PROFILES_TABLE,
    USAGE_TABLE,
    Tables,
)
from cohortloom.workspace import resolve_output_folder


def _get_source_locations(tables: Tables) -> Locations:
    return Locations(
        tables.path(USAGE_TABLE),
        tables.path(PROFILES_TABLE),
        tables.path(PROFILE_DUMP_TABLE),
    )


def train_segmentation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and publish a run, and return its customers with their segments and principal components."""
    return train(
        spark,
        _get_source_locations(Tables(spark, data_dir)),
        RunFolder(resolve_output_folder(spark, out)),
    ).customers


def run_metrics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and publish a run, and return the key metrics from its metrics document."""
    run_folder = RunFolder(resolve_output_folder(spark, out))
    train(spark, _get_source_locations(Tables(spark, data_dir)), run_folder)
    metrics_df = parse_runs(
        as_run_documents(spark, read_metrics(spark, run_folder.metrics))
    ).select("metrics.*")
    return metrics_df.selectExpr(
        "n_usuarios",
        "feature_columns",
        "varianza_pca",
        "k_optimo",
        "n_clusters",
        "silhouette_score",
        "inertia_by_k",
        "silhouette_by_k",
        "classifier_accuracy",
        "comparison_models[0].silhouette AS challenger_silhouette",
        "business_takeaway",
    )


def train_then_score(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train, score the pending requests, and return each centroid with its customer and request counts."""
    tables = Tables(spark, data_dir)
    run_folder = RunFolder(resolve_output_folder(spark, out))
    customers_df, model, scoring_result = scoring.train_then_score(
        spark, _get_source_locations(tables), tables.requests(), run_folder
    )
    summary_df = model.centroids(spark)
    for count_col, df in (
        ("n_customers", customers_df),
        ("n_requests", scoring_result.responses),
    ):
        summary_df = summary_df.join(
            df.groupBy(SEGMENT).agg(F.count("*").alias(count_col)), SEGMENT, "left"
        )
    count_cols = ["n_customers", "n_requests"]
    return summary_df.fillna(0, count_cols).select(
        SEGMENT, *count_cols, *model.features
    )


def dashboard_from_training(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train, rebuild the dashboard from the published files, and return its segments with summary metrics."""
    output_dir = resolve_output_folder(spark, out)
    locations = _get_source_locations(Tables(spark, data_dir))
    run = reporting.train_then_report(
        spark, locations, RunFolder(f"{output_dir}/run"), f"{output_dir}/dashboard"
    )

    def read_report(name: str) -> DataFrame:
        return spark.read.parquet(f"{output_dir}/dashboard/{name}")

    def build_quality_expr(value_col: str) -> str:
        metrics = ("rows", "null_cells", "duplicate_rows", "outliers")
        return array(
            f"max({value_col}) FILTER (WHERE metric = '{metric}')" for metric in metrics
        )

    summary_metrics = {
        "k_curves": read_report("stored_k_curves").selectExpr(
            "sort_array(collect_list((k, inertia, silhouette)))"
        ),
        **{
            name: read_report("model_info").select(name)
            for name in ("k_optimo", "silhouette_score", "variance_pct")
        },
        "quality_before": read_report("run_quality_comparison").selectExpr(
            build_quality_expr("before_value")
        ),
        "quality_after": read_report("run_quality_comparison").selectExpr(
            build_quality_expr("after_value")
        ),
    }
    centroids_df = run.centroids.selectExpr(
        SEGMENT, f"{array(map(quote, feature_columns(run.centroids)))} AS centre"
    )
    segments_df = centroids_df.join(read_report("segment_report"), SEGMENT)
    return segments_df.select(
        "*",
        *(
            metric_df.scalar().alias(name)
            for name, metric_df in summary_metrics.items()
        ),
    )
