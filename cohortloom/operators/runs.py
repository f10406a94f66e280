"""Queries over the metrics documents written by training runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortloom.frames import with_column_evaluated_once
from cohortloom.functions.json_text import parse_object
from cohortloom.functions.sql import array, string
from cohortloom.operators.elbow import select_k
from cohortloom.operators.quality import compare_quality

# Schema of a run's metrics document.
METRICS_SCHEMA = """
    k_optimo int,
    silhouette_score double,
    trained_at string,
    n_usuarios bigint,
    n_clusters int,
    varianza_pca double,
    explained_variance_ratio array<double>,
    cumulative_variance_ratio array<double>,
    inertia_by_k array<struct<k: int, inertia: double>>,
    silhouette_by_k array<struct<k: int, silhouette: double>>,
    classifier_accuracy double,
    feature_columns array<string>,
    preprocessing_summary struct<
        fuentes: array<string>,
        rows_before_dedup: bigint,
        rows_after_cleaning: bigint,
        duplicate_rows_count: bigint,
        duplicate_ids_preview: array<bigint>,
        columns_before_cleaning: int,
        columns_after_cleaning: int,
        numeric_columns: array<string>,
        nulls_before: map<string, bigint>,
        nulls_after: map<string, bigint>,
        outlier_counts: map<string, bigint>,
        outlier_comparison_file: string,
        scaling_reason: string,
        steps: array<string>,
        validation_checks: struct<required_id_column_present: boolean, numeric_columns_detected: int>
    >,
    comparison_models array<struct<name: string, silhouette: double>>,
    business_takeaway string
"""


def parse_runs(documents_df: DataFrame) -> DataFrame:
    """Append a `readable` flag and the parsed `metrics` struct, which is null unless the text is a JSON object."""
    flagged_df = with_column_evaluated_once(
        documents_df,
        "readable",
        f"{parse_object('metrics_text', StructType())} IS NOT NULL",
    )
    metrics_expr = (
        f"from_json(if(readable, metrics_text, NULL), {string(METRICS_SCHEMA)})"
    )
    return with_column_evaluated_once(flagged_df, "metrics", metrics_expr)


def latest_metrics_text(runs_df: DataFrame) -> str | None:
    """Return the text of the latest readable metrics document, or None if there is none."""
    return (
        runs_df.filter("readable").selectExpr("max_by(metrics_text, run_id)").first()[0]
    )


def model_info(runs_df: DataFrame) -> DataFrame:
    """Summarize each run: K, silhouette, explained variance, business takeaway and challenger models."""
    return runs_df.withColumn(
        "latest", runs_df.selectExpr("max(run_id)").scalar()
    ).selectExpr(
        "run_id",
        "readable",
        "run_id = latest AS is_latest",
        "metrics.k_optimo",
        "metrics.silhouette_score",
        "100 * metrics.varianza_pca AS variance_pct",
        "metrics.business_takeaway",
        "coalesce(metrics.comparison_models.name, array()) AS challenger_names",
        "coalesce(metrics.comparison_models.silhouette, array()) AS challenger_silhouettes",
    )


def _explode_k_curves(runs_df: DataFrame) -> DataFrame:
    """Explode the inertia and silhouette curves by K. A readable run without curves keeps one row with a null K."""
    k_values = "array_union(coalesce(inertia_by_k.k, array()), coalesce(silhouette_by_k.k, array()))"
    return (
        runs_df.filter("readable")
        .select("run_id", "metrics.*")
        .selectExpr("*", f"explode_outer({k_values}) AS k")
        .selectExpr(
            "run_id",
            "k",
            "get(filter(inertia_by_k, point -> point.k = k), 0).inertia AS inertia",
            "get(filter(silhouette_by_k, point -> point.k = k), 0).silhouette AS silhouette",
            "k <=> k_optimo AS is_selected",
        )
    )


def k_curves(runs_df: DataFrame) -> DataFrame:
    """Return one row per run and K, with its inertia, silhouette and whether the run selected that K."""
    return _explode_k_curves(runs_df).filter("k IS NOT NULL")


def reselect_k(runs_df: DataFrame) -> DataFrame:
    """Select K from each readable run's curves, ignoring the K that the run recorded."""
    return select_k(_explode_k_curves(runs_df), "run_id")


def run_history(records_df: DataFrame) -> DataFrame:
    """Return each run's training time, row counts and data quality metrics.

    `records_df` must have `run_id` and the keys of the metrics document as columns.
    """
    return records_df.selectExpr(
        "run_id",
        "try_cast(trained_at AS TIMESTAMP_LTZ) AS trained_at",
        "n_usuarios",
        "classifier_accuracy",
        "feature_columns",
        "preprocessing_summary.fuentes",
        "preprocessing_summary.rows_before_dedup",
        "preprocessing_summary.rows_after_cleaning",
        f"{_sum_map_values('preprocessing_summary.nulls_before')} AS total_nulls",
        f"{_sum_map_values('preprocessing_summary.outlier_counts')} AS total_outliers",
    )


def _sum_map_values(map_expr: str) -> str:
    """Build SQL that sums a map's values, treating nulls as 0 and keeping the last value of a duplicate key."""
    keys = f"map_keys({map_expr})"
    values = f"map_values({map_expr})"
    is_last = (
        f"NOT array_contains(slice({keys}, place + 2, size({keys})), {keys}[place])"
    )
    return f"aggregate(filter({values}, (n, place) -> n IS NOT NULL AND {is_last}), 0L, (a, b) -> a + b)"


def compare_quality_to_training(runs_df: DataFrame, quality_df: DataFrame) -> DataFrame:
    """Compare the source quality metrics of the latest readable run with a `measure_quality` result.

    Metrics that the run did not record are null. If no run is readable, `run_id` and all training
    metrics are null.
    """
    summary_expr = "max_by(metrics.preprocessing_summary, run_id) AS summary"
    latest_run_df = runs_df.filter("readable").selectExpr(
        "max(run_id) AS run_id", summary_expr
    )
    training_quality_df = latest_run_df.selectExpr(
        "summary.rows_before_dedup AS n_rows",
        f"{_sum_map_values('summary.nulls_before')} AS null_cells",
        "summary.duplicate_rows_count AS duplicate_rows",
        f"{_sum_map_values('summary.outlier_counts')} AS outlier_cells",
    )
    run_id = latest_run_df.select("run_id").scalar().alias("run_id")
    return compare_quality(training_quality_df, quality_df).select(
        "metric", run_id, "before_value", "after_value"
    )


def resolve_features(runs_df: DataFrame, available: Sequence[str]) -> DataFrame:
    """Return each run's features in order: its stored list filtered to `available`, or all `available` if it has none."""
    all_features = f"CAST({array(map(string, available))} AS ARRAY<STRING>)"
    stored_features = "metrics.feature_columns"
    matched_features = f"array_distinct(filter({stored_features}, name -> array_contains({all_features}, name)))"
    has_stored_features = f"size({stored_features}) > 0"
    return runs_df.selectExpr(
        "run_id",
        f"posexplode(if({has_stored_features}, {matched_features}, {all_features})) AS (place, feature)",
        f"if({has_stored_features}, 'stored', 'table') AS origin",
    ).selectExpr("run_id", "feature", "place + 1 AS feature_pos", "origin")
