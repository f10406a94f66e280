"""Queries that scale, project and cluster the clean customers."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.frames import create_small_dataframe
from cohortloom.operators import ward
from cohortloom.operators.cleaning import fit_cleaning
from cohortloom.operators.kmeans import KMeansSettings, fit_kmeans, refit
from cohortloom.operators.microclusters import build_micro_clusters
from cohortloom.operators.pca import (
    build_explained_variance_table,
    fit_components,
    with_components,
)
from cohortloom.operators.points import Labelling, Points
from cohortloom.operators.silhouette import silhouettes
from cohortloom.operators.sweep import sweep_k
from cohortloom.plans.training import standardize
from cohortloom.schema import COMPONENTS, KEY
from cohortloom.sources.files import write_parquet
from cohortloom.sources.tables import Tables
from cohortloom.workspace import resolve_output_folder

DEFAULT_K = 4
KMEANS_SETTINGS = KMeansSettings()


def standardize_features(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the clean customers' features as z-scores, and save the fitted scaler for scoring."""
    scaler, points = standardize(fit_cleaning(Tables(spark, data_dir).sources()))
    write_parquet(scaler.to_frame(spark), f"{resolve_output_folder(spark, out)}/scaler")
    return points.frame


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each clean customer onto the first two principal components."""
    cleaning = fit_cleaning(Tables(spark, data_dir).sources())
    scaler, points = standardize(cleaning)
    components = fit_components(points.frame, points.features)
    return with_components(cleaning.clean_table(), scaler, components.loadings).select(
        KEY, *COMPONENTS
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance and feature loadings of the first two principal components."""
    _, points = standardize(fit_cleaning(Tables(spark, data_dir).sources()))
    return build_explained_variance_table(
        spark, fit_components(points.frame, points.features), points.features
    )


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Fit K-Means (best of ten initializations) and return each segment's size, inertia and unscaled centroid."""
    scaler, points = standardize(fit_cleaning(Tables(spark, data_dir).sources()))
    return fit_kmeans(
        points, build_micro_clusters(points, KMEANS_SETTINGS.seed), k, KMEANS_SETTINGS
    ).to_frame(spark, scaler, range(k))


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit K-Means on the current customers, starting from the saved centroids to keep segment IDs stable."""
    tables = Tables(spark, data_dir)
    model = tables.model()
    cleaning = fit_cleaning(tables.sources())
    points = Points(
        model.scaler.apply(cleaning.clean_table()), model.features, cleaning.n_customers
    )
    fit, iterations = refit(points, model.centres, KMEANS_SETTINGS)
    segments_df = fit.to_frame(spark, model.scaler, model.segments)
    return segments_df.selectExpr(
        "segment", f"{iterations} AS n_rounds", "* EXCEPT (segment)"
    )


def k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inertia, silhouette score and centroids for each K from 2 to 8, flagging the selected K."""
    _, points = standardize(fit_cleaning(Tables(spark, data_dir).sources()))
    with points.cached():
        return sweep_k(
            points, build_micro_clusters(points, KMEANS_SETTINGS.seed), KMEANS_SETTINGS
        ).to_frame(spark)


def ward_segments(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Assign each clean customer to a segment using Ward's hierarchical clustering."""
    _, points = standardize(fit_cleaning(Tables(spark, data_dir).sources()))
    return ward.assign_ward_segments(
        points, build_micro_clusters(points, KMEANS_SETTINGS.seed), k
    )


def ward_challenger(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Compare K-Means and Ward silhouette scores for a given K. K-Means is always flagged as the champion model."""
    _, points = standardize(fit_cleaning(Tables(spark, data_dir).sources()))
    micro_clusters = build_micro_clusters(points, KMEANS_SETTINGS.seed)
    models = {
        "kmeans": Labelling.by_nearest(
            fit_kmeans(points, micro_clusters, k, KMEANS_SETTINGS).centres
        ),
        "ward": ward.fit_ward_labelling(micro_clusters, k),
    }
    scores = silhouettes(points, list(models.values()), KMEANS_SETTINGS.seed)
    rows = (
        (name, k, points.count, score.mean, name == "kmeans")
        for name, score in zip(models, scores)
    )
    schema = "model_name string, k int, n_customers bigint, silhouette double, is_champion boolean"
    return create_small_dataframe(spark, rows, schema)
