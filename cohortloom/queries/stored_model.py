"""Queries that apply, publish or reload the stored model."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import assignment, profiling
from cohortloom.operators.cleaning import fit_cleaning
from cohortloom.plans import reporting
from cohortloom.schema import KEY, SEGMENT
from cohortloom.sources.files import read_csv, write_small_csv
from cohortloom.sources.model_store import load_model, save_model
from cohortloom.sources.published import RunFolder
from cohortloom.sources.tables import Tables
from cohortloom.workspace import resolve_output_folder


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned customer record to the nearest stored centroid and include the distance."""
    tables = Tables(spark, data_dir)
    model = tables.model()
    assigned_df = assignment.with_nearest_centre(
        fit_cleaning(tables.sources()).clean_table(), model
    )
    return assigned_df.selectExpr(
        KEY, SEGMENT, f"sqrt({assignment.SQUARED_DISTANCE}) AS distance"
    )


def segment_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's inertia on the current customers, per segment and in total."""
    tables = Tables(spark, data_dir)
    model = tables.model()
    return assignment.compute_segment_inertia(
        fit_cleaning(tables.sources()).clean_table(), model
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions from published segments to those assigned from the current data."""
    return profiling.segment_migration(
        Tables(spark, data_dir).labelled(), assign_segments(spark, data_dir)
    )


def resegment_and_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the segment report from the current raw sources using the stored model, without retraining."""
    tables = Tables(spark, data_dir)
    return reporting.resegment_and_report(
        tables.sources(), tables.model(), resolve_output_folder(spark, out)
    )


def model_centroids(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the segment centroids to CSV in original units and read them back."""
    centroids_df = Tables(spark, data_dir).model().centroids(spark)
    centroids_dir = RunFolder(resolve_output_folder(spark, out)).centroids
    write_small_csv(centroids_df, centroids_dir)
    return read_csv(spark, centroids_dir, centroids_df.schema)


def model_save_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save and reload the model, and return its parameters per segment and feature."""
    model_dir = RunFolder(resolve_output_folder(spark, out)).model
    save_model(spark, Tables(spark, data_dir).model(), model_dir)
    model = load_model(spark, model_dir)
    centres_df = model.centre_table(spark).unpivot(
        SEGMENT, list(model.features), "feature", "centre"
    )
    return centres_df.join(model.feature_table(spark), "feature").selectExpr(
        SEGMENT,
        "feature",
        "feature_pos",
        "centre",
        "mean_value",
        "scale_value",
        "pc1_loading",
        "pc2_loading",
        f"{model.forest is not None} AS has_forest",
    )
