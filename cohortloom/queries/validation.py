"""Queries that validate and explain the published segments."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import silhouette, split, surrogate
from cohortloom.operators.coercion import get_complete_customers
from cohortloom.operators.forest import (
    PREDICTED,
    ForestAudit,
    ForestSettings,
    audit_segments,
)
from cohortloom.operators.scaling import fit_scaler
from cohortloom.schema import KEY, SEGMENT, feature_columns
from cohortloom.sources.model_store import load_forest, save_forest
from cohortloom.sources.tables import Tables
from cohortloom.workspace import resolve_output_folder, materialize


def _load_complete_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Load the deduplicated published customers with no missing features, and the feature names."""
    labelled_df = Tables(spark, data_dir).labelled()
    features = feature_columns(labelled_df)
    return (
        materialize(get_complete_customers(labelled_df, features), "complete"),
        features,
    )


def _run_forest_audit(spark: SparkSession, data_dir: str) -> ForestAudit:
    customers_df, features = _load_complete_customers(spark, data_dir)
    return audit_segments(
        fit_scaler(customers_df, features).apply(customers_df),
        features,
        ForestSettings(),
    )


def silhouette_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the published segments, per segment and overall."""
    customers_df, features = _load_complete_customers(spark, data_dir)
    return silhouette.silhouette_by_segment(
        fit_scaler(customers_df, features).apply(customers_df), features
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the published customers 75/25 into exact-size train and test sets, stratified by segment."""
    labelled_df = Tables(spark, data_dir).labelled()
    customers_df = get_complete_customers(
        labelled_df, feature_columns(labelled_df)
    ).select(KEY, SEGMENT)
    return split.stratified_split(materialize(customers_df, "complete"))


def forest_audit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return each customer's segment and the prediction of a saved and reloaded random forest."""
    audit = _run_forest_audit(spark, data_dir)
    if audit.forest:
        forest_dir = f"{resolve_output_folder(spark, out)}/forest"
        save_forest(spark, audit.forest, forest_dir)
        audit = replace(audit, forest=load_forest(spark, forest_dir))
    return audit.predictions().select(KEY, SEGMENT, split.IS_TEST, PREDICTED)


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's holdout accuracy and the segments it misclassifies."""
    return _run_forest_audit(spark, data_dir).holdout_accuracy()


def surrogate_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes of a depth-3 surrogate decision tree that explains the segments in original units."""
    customers_df, features = _load_complete_customers(spark, data_dir)
    return surrogate.describe_nodes(
        surrogate.fit_tree(customers_df, features), customers_df
    ).drop("rule_text")


def segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract if-then rules for the segments, each with its support and purity."""
    customers_df, features = _load_complete_customers(spark, data_dir)
    return surrogate.segment_rules(
        surrogate.fit_tree(customers_df, features), customers_df
    )
