"""Queries that load, validate, join and deduplicate the raw sources."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import integration, quality
from cohortloom.operators.coercion import infer_types
from cohortloom.operators.records import load_records
from cohortloom.plans import ingest
from cohortloom.schema import PROFILE_SCHEMA, feature_columns
from cohortloom.sources.tables import USAGE_TABLE, Tables
from cohortloom.workspace import resolve_output_folder


def load_profiles(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the profile dump into a typed table with a unique key, and quarantine invalid lines."""
    return ingest.load_profiles(
        Tables(spark, data_dir).profile_lines(),
        resolve_output_folder(spark, out),
        strict,
    ).table


def profile_load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of the profile dump that would fail a strict load, with its rejection reason."""
    _, rejected_df = load_records(
        Tables(spark, data_dir).profile_lines(), PROFILE_SCHEMA
    )
    return rejected_df


def infer_usage_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each usage column's data type and count its empty, integer, decimal and non-numeric values."""
    usage = Tables(spark, data_dir).read(USAGE_TABLE)
    return infer_types(usage, feature_columns(usage))


def validate_sources(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that the sources contain the join key, produce a non-empty join and have usable features."""
    return quality.validate_sources(Tables(spark, data_dir).sources(), strict)


def join_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join usage rows to their profiles, without any cleaning."""
    return integration.join_sources(Tables(spark, data_dir).sources())


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all joined rows with a duplicate customer key, flagging the row that deduplication keeps."""
    return integration.find_duplicate_key_rows(Tables(spark, data_dir).sources())


def duplicate_key_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten duplicate customer keys in the join, in order of first appearance."""
    return integration.preview_duplicate_keys(
        integration.find_duplicate_keys(Tables(spark, data_dir).sources())
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first joined row for each customer, with features cast to numeric and nulls not yet imputed."""
    return integration.deduplicate_customers(Tables(spark, data_dir).sources()).drop(
        integration.N_ROWS
    )
