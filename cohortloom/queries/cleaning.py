"""Queries for data cleaning and its audit trail."""

from pyspark.sql import DataFrame, SparkSession

from cohortloom.operators import audit
from cohortloom.operators.cleaning import FittedCleaning, fit_cleaning
from cohortloom.plans import cleaning as job
from cohortloom.plans import reporting
from cohortloom.plans.ingest import Inputs
from cohortloom.sources.published import RunFolder
from cohortloom.sources.tables import Tables
from cohortloom.workspace import resolve_output_folder


def _fit_cleaning_from_sources(
    spark: SparkSession, data_dir: str, exact: bool = True
) -> FittedCleaning:
    return fit_cleaning(Tables(spark, data_dir).sources(), exact)


def clean_customers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return one deduplicated, median-imputed and clipped feature row per customer, and write the audit trail."""
    inputs = Inputs(Tables(spark, data_dir).sources())
    return job.clean_customers(
        inputs, RunFolder(resolve_output_folder(spark, out))
    ).clean_table()


def clean_customers_approx(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the clean table using approximate medians and IQR fences, which takes fewer passes over the data."""
    inputs = Inputs(Tables(spark, data_dir).sources())
    cleaning = job.clean_customers(
        inputs, RunFolder(resolve_output_folder(spark, out)), exact=False
    )
    return cleaning.clean_table(keep_line=True)


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's imputed median and its null counts before and after imputation."""
    return audit.build_imputation_audit(_fit_cleaning_from_sources(spark, data_dir))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's exact quartiles, IQR fences and number of clipped values."""
    return audit.build_fence_audit(_fit_cleaning_from_sources(spark, data_dir)).select(
        "feature", "q1", "q3", "lo", "hi", "n_outliers"
    )


def iqr_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's approximate median, quartiles and IQR fences, with exact counts based on them."""
    return audit.build_fence_audit(
        _fit_cleaning_from_sources(spark, data_dir, exact=False)
    )


def outlier_audit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write and return all values before and after clipping for each feature that has outliers."""
    cleaning = _fit_cleaning_from_sources(spark, data_dir)
    job.write_outlier_audit(
        cleaning, RunFolder(resolve_output_folder(spark, out)).outlier_audit
    )
    return audit.outlier_audit(cleaning)


def clipping_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for each feature before and after clipping."""
    return audit.summarize_clipping_effect(_fit_cleaning_from_sources(spark, data_dir))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row cleaning summary covering rows, duplicates, columns, nulls and outliers."""
    return audit.cleaning_summary(_fit_cleaning_from_sources(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null, duplicate and outlier counts before and after cleaning."""
    return reporting.build_quality_report(Tables(spark, data_dir).sources())
