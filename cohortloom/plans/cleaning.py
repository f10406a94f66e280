"""Cleaning job: builds a clean feature table and its audit trail from two raw sources."""

import json
import logging

from pyspark.sql import DataFrame

from cohortloom.operators.audit import (
    cleaning_summary,
    outlier_audit,
    format_outlier_audit_csv,
    build_rules_table,
)
from cohortloom.operators.cleaning import FittedCleaning, fit_cleaning
from cohortloom.operators.records import REJECT_SCHEMA
from cohortloom.plans.ingest import SOURCE_REJECT_SCHEMA, Inputs
from cohortloom.session import run_concurrently
from cohortloom.sources.files import (
    empty_earlier_output,
    write_csv,
    write_gzipped_csv_text,
    write_parquet,
    write_small_csv,
)
from cohortloom.sources.published import RunFolder
from cohortloom.storage import write_text

log = logging.getLogger(__name__)

SCALING_REASON = "K-Means measures Euclidean distance, so unscaled features would count by their unit."
CLEANING_STEPS = (
    "Join usage and profiles on the customer key.",
    "Keep each customer's first row.",
    "Turn features into numbers and fill gaps with the median.",
    "Clip values to the quartile fences.",
    "Standardize the features for clustering.",
    "Project onto two principal components for the map.",
)


def clean_customers(
    inputs: Inputs, run_folder: RunFolder, exact: bool = True
) -> FittedCleaning:
    """Clean the sources and write the clean table, outlier audit, cleaning rules and summary.

    Nothing is written if the sources lack the join key, have no customers in common or have an empty feature.
    """
    cleaning = fit_cleaning(inputs.sources, exact).require_usable()
    publish_cleaning(cleaning, inputs, run_folder)
    return cleaning


def publish_cleaning(
    cleaning: FittedCleaning, inputs: Inputs, run_folder: RunFolder
) -> dict:
    """Write the cleaning outputs and return the summary that was written."""
    spark = cleaning.customers.sparkSession

    def overwrite_rejects(
        rejects_df: DataFrame | None, folder: str, schema: str
    ) -> None:
        if rejects_df is None:
            empty_earlier_output(spark, folder, schema)
        elif count := write_parquet(rejects_df, folder).count():
            log.warning(
                "%d records could not be used; they are listed in %s", count, folder
            )

    summary, *_ = run_concurrently(
        spark,
        lambda: _build_summary_document(cleaning, inputs, run_folder),
        lambda: write_small_csv(build_rules_table(cleaning), run_folder.cleaning_rules),
        lambda: write_csv(cleaning.clean_table(), run_folder.clean),
        lambda: write_outlier_audit(cleaning, run_folder.outlier_audit),
        lambda: overwrite_rejects(
            inputs.backup_rejects, run_folder.backup_rejects, REJECT_SCHEMA
        ),
        lambda: overwrite_rejects(
            inputs.source_rejects, run_folder.source_rejects, SOURCE_REJECT_SCHEMA
        ),
    )
    write_text(
        spark,
        run_folder.cleaning_summary,
        json.dumps(summary, indent=2, ensure_ascii=False),
    )
    return summary


def write_outlier_audit(cleaning: FittedCleaning, folder: str) -> None:
    """Write the audit as gzipped CSV. With two rows per feature value, it is by far the largest output."""
    write_gzipped_csv_text(
        format_outlier_audit_csv(cleaning), outlier_audit(cleaning).columns, folder
    )


def _build_summary_document(
    cleaning: FittedCleaning, inputs: Inputs, run_folder: RunFolder
) -> dict:
    metrics = cleaning_summary(cleaning).first().asDict()
    for metric_name in ("nulls_before", "nulls_after", "outlier_counts"):
        metrics[metric_name] = dict(zip(cleaning.features, metrics[metric_name]))
    return {
        "fuentes": list(inputs.sources.names),
        **metrics,
        "outlier_comparison_file": run_folder.outlier_audit,
        "scaling_reason": SCALING_REASON,
        "steps": list(CLEANING_STEPS),
        "validation_checks": {
            "required_id_column_present": not inputs.sources.without_key,
            "numeric_columns_detected": len(cleaning.features),
        },
    }
