"""The training job: read, clean, choose K, cluster, project, validate and publish."""

import json
import logging
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortloom.errors import NotEnoughDataError
from cohortloom.operators.assignment import with_segment
from cohortloom.operators.cleaning import FittedCleaning, fit_cleaning
from cohortloom.operators.forest import ForestAudit, ForestSettings, audit_segments
from cohortloom.operators.kmeans import KMeansSettings
from cohortloom.operators.microclusters import NUM_MICRO_CLUSTERS, build_micro_clusters
from cohortloom.operators.model import SegmentModel
from cohortloom.operators.pca import (
    PrincipalComponents,
    fit_components,
    with_components,
)
from cohortloom.operators.points import Points
from cohortloom.operators.scaling import Scaler, fit_scaler
from cohortloom.operators.silhouette import PIVOTS_FOR_OVERALL_SCORE, silhouettes
from cohortloom.operators.sweep import MAX_K, KSweepResult, sweep_k
from cohortloom.operators.ward import fit_ward_labelling
from cohortloom.plans.cleaning import publish_cleaning
from cohortloom.plans.ingest import Locations, open_inputs
from cohortloom.schema import LINE_NO, REQUEST_SCHEMA, SPEND
from cohortloom.session import run_concurrently
from cohortloom.sources.files import empty_earlier_output
from cohortloom.sources.model_store import save_model
from cohortloom.sources.published import RunFolder, publishing, write_tables
from cohortloom.storage import exists, write_text
from cohortloom.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Training configuration. `exact_quantiles=False` cleans with approximate medians and IQR fences.

    `micro_clusters` is the number of micro-clusters that seed K-Means and that Ward merges, so Ward is exact
    up to that many distinct customers. Raising `silhouette_pivots` (per segment) brings the silhouette
    scores closer to their exact pairwise values.
    """

    max_k: int = MAX_K
    exact_quantiles: bool = True
    kmeans: KMeansSettings = KMeansSettings()
    forest: ForestSettings = ForestSettings()
    micro_clusters: int = NUM_MICRO_CLUSTERS
    silhouette_pivots: int = PIVOTS_FOR_OVERALL_SCORE


@dataclass(frozen=True)
class Segmentation:
    """A fitted model, its segmented customers (with their usage `line_no`) and its evaluation results."""

    model: SegmentModel
    numbered_customers: DataFrame
    n_customers: int
    sweep: KSweepResult
    components: PrincipalComponents
    audit: ForestAudit
    ward_silhouette: float

    @property
    def customers(self) -> DataFrame:
        return self.numbered_customers.drop(LINE_NO)

    @cached_property
    def forest_accuracy(self) -> float:
        """Accuracy on the full holdout set, computed lazily so a job can run it concurrently with its writes."""
        return self.audit.holdout_accuracy().select("accuracy").first().accuracy


def standardize(cleaning: FittedCleaning) -> tuple[Scaler, Points]:
    """Fit the scaler on the clean customers, and return it with their standardized points."""
    clean_df = cleaning.clean_table()
    scaler = fit_scaler(clean_df, cleaning.features)
    return scaler, Points(
        scaler.apply(clean_df), cleaning.features, cleaning.n_customers, cleaning.key
    )


def fit_segmentation(
    cleaning: FittedCleaning, settings: TrainingSettings
) -> Segmentation:
    """Fit and validate a model. If spend is a feature, segments are numbered by ascending spend."""
    scaler, points = standardize(cleaning)
    points = replace(points, seed=settings.kmeans.seed)
    with points.cached():
        return _fit_standardized(cleaning, scaler, points, settings)


def _fit_standardized(
    cleaning: FittedCleaning, scaler: Scaler, points: Points, settings: TrainingSettings
) -> Segmentation:
    spark = cleaning.customers.sparkSession
    features = cleaning.features
    micro_clusters, components = run_concurrently(
        spark,
        lambda: build_micro_clusters(
            points, settings.kmeans.seed, settings.micro_clusters
        ),
        lambda: fit_components(points.frame, features),
    )
    sweep = sweep_k(
        points,
        micro_clusters,
        settings.kmeans,
        settings.max_k,
        settings.silhouette_pivots,
    )
    best_fit = sweep.fits[sweep.chosen_k].ordered_by(
        features.index(SPEND) if SPEND in features else 0
    )
    if not best_fit.sizes.all():
        raise NotEnoughDataError(
            f"{best_fit.k} segments need {best_fit.k} customers that differ in their features"
        )
    model = SegmentModel(
        scaler,
        tuple(range(best_fit.k)),
        best_fit.centres,
        components.loadings,
        rules=cleaning.rules,
    )
    segmented_df = with_components(
        with_segment(cleaning.clean_table(keep_line=True), model),
        scaler,
        components.loadings,
    )
    customers = materialize(segmented_df, "segmented")

    def run_forest_audit() -> ForestAudit:
        return audit_segments(
            scaler.apply(customers), features, settings.forest, cleaning.key
        )

    def compute_ward_silhouette() -> float:
        ward_labelling = fit_ward_labelling(micro_clusters, best_fit.k)
        return silhouettes(
            points, [ward_labelling], settings.kmeans.seed, settings.silhouette_pivots
        )[0].mean

    audit, ward_silhouette = run_concurrently(
        spark, run_forest_audit, compute_ward_silhouette
    )
    return Segmentation(
        replace(model, forest=audit.forest),
        customers,
        points.count,
        sweep,
        components,
        audit,
        ward_silhouette,
    )


def train(
    spark: SparkSession,
    locations: Locations,
    run: RunFolder,
    settings: TrainingSettings = TrainingSettings(),
) -> Segmentation:
    """Train on the sources at `locations` and publish the run, overwriting all previous outputs.

    Nothing is written until the model is fitted, so a failed fit leaves the previous run intact.
    The run's status file reads "complete" only while all outputs belong to the same run.
    """
    inputs = open_inputs(spark, locations)
    cleaning = fit_cleaning(inputs.sources, settings.exact_quantiles).require_usable()
    segmentation = fit_segmentation(cleaning, settings)

    with publishing(spark, run):
        cleaning_summary, *_ = run_concurrently(
            spark,
            lambda: publish_cleaning(cleaning, inputs, run),
            lambda: save_model(spark, segmentation.model, run.model),
            lambda: write_tables(
                segmentation.customers, segmentation.model.centroids(spark), run
            ),
            lambda: _invalidate_stale_responses(spark, run),
            lambda: segmentation.forest_accuracy,
        )
        metrics = build_metrics_document(segmentation, cleaning_summary)
        write_text(
            spark, run.metrics, json.dumps(metrics, indent=2, ensure_ascii=False)
        )
    log.info("%s", metrics["business_takeaway"])
    return segmentation


def _invalidate_stale_responses(spark: SparkSession, run: RunFolder) -> None:
    """Clear responses that refer to a previous run's segments. Streaming sinks have no `_SUCCESS` marker and are kept."""
    if exists(spark, f"{run.answers}/_SUCCESS"):
        empty_earlier_output(spark, run.answers, REQUEST_SCHEMA)


def build_metrics_document(segmentation: Segmentation, cleaning_summary: dict) -> dict:
    """Build a run's metrics document, matching the keys and types of `operators.runs.METRICS_SCHEMA`."""
    sweep = segmentation.sweep
    ratios = segmentation.components.variance_ratios
    k = sweep.chosen_k
    silhouette = sweep.silhouettes[sweep.chosen_k]
    return {
        "k_optimo": k,
        "silhouette_score": silhouette,
        "trained_at": datetime.now(UTC).isoformat(),
        "n_usuarios": segmentation.n_customers,
        "n_clusters": len(segmentation.model.segments),
        "varianza_pca": float(ratios.sum()),
        "explained_variance_ratio": ratios.round(4).tolist(),
        "cumulative_variance_ratio": ratios.cumsum().round(4).tolist(),
        "inertia_by_k": [
            {"k": candidate_k, "inertia": fit.inertia}
            for candidate_k, fit in sweep.fits.items()
        ],
        "silhouette_by_k": [
            {"k": candidate_k, "silhouette": score}
            for candidate_k, score in sweep.silhouettes.items()
        ],
        "classifier_accuracy": segmentation.forest_accuracy,
        "feature_columns": list(segmentation.model.features),
        "preprocessing_summary": cleaning_summary,
        "comparison_models": [
            {"name": "ward", "silhouette": segmentation.ward_silhouette}
        ],
        "business_takeaway": (
            f"Customers fall into {k} segments with a silhouette of {silhouette:.3f}, and a random"
            f" forest recognizes the segment of {segmentation.forest_accuracy:.0%} of held-out customers."
        ),
    }
