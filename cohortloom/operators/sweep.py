"""Fit K-Means for a range of K values and select one."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortloom.errors import NotEnoughDataError
from cohortloom.frames import create_small_dataframe
from cohortloom.operators.elbow import select_k
from cohortloom.operators.kmeans import Clustering, KMeansSettings, fit_each_k
from cohortloom.operators.microclusters import MicroClusters
from cohortloom.operators.points import Labelling, Points
from cohortloom.operators.silhouette import PIVOTS_FOR_OVERALL_SCORE, silhouettes

MIN_K, MAX_K = 2, 8


@dataclass(frozen=True)
class KSweepResult:
    """The best fit and its silhouette score for each K, and the selected K."""

    fits: dict[int, Clustering]
    silhouettes: dict[int, float]
    chosen_k: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = (
            (
                k,
                fit.inertia,
                self.silhouettes[k],
                k == self.chosen_k,
                fit.centres.tolist(),
            )
            for k, fit in self.fits.items()
        )
        schema = "k int, inertia double, silhouette double, is_chosen boolean, centres array<array<double>>"
        return create_small_dataframe(spark, rows, schema)


def sweep_k(
    points: Points,
    micro_clusters: MicroClusters,
    settings: KMeansSettings,
    max_k: int = MAX_K,
    pivots: int = PIVOTS_FOR_OVERALL_SCORE,
) -> KSweepResult:
    """Fit every K from 2 to `max_k`, compute inertia and silhouette, and choose K with `select_k`.

    With fewer distinct customers than K, some centres coincide and their clusters are empty.
    """
    k_values = range(MIN_K, min(max_k, points.count) + 1)
    if len(k_values) < 2:
        raise NotEnoughDataError(
            "choosing K needs two values of K to compare, and so three customers"
        )

    with points.cached():
        fits = dict(
            zip(k_values, fit_each_k(points, micro_clusters, k_values, settings))
        )
        labellings = [Labelling.by_nearest(fit.centres) for fit in fits.values()]
        scores = {
            k: score.mean
            for k, score in zip(
                k_values, silhouettes(points, labellings, settings.seed, pivots)
            )
        }
    metrics_df = create_small_dataframe(
        points.frame.sparkSession,
        ((0, k, fits[k].inertia, scores[k]) for k in k_values),
        "sweep int, k int, inertia double, silhouette double",
    )
    return KSweepResult(fits, scores, select_k(metrics_df, "sweep").first().chosen_k)
