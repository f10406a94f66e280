"""Select the number of segments from the inertia and silhouette curves of a K sweep."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.functions.sql import quote


def select_k(metrics_df: DataFrame, by: str) -> DataFrame:
    """Return `chosen_k` and the selection method, `chosen_by`, for each sweep identified by column `by`.

    `metrics_df` has one row per sweep and `k`, with `inertia` and `silhouette`; any of the three may be
    null. The elbow is found by Kneedle (Satopää et al., 2011): on the min-max scaled
    curve, `gain` is how far a point lies below the diagonal, and the elbow is the first local maximum
    of the gain after which it drops by more than one grid step. If there is no elbow, fall back to
    the smallest K with the best silhouette.
    """
    partition_clause = f"PARTITION BY {quote(by)}, inertia IS NULL"
    full_window = f"OVER ({partition_clause})"
    ordered_window = f"OVER ({partition_clause} ORDER BY k)"

    def min_max_scale(column: str) -> str:
        return f"try_divide({column} - min({column}) {full_window}, max({column}) {full_window} - min({column}) {full_window})"

    # Round so that floating-point noise on a linear curve is not detected as a peak.
    gains_df = metrics_df.repartition(by).selectExpr(
        "*",
        f"round(1 - {min_max_scale('inertia')} - {min_max_scale('k')}, 9) AS gain",
        f"try_divide(1, count(1) {full_window} - 1) AS step",
    )
    neighbours = f"lag(gain) {ordered_window}, gain, lead(gain) {ordered_window}"
    extrema_df = gains_df.selectExpr(
        "*",
        f"gain = greatest({neighbours}) AS is_peak",
        f"gain = least({neighbours}) AS is_trough",
        f"lead(gain) {ordered_window} AS next_gain",
    )
    threshold = "CASE WHEN is_trough THEN 0.0D WHEN is_peak THEN gain - step END"
    candidates_df = extrema_df.selectExpr(
        "*",
        f"last(if(is_peak, k, NULL), true) {ordered_window} AS candidate",
        f"next_gain < last({threshold}, true) {ordered_window} AS drops",
    )
    choices_df = candidates_df.groupBy(by).agg(
        F.expr("min(candidate) FILTER (WHERE drops) AS elbow"),
        F.expr(
            "min((-silhouette AS loss, k)) FILTER (WHERE silhouette IS NOT NULL) AS best"
        ),
    )
    return choices_df.selectExpr(
        quote(by),
        "coalesce(elbow, best.k) AS chosen_k",
        """CASE
            WHEN elbow IS NOT NULL THEN 'elbow'
            WHEN best IS NOT NULL THEN 'silhouette'
            ELSE 'none'
        END AS chosen_by""",
    )
