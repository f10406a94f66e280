"""Box plot statistics for each feature and segment.

Quartiles are fitted first. Each row then looks up its segment's fences in array literals,
which avoids a join.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortloom.frames import (
    aggregate_per_feature,
    with_columns,
    with_column_evaluated_once,
)
from cohortloom.functions.sql import array, double, index_in, quote, string
from cohortloom.operators.coercion import coerce_numeric
from cohortloom.operators.quantiles import (
    EMPTY_DISTRIBUTION,
    Distribution,
    compute_grouped_distributions,
)
from cohortloom.operators.selection import SeriesKey
from cohortloom.schema import KEY, SEGMENT

_SEGMENT_INDEX = "_segment_place"


class _BoxExpressions(NamedTuple):
    """SQL expressions for a feature's value, and for its quartiles and fences in the row's segment."""

    value: str
    q1: str
    median: str
    q3: str
    lo: str
    hi: str

    @property
    def is_beyond(self) -> str:
        return f"({self.value} < {self.lo} OR {self.value} > {self.hi})"

    @property
    def fence_passed(self) -> str:
        return f"CASE WHEN {self.value} < {self.lo} THEN {self.lo} WHEN {self.value} > {self.hi} THEN {self.hi} END"


def _fit_boxes(
    customers: DataFrame,
    features: Sequence[str],
    exact: bool,
    known: Mapping[SeriesKey, Distribution] | None = None,
) -> tuple[DataFrame, dict[str, _BoxExpressions]]:
    """Return the customers with numeric features and a segment index, and each feature's box expressions over them."""
    numeric_df = coerce_numeric(customers, features)
    distributions = known or compute_grouped_distributions(
        numeric_df, features, SEGMENT, exact
    )
    segments = sorted({series.group for series in distributions}) or [0]

    def build_box_exprs(name: str) -> _BoxExpressions:
        segment_dists = (
            distributions.get(SeriesKey(segment, name), EMPTY_DISTRIBUTION)
            for segment in segments
        )
        segment_stats = (
            (*map(dist.quantile, (0.25, 0.5, 0.75)), *dist.fences)
            for dist in segment_dists
        )
        return _BoxExpressions(
            quote(name),
            *(
                f"{array(map(double, stat))}[{_SEGMENT_INDEX}]"
                for stat in zip(*segment_stats)
            ),
        )

    indexed_df = with_columns(
        numeric_df, {_SEGMENT_INDEX: f"int({index_in(segments, SEGMENT)})"}
    )
    return indexed_df, {name: build_box_exprs(name) for name in features}


def compute_box_summary(
    customers: DataFrame,
    features: Sequence[str],
    exact: bool = True,
    known: Mapping[SeriesKey, Distribution] | None = None,
) -> DataFrame:
    """Return the count, min, max, quartiles, whiskers and outlier count per segment and feature with non-null values.

    With `exact=False` the quartiles are approximate; the other statistics are exact given those quartiles.
    Pass precomputed per-segment distributions as `known` to avoid refitting them.
    """
    indexed_df, boxes = _fit_boxes(customers, features, exact, known)

    def build_agg_exprs(name: str) -> dict[str, str]:
        box = boxes[name]
        return {
            "n_values": f"count({box.value})",
            "min_value": f"min({box.value})",
            "q1": box.q1,
            "median_value": box.median,
            "q3": box.q3,
            "max_value": f"max({box.value})",
            "whisker_low": f"min(if({box.is_beyond}, NULL, {box.value}))",
            "whisker_high": f"max(if({box.is_beyond}, NULL, {box.value}))",
            "n_beyond": f"sum(if({box.is_beyond}, 1, 0))",
        }

    stats_df = aggregate_per_feature(
        indexed_df, features, build_agg_exprs, by=[SEGMENT, _SEGMENT_INDEX]
    )
    return stats_df.filter("n_values > 0").drop(_SEGMENT_INDEX, "feature_pos")


def compute_exact_box_stats(
    customers: DataFrame,
    features: Sequence[str],
    known: Mapping[SeriesKey, Distribution] | None = None,
) -> DataFrame:
    """Return the exact quartiles and whiskers used by the dashboard's box plots."""
    return compute_box_summary(customers, features, known=known).drop(
        "min_value", "max_value"
    )


def find_box_outliers(
    customers: DataFrame, features: Sequence[str], key: str = KEY
) -> DataFrame:
    """Return the values outside their segment's fences, deduplicated per customer, with the fence each one crosses."""
    indexed_df, boxes = _fit_boxes(customers, features, exact=True)
    values = array(map(quote, features))
    fences = array(box.fence_passed for box in boxes.values())
    return (
        with_column_evaluated_once(indexed_df, "_values", values)
        .selectExpr(
            quote(key), SEGMENT, "_values", f"posexplode({fences}) AS (position, fence)"
        )
        .filter("fence IS NOT NULL")
        .selectExpr(
            quote(key),
            f"{array(map(string, features))}[position] AS feature",
            SEGMENT,
            "_values[position] AS feature_value",
            "if(_values[position] < fence, 'low', 'high') AS side",
            "fence",
        )
        .distinct()
    )
