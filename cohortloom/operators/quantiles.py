"""Medians, quartiles and outlier fences, computed exactly or approximated in fewer passes."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortloom.functions.sql import array, double
from cohortloom.operators.selection import POOLED_GROUP_ID, SeriesKey, order_statistics

FIVE_NUMBER_QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
IQR_MULTIPLIER = 1.5

# Maximum rank error of an approximate quantile, as a fraction of the column's value count.
QUANTILE_RELATIVE_ERROR = 0.0009

# Floor and ceiling ranks of each quantile: as observed, and below or above the run of imputed values.
_FIVE_NUMBER_RANKS = array(
    f"{round_fn}({double(probability)} * ({size} - 1)) - {offset}"
    for probability in FIVE_NUMBER_QUANTILES
    for size, offset in (
        ("n_values", 0),
        ("n_values + n_missing", 0),
        ("n_values + n_missing", "n_missing"),
    )
    for round_fn in ("floor", "ceil")
)


@dataclass(frozen=True)
class Distribution:
    """The order statistics of a column, limited to the ranks needed for `FIVE_NUMBER_QUANTILES`."""

    count: int
    missing: int
    value_at: Callable[[int], float]

    def quantile(self, probability: float) -> float | None:
        """Return the quantile, interpolated from the nearer neighbour as in NumPy, or None if empty."""
        if not self.count:
            return None
        position = probability * (self.count - 1)
        lower = self.value_at(math.floor(position))
        upper = self.value_at(math.ceil(position))
        weight = position - math.floor(position)
        return (
            lower + (upper - lower) * weight
            if weight < 0.5
            else upper - (upper - lower) * (1 - weight)
        )

    @property
    def median(self) -> float | None:
        return self.quantile(0.5)

    @property
    def fences(self) -> tuple[float | None, float | None]:
        """Tukey's fences: Q1 - 1.5 * IQR and Q3 + 1.5 * IQR."""
        if not self.count:
            return None, None
        q1, q3 = self.quantile(0.25), self.quantile(0.75)
        return q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)

    def filled(self) -> Distribution:
        """Return the distribution after imputing nulls with the median.

        The imputed values form a contiguous run in the middle of the sorted column, so the new
        quartiles come from the original values at shifted ranks, with no extra pass over the data.
        """
        if not self.count:
            return self
        run_start = (self.count + 1) // 2

        def value_at(rank: int) -> float:
            if rank < run_start:
                return self.value_at(rank)
            return (
                self.median
                if rank < run_start + self.missing
                else self.value_at(rank - self.missing)
            )

        return Distribution(self.count + self.missing, 0, value_at)

    def clipped(self) -> Distribution:
        """Return the distribution after clipping values to its own fences."""
        low, high = self.fences
        return Distribution(
            self.count,
            self.missing,
            lambda rank: min(max(self.value_at(rank), low), high),
        )


EMPTY_DISTRIBUTION = Distribution(0, 0, {}.__getitem__)


def compute_distributions(
    df: DataFrame,
    features: Sequence[str],
    exact: bool = True,
    known: Mapping[str, Distribution] | None = None,
) -> dict[str, Distribution]:
    """Compute the distribution of each numeric feature over the whole table, in feature order.

    Distributions in `known` are reused without a scan, so they must describe exactly these rows.
    """
    known = known or {}
    pending_features = [name for name in features if name not in known]
    computed = (
        compute_grouped_distributions(df, pending_features, None, exact)
        if pending_features
        else {}
    )
    return {
        name: known.get(name) or computed.get(SeriesKey(0, name), EMPTY_DISTRIBUTION)
        for name in features
    }


def compute_grouped_distributions(
    df: DataFrame,
    features: Sequence[str],
    by: str | None,
    exact: bool = True,
    pool: str | None = None,
) -> dict[SeriesKey, Distribution]:
    """Compute the distribution of each numeric feature per group, for a small number of groups."""
    order_stats = order_statistics(
        df,
        features,
        _FIVE_NUMBER_RANKS,
        by,
        0.0 if exact else QUANTILE_RELATIVE_ERROR,
        pool,
    )
    return {
        series_key: Distribution(stats.count, stats.missing, stats.values.__getitem__)
        for series_key, stats in order_stats.items()
    }


def compute_grouped_and_pooled_distributions(
    df: DataFrame, features: Sequence[str], by: str, pool: str
) -> tuple[dict[SeriesKey, Distribution], dict[str, Distribution]]:
    """Compute per-group distributions and, in the same passes, those of all rows matching `pool`."""
    grouped = compute_grouped_distributions(df, features, by, pool=pool)
    pooled = {
        name: grouped.pop(SeriesKey(POOLED_GROUP_ID, name), EMPTY_DISTRIBUTION)
        for name in features
    }
    return grouped, pooled
