"""Median imputation and outlier clipping to the IQR fences."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortloom.errors import InvalidSourceError
from cohortloom.frames import with_columns
from cohortloom.functions.numbers import clip, is_outside
from cohortloom.functions.sql import double, quote
from cohortloom.operators.integration import N_ROWS, Sources, deduplicate_customers
from cohortloom.operators.quantiles import Distribution, compute_distributions
from cohortloom.schema import LINE_NO
from cohortloom.workspace import materialize


class CleaningRule(NamedTuple):
    """Fill value and clipping bounds for one feature. All three are None if it has no numeric values."""

    fill_value: float | None
    lo: float | None
    hi: float | None

    def filled(self, column: str) -> str:
        return f"coalesce({quote(column)}, {double(self.fill_value)})"

    def cleaned(self, column: str) -> str:
        return clip(self.filled(column), self.lo, self.hi)

    def is_outlier(self, column: str) -> str:
        return is_outside(self.filled(column), self.lo, self.hi)


def apply_rules(df: DataFrame, rules: Mapping[str, CleaningRule]) -> DataFrame:
    """Impute nulls in each numeric feature and clip it to its IQR fences. No rows are dropped."""
    return with_columns(df, {name: rule.cleaned(name) for name, rule in rules.items()})


@dataclass(frozen=True)
class FittedCleaning:
    """Deduplicated customers before imputation, and the statistics used to clean them."""

    customers: DataFrame
    key: str
    observed: dict[str, Distribution]
    is_exact: bool

    @property
    def features(self) -> list[str]:
        return list(self.observed)

    @property
    def n_customers(self) -> int:
        return max(dist.count + dist.missing for dist in self.observed.values())

    @cached_property
    def rules(self) -> dict[str, CleaningRule]:
        """The cleaning rule for each feature. Fences are computed after imputation, not from observed values alone."""
        return {
            name: CleaningRule(dist.median, *dist.filled().fences)
            for name, dist in self.observed.items()
        }

    @property
    def cleaned(self) -> dict[str, Distribution]:
        """The distributions of `clean_table`. Clipping preserves the order of values, so no extra scan is needed."""
        return {name: dist.filled().clipped() for name, dist in self.observed.items()}

    def require_usable(self) -> FittedCleaning:
        """Raise if the cleaned table would be empty or still contain null features."""
        if not self.n_customers:
            raise InvalidSourceError("the sources have no customer in common")
        if all_null_features := [
            name for name, dist in self.observed.items() if not dist.count
        ]:
            raise InvalidSourceError(
                f"no number at all in {', '.join(all_null_features)}"
            )
        return self

    def clean_table(self, keep_line: bool = False) -> DataFrame:
        """Return one row per customer: the key, optionally its `line_no`, and the cleaned features."""
        self.require_usable()
        drop_columns = [N_ROWS] if keep_line else [N_ROWS, LINE_NO]
        return apply_rules(self.customers.drop(*drop_columns), self.rules)


def fit_cleaning(sources: Sources, exact: bool = True) -> FittedCleaning:
    """Join and deduplicate the sources once, and compute each feature's median and quartiles.

    With `exact=False` the statistics are approximate and usually need only a single pass.
    """
    sources.require_key()
    if not sources.features:
        raise InvalidSourceError("the sources have no feature column")
    customers_df = materialize(deduplicate_customers(sources), "customers")
    return FittedCleaning(
        customers_df,
        sources.key,
        compute_distributions(customers_df, sources.features, exact),
        exact,
    )
