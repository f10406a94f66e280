"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Among all capped per-document sampling rates that meet each source's target word count, those
closest in relative entropy to one copy per document are `min(cap, exp(tilt * size))`, with one
exponential tilt parameter per source. An upsampled source therefore repeats its long documents
first and a downsampled source drops them first, which changes the fewest documents. The tilts
minimize a convex dual whose gradient and (diagonal) Hessian are sums over the corpus, so each
Newton step is one Spark aggregation.

Rates are rounded to integer copy counts by Pareto sampling (Rosén, 1997). Each document gets
the floor of its rate, and extra copies are assigned in seeded priority order until the source
reaches its target.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortloom.frames import collect_bounded, create_small_dataframe
from cohortloom.llm.documents import WORD_PATTERN, sanitize_text, row_struct
from cohortloom.llm.numbering import number_rows
from cohortloom.workspace import materialize, temporary_tables

Source = str | None
Weights = Mapping[Source, float]

MAX_SOURCES = 100_000
MAX_NEWTON_STEPS = 200
TOLERANCE = 1e-6


@dataclass(frozen=True)
class Mixture:
    """A sampling plan and the resampled documents.

    `plan` has one row per input row: doc_id, source, size, source_size, target, rate and copies.
    `documents` has the input schema, with each row appearing `copies` times.
    """

    plan: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    *,
    epochs: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> Mixture:
    """Resample `docs` to `epochs` times its word count, split across sources in proportion to `weights`.

    `weights` may be a function that receives the distinct sources in code point order, nulls last.
    Sources without a weight are not sampled. No document is sampled more than `max_copies` times,
    and any resulting shortfall is redistributed to the other sources. Each source's word count ends
    up within half a document of its target.

    A null `source` is treated as a separate source. Text that is null or has no words gets size 0
    and no copies. Rows with null or duplicate ids are sampled independently. The result depends
    only on the rows and `seed`, not on their physical layout. Per-source statistics are collected
    to the driver, so more than `MAX_SOURCES` sources raises an error. When ids are unique, the text
    is scanned twice and never shuffled.
    """
    if epochs < 0 or max_copies < 1:
        raise ValueError(
            "epochs must not be negative, and max_copies must be at least 1"
        )
    rows = _with_size_and_draw(docs, seed)
    sizes = materialize(
        rows.select("row.doc_id", "source", "size", "draw"), "mixture-sizes"
    )
    with temporary_tables(docs.sparkSession, "mixture") as store:
        histogram = store(sizes.groupBy("source", "size").agg(F.count("*").alias("n")))
        source_totals = histogram.groupBy("source").agg(
            F.sum(F.col("n") * F.col("size"))
        )
        source_sizes = dict(collect_bounded(source_totals, MAX_SOURCES, "sources"))
        if callable(weights):
            weights = weights(
                sorted(source_sizes, key=lambda source: (source is None, source))
            )
        targets = allocate_word_targets(source_sizes, weights, epochs, max_copies)
        tilts = _solve_tilts(histogram, source_sizes, targets, max_copies)

    def with_rate(df: DataFrame) -> DataFrame:
        enriched = _with_source_values(
            df, source_size=source_sizes, target=targets, tilt=tilts
        )
        return enriched.withColumn("rate", _sampling_rate(max_copies))

    cutoffs = _compute_priority_cutoffs(with_rate(sizes))

    def with_copies(df: DataFrame) -> DataFrame:
        copies = F.floor("rate") + (
            _extra_copy_priority() < F.coalesce("cut", F.lit(1))
        ).cast("long")
        return _with_source_values(with_rate(df), cut=cutoffs).withColumn(
            "copies", copies.cast("int")
        )

    plan = with_copies(sizes).select(
        "doc_id",
        "source",
        "size",
        F.col("source_size").cast("long"),
        "target",
        "rate",
        "copies",
    )
    resampled = with_copies(rows).select(
        "row", F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    )
    return Mixture(plan, resampled.select("row.*"))


def make_cyclic_weights(*pattern: float) -> Callable[[Sequence[Source]], Weights]:
    """Return a function that assigns weights to sources in order, cycling through `pattern`."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def allocate_word_targets(
    source_sizes: Mapping[Source, int], weights: Weights, epochs: float, max_copies: int
) -> dict[Source, float]:
    """Allocate target word counts by weight, redistributing any excess over `max_copies` times a source's size."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    active_weights = {
        source: Fraction(weights[source])
        for source in source_sizes
        if weights.get(source)
    }
    remaining_words = Fraction(epochs) * sum(source_sizes.values())
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(source_sizes, 0.0)
    for source in sorted(
        active_weights, key=lambda source: source_sizes[source] / active_weights[source]
    ):
        target = min(
            remaining_words * active_weights[source] / remaining_weight,
            max_copies * source_sizes[source],
        )
        targets[source] = float(target)
        remaining_words -= target
        remaining_weight -= active_weights[source]
    return targets


def _with_size_and_draw(docs: DataFrame, seed: int) -> DataFrame:
    """Return each `row` with its `source`, word count (`size`) and a seeded uniform `draw` in (0, 1)."""
    if docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        keyed = docs.select(row_struct(), F.col("doc_id").alias("name"))
    else:
        keyed = number_rows(docs)[0].withColumnRenamed("row_no", "name")
    return keyed.select(
        "row",
        F.col("row.source").cast("string").alias("source"),
        F.regexp_count(sanitize_text("row.text"), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("size"),
        (
            (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "name"), 12) + 0.5) / 2.0**52
        ).alias("draw"),
    )


def _with_source_values(df: DataFrame, **mappings: Mapping[Source, float]) -> DataFrame:
    """Add one column per source-to-value mapping. All mappings must share keys; unmatched sources get null."""
    sources = next(iter(mappings.values()))
    rows = [
        (source, *(float(mapping[source]) for mapping in mappings.values()))
        for source in sources
    ]
    lookup = create_small_dataframe(
        df.sparkSession,
        rows,
        ", ".join(["owner string", *(f"{name} double" for name in mappings)]),
    )
    return df.join(
        F.broadcast(lookup), F.col("source").eqNullSafe(F.col("owner")), "left"
    ).drop("owner")


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = F.least(
        F.exp(F.col("tilt") * F.col("size")), F.lit(float(max_copies))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(0.0)


@dataclass
class _TiltSolver:
    """Newton solver for one tilt that falls back to bisection when a step would leave the bracketing interval."""

    low: float
    high: float
    tilt: float = 0.0

    def step(self, gradient: float, curvature: float) -> None:
        if gradient > 0:
            self.high = self.tilt
        else:
            self.low = self.tilt
        newton_tilt = self.tilt - gradient / curvature if curvature else math.nan
        self.tilt = (
            newton_tilt
            if self.low <= newton_tilt <= self.high
            else (self.low + self.high) / 2
        )


def _solve_tilts(
    histogram: DataFrame,
    source_sizes: Mapping[Source, int],
    targets: Mapping[Source, float],
    max_copies: int,
) -> dict[Source, float]:
    """Solve for the tilt at which each source's expected word count equals its target.

    Each Newton step runs one aggregation.
    """
    tilts, solvers = {}, {}
    for source, target in targets.items():
        if 0 < target < max_copies * source_sizes[source]:
            solvers[source] = _TiltSolver(
                *sorted((0.0, math.log(target / source_sizes[source])))
            )
        else:
            tilts[source] = math.inf if target else -math.inf

    rate = _sampling_rate(max_copies)
    expected_words = rate * F.col("size") * F.col("n")
    derivative = F.when(rate < max_copies, expected_words * F.col("size")).otherwise(
        0.0
    )
    # Decimal sums are order-independent, so reruns produce bit-identical results.
    sums = [
        F.sum(term.cast("decimal(38, 12)")).cast("double")
        for term in (expected_words, derivative)
    ]
    for _ in range(MAX_NEWTON_STEPS):
        if not solvers:
            return tilts
        with_tilts = _with_source_values(
            histogram, tilt={source: solver.tilt for source, solver in solvers.items()}
        )
        for source, total_words, curvature in (
            with_tilts.filter("tilt IS NOT NULL").groupBy("source").agg(*sums).collect()
        ):
            if math.isclose(
                total_words, targets[source], rel_tol=TOLERANCE, abs_tol=TOLERANCE
            ):
                tilts[source] = solvers.pop(source).tilt
            else:
                solvers[source].step(total_words - targets[source], curvature)
    raise ArithmeticError(f"the rates of {len(solvers)} sources did not converge")


def _extra_copy_priority() -> Column:
    """Return the Pareto sampling priority for an extra copy; lower values are selected first.

    The priority is below 0.5 with probability equal to the rate's fractional part, and 1 for an integer rate.
    """
    fraction, draw = F.col("rate") % 1, F.col("draw")
    return draw * (1 - fraction) / (draw * (1 - fraction) + fraction * (1 - draw))


def _compute_priority_cutoffs(rates: DataFrame) -> dict[Source, float]:
    """Return the priority cutoff of each source that cannot give every eligible document an extra copy.

    Cumulative sums are computed first over about sqrt(n) priority ranges, then only over the
    documents in the range where the target is reached, so no task sorts an entire source.
    """
    n_ranges = 1 << (rates.count().bit_length() + 1) // 2
    prioritized = rates.withColumn("priority", _extra_copy_priority()).withColumn(
        "range", F.floor(F.col("priority") * n_ranges)
    )
    source_window = Window.partitionBy("source")
    range_totals = prioritized.groupBy("source", "target", "range").agg(
        F.sum(F.floor("rate") * F.col("size")).alias("certain"),
        F.sum("size").alias("extra"),
    )
    words_before = (
        F.sum("certain").over(source_window)
        + F.sum("extra").over(source_window.orderBy("range"))
        - F.col("extra")
    )
    boundary_rows = (
        range_totals.withColumn("wanted", F.col("target") - words_before)
        .filter((F.col("wanted") < F.col("extra")) & (F.col("range") < n_ranges))
        .groupBy("source")
        .agg(F.min("range").alias("last"), F.min_by("wanted", "range").alias("wanted"))
        .collect()
    )
    boundary_ranges = {row.source: row.last for row in boundary_rows}
    remaining_words = {row.source: row.wanted for row in boundary_rows}
    midpoint = F.sum("size").over(source_window.orderBy("priority")) - F.col("size") / 2
    first_rejected = (
        _with_source_values(prioritized, last=boundary_ranges, wanted=remaining_words)
        .filter(F.col("range") == F.col("last"))
        .withColumn("midpoint", midpoint)
        .filter(F.col("midpoint") > F.col("wanted"))
        .groupBy("source")
        .agg(F.min("priority"))
    )
    return {
        source: (index + 1) / n_ranges for source, index in boundary_ranges.items()
    } | dict(first_rejected.collect())
