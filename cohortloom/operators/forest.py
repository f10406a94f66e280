"""Audit segment separability by training a random forest to predict each customer's segment."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.frames import segment_counts, with_columns
from cohortloom.functions.sql import bigint_array, quote
from cohortloom.operators.classifier_input import (
    LABEL,
    VECTOR,
    feature_vector,
    build_training_examples,
)
from cohortloom.operators.split import (
    IS_TEST,
    TEST_FRACTION,
    allocate_proportionally,
    with_holdout_flag,
    compute_holdout_quotas,
    build_sample_predicate,
)
from cohortloom.schema import KEY, SEGMENT

PREDICTED = "predicted_segment"
_CLASS = "_class"

# Fraction of the sample allocated equally across segments, so that small segments stay represented.
BALANCED_SAMPLE_FRACTION = 0.1
# Each task draws its own bootstrap sample, so a fixed partition count makes the forest reproducible on any cluster.
TRAINING_TASKS = 4


@dataclass(frozen=True)
class ForestSettings:
    """Random forest settings. Training uses a stratified sample of at most `max_training_rows` of the training split.

    The cap bounds training cost and model size. Every holdout row is still scored.
    """

    trees: int = 200
    seed: int = 29
    test_share: float = TEST_FRACTION
    max_depth: int = 14
    max_training_rows: int = 10_000


@dataclass(frozen=True)
class Forest:
    """The fitted model, its ordered input features, and the segment for each class index."""

    model: RandomForestClassificationModel
    features: tuple[str, ...]
    segments: tuple[int, ...]


@dataclass(frozen=True)
class ForestAudit:
    """The fitted forest (None with fewer than two segments) and the customers with an `is_test` flag."""

    forest: Forest | None
    customers: DataFrame

    def predictions(self) -> DataFrame:
        """Return all customers with the forest's `predicted_segment`."""
        return with_prediction(self.customers, self.forest)

    def holdout_accuracy(self) -> DataFrame:
        """Return one row with the train and test sizes, holdout accuracy and confusion matrix counts."""
        n_train = (
            self.customers.selectExpr(f"count_if(NOT {IS_TEST})").scalar()
            if self.forest
            else F.lit(0)
        )
        confusion_df = (
            with_prediction(self.customers.filter(IS_TEST), self.forest)
            .groupBy(SEGMENT, PREDICTED)
            .agg(F.count("*").alias("n_customers"))
        )
        totals_df = confusion_df.selectExpr(
            "coalesce(sum(n_customers), 0) AS n_test",
            f"coalesce(sum(n_customers) FILTER (WHERE {SEGMENT} = {PREDICTED}), 0) AS n_correct",
            f"sort_array(collect_list(({SEGMENT}, {PREDICTED}, n_customers))) AS confusion",
        )
        accuracy = F.expr("coalesce(try_divide(n_correct, n_test), 0.0D) AS accuracy")
        return totals_df.select(
            n_train.cast("bigint").alias("n_train"),
            "n_test",
            "n_correct",
            accuracy,
            "confusion",
        )


def with_prediction(
    scaled_df: DataFrame, forest: Forest | None, output_col: str = PREDICTED
) -> DataFrame:
    """Append the predicted segment to each row, or a null column if `forest` is None."""
    if forest is None:
        return with_columns(scaled_df, {output_col: "CAST(NULL AS BIGINT)"})
    predictions_df = forest.model.transform(
        scaled_df.select("*", feature_vector(forest.features))
    )
    return with_columns(
        predictions_df, {output_col: f"{bigint_array(forest.segments)}[int({_CLASS})]"}
    ).drop(VECTOR, _CLASS)


def audit_segments(
    scaled_df: DataFrame,
    features: Sequence[str],
    settings: ForestSettings,
    key: str = KEY,
) -> ForestAudit:
    """Make a stratified train/test split and fit a forest on the training rows only."""
    segment_sizes = segment_counts(scaled_df, SEGMENT)
    if len(segment_sizes) < 2:
        return ForestAudit(None, with_columns(scaled_df, {IS_TEST: "false"}))
    quotas = compute_holdout_quotas(segment_sizes, settings.test_share)
    customers_df = with_holdout_flag(scaled_df, quotas, key, settings.seed)
    train_sizes = {
        segment: size - quotas[segment]
        for segment, size in segment_sizes.items()
        if size > quotas[segment]
    }
    return ForestAudit(
        _fit_classifier(
            customers_df.filter(f"NOT {IS_TEST}"), train_sizes, features, settings, key
        ),
        customers_df,
    )


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str],
    settings: ForestSettings,
    key: str = KEY,
) -> Forest:
    """Fit a forest that predicts `segment`. The result is deterministic for the same rows and settings."""
    return _fit_classifier(
        train_df, segment_counts(train_df, SEGMENT), features, settings, key
    )


def _fit_classifier(
    train_df: DataFrame,
    segment_sizes: Mapping[int, int],
    features: Sequence[str],
    settings: ForestSettings,
    key: str,
) -> Forest:
    sample_df = train_df.filter(
        build_sample_predicate(
            train_df,
            allocate_sample_quotas(segment_sizes, settings.max_training_rows),
            key,
            settings.seed,
        )
    )
    partitioned_df = sample_df.repartition(
        TRAINING_TASKS, quote(key)
    ).sortWithinPartitions(quote(key))
    classifier = RandomForestClassifier(
        featuresCol=VECTOR,
        labelCol=LABEL,
        predictionCol=_CLASS,
        rawPredictionCol="",
        probabilityCol="",
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=settings.seed,
    )
    return Forest(
        classifier.fit(
            build_training_examples(partitioned_df, features, tuple(segment_sizes))
        ),
        tuple(features),
        tuple(segment_sizes),
    )


def allocate_sample_quotas(
    segment_sizes: Mapping[int, int], max_rows: int
) -> dict[int, int]:
    """Return the training sample size per segment: `max_rows` in total, or all rows if there are fewer."""
    min_quotas = {
        segment: min(
            size, int(BALANCED_SAMPLE_FRACTION * max_rows / len(segment_sizes))
        )
        for segment, size in segment_sizes.items()
    }
    remaining_sizes = {
        segment: size - min_quotas[segment] for segment, size in segment_sizes.items()
    }
    proportional_quotas = allocate_proportionally(
        remaining_sizes,
        min(max_rows, sum(segment_sizes.values())) - sum(min_quotas.values()),
    )
    return {
        segment: min_quotas[segment] + proportional_quotas[segment]
        for segment in segment_sizes
    }
