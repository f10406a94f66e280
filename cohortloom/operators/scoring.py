"""Validation and scoring of JSON requests. All functions also support streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from cohortloom.errors import ModelNotFoundError
from cohortloom.frames import with_columns, with_column_evaluated_once
from cohortloom.functions.json_text import parse_object, rewrite_json_literals
from cohortloom.functions.numbers import finite_or_null, parse_number
from cohortloom.functions.sql import all_not_null, array, count_true, quote, string
from cohortloom.operators.assignment import with_segment
from cohortloom.operators.cleaning import apply_rules
from cohortloom.operators.coercion import fill_constant
from cohortloom.operators.forest import with_prediction
from cohortloom.operators.model import SegmentModel
from cohortloom.operators.scaling import Scaler
from cohortloom.schema import SEGMENT, double_fields, struct_type

REQUEST_ID = "request_id"
SUPERVISED_SEGMENT = "supervised_segment"
ACCEPTED = "accepted"
NOT_OBJECT = "not_object"
MISSING_KEYS = "missing_keys"
IS_ACCEPTED = f"verdict = '{ACCEPTED}'"

# Commercial strategy by segment number, and the default for all other segments.
STRATEGIES = {0: "activation", 1: "loyalty"}
DEFAULT_STRATEGY = "premium_retention"


def parse_requests(requests_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Append each request's `verdict`, its `missing_keys` and its features as doubles.

    A `payload` is accepted if it is a JSON object with every feature as a top-level key, regardless
    of the values. Numbers, numeric strings and booleans are converted; anything else becomes null.

    Most payloads have a plain number for every feature and are parsed directly to doubles. Only
    the rest are reparsed as strings, which costs about three times as much.
    """
    numeric_struct = parse_object("payload", struct_type(**double_fields(features)))
    string_struct = parse_object(
        rewrite_json_literals("payload"),
        struct_type(**dict.fromkeys(features, StringType())),
    )
    numeric_cols = {name: f"_numbers.{quote(name)}" for name in features}
    string_cols = {name: f"_texts.{quote(name)}" for name in features}

    parsed_df = with_column_evaluated_once(requests_df, "_numbers", numeric_struct)
    parsed_df = with_columns(parsed_df, {"_plain": all_not_null(numeric_cols.values())})
    parsed_df = with_column_evaluated_once(
        parsed_df, "_texts", f"if(_plain, NULL, {string_struct})"
    )
    verdict_expr = f"""CASE
        WHEN _plain OR {all_not_null(string_cols.values())} THEN '{ACCEPTED}'
        WHEN _texts IS NULL THEN '{NOT_OBJECT}'
        ELSE '{MISSING_KEYS}'
    END"""
    missing_keys_expr = array(
        f"if({string_cols[name]} IS NULL, {string(name)}, NULL)" for name in features
    )
    column_exprs = {
        **{
            name: finite_or_null(
                f"if(_plain, {numeric_cols[name]}, {parse_number(string_cols[name])})"
            )
            for name in features
        },
        "verdict": verdict_expr,
        "missing_keys": f"if(_texts IS NULL, array(), array_compact({missing_keys_expr}))",
    }
    return with_columns(parsed_df, column_exprs).drop("_numbers", "_plain", "_texts")


def filter_accepted_requests(
    requests_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the requests that can be scored, with invalid feature values set to null."""
    return (
        parse_requests(requests_df, features)
        .filter(IS_ACCEPTED)
        .drop("verdict", "missing_keys")
    )


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Drop redelivered requests by ID. Select the required columns first to avoid shuffling payloads."""
    return requests_df.dropDuplicates([REQUEST_ID])


def impute_and_scale(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Impute nulls with 0 in original units, record their count as `n_filled`, and standardize."""
    null_count = count_true(f"{quote(name)} IS NULL" for name in scaler.features)
    return scaler.apply(
        fill_constant(with_columns(df, {"n_filled": null_count}), scaler.features)
    )


def score_values(
    df: DataFrame, model: SegmentModel, clean: bool = False, output: str = SEGMENT
) -> DataFrame:
    """Impute nulls in the numeric features and append the segment of the nearest centre.

    By default, nulls become 0 and nothing is clipped. With `clean`, nulls are imputed with the
    training medians and values are clipped to the training fences.
    """
    if not clean:
        return with_segment(fill_constant(df, model.features), model, output)
    if model.rules is None:
        raise ModelNotFoundError("the model was stored without its medians and fences")
    return with_segment(apply_rules(df, model.rules), model, output)


def score_with_and_without_cleaning(df: DataFrame, model: SegmentModel) -> DataFrame:
    """Append `segment`, scored with cleaning, and `plain_segment`, scored without it."""
    backup_cols = {
        f"_raw{index}": quote(name) for index, name in enumerate(model.features)
    }
    cleaned_df = score_values(with_columns(df, backup_cols), model, clean=True)
    restored_df = with_columns(cleaned_df, dict(zip(model.features, backup_cols))).drop(
        *backup_cols
    )
    # Repacking the row makes codegen start a new method; one with both scorings is too large to compile.
    return score_values(
        restored_df.selectExpr("inline(array(struct(*)))"),
        model,
        output="plain_segment",
    )


def with_forest_prediction(scored_df: DataFrame, model: SegmentModel) -> DataFrame:
    """Replace the features with the forest's `supervised_segment`, which is null if the model has no forest."""
    return with_prediction(
        model.scaler.apply(scored_df), model.forest, SUPERVISED_SEGMENT
    ).drop(*model.features)


def build_responses(
    requests_df: DataFrame, model: SegmentModel, clean: bool = False
) -> DataFrame:
    """Return every request with its verdict, missing keys and, if accepted, both predicted segments."""
    scored_df = with_forest_prediction(
        score_values(parse_requests(requests_df, model.features), model, clean), model
    )
    # Adding NULL masks a rejected request's segment without moving the distance computation into a codegen branch.
    masked_exprs = {
        name: f"{name} + if({IS_ACCEPTED}, 0, NULL)"
        for name in (SEGMENT, SUPERVISED_SEGMENT)
    }
    return with_columns(scored_df, masked_exprs)


def with_strategy(
    scored_df: DataFrame,
    strategies: Mapping[int, str] = STRATEGIES,
    default: str = DEFAULT_STRATEGY,
) -> DataFrame:
    """Append the commercial `strategy` for each row's segment."""
    strategy_exprs = (
        f"if({SEGMENT} = {segment}L, {string(name)}, NULL)"
        for segment, name in strategies.items()
    )
    return with_columns(
        scored_df,
        {"strategy": f"coalesce({', '.join([*strategy_exprs, string(default)])})"},
    )
