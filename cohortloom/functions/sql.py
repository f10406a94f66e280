"""Helpers for building safely escaped Spark SQL identifiers, literals and constructors."""

import math
from collections.abc import Iterable, Mapping


def quote(name: str) -> str:
    """Quote a column name as an identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def string(value: str) -> str:
    """Return an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double(value: float | None) -> str:
    """Return a double literal that preserves the full precision of `value`."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def array(exprs: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(exprs)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    pairs = ", ".join(f"{string(name)}, {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def all_not_null(values: Iterable[str]) -> str:
    """Build a predicate that is true when all values are non-null."""
    return "(" + " AND ".join(f"{value} IS NOT NULL" for value in values) + ")"


def count_true(conditions: Iterable[str]) -> str:
    """Count the conditions that are true in each row, treating null as false."""
    return (
        "("
        + (" + ".join(f"if({condition}, 1, 0)" for condition in conditions) or "0")
        + ")"
    )


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS INT))"


def bigint_array(values: Iterable[int]) -> str:
    """Return an array literal of 64-bit integers."""
    return array(f"{value}L" for value in values)


def index_in(values: Iterable[int], value: str) -> str:
    """Return the 0-based index of `value` in a short list of integer constants."""
    return f"(array_position({bigint_array(values)}, {value}) - 1)"


def argmax_label(labels: Iterable[int], scores: str) -> str:
    """Return the label with the highest value in the `scores` array, choosing the first on ties."""
    return f"{bigint_array(labels)}[int(array_position({scores}, array_max({scores}))) - 1]"
