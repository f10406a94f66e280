"""SQL expressions for parsing, rounding and clipping numbers.

Spark's casts are too permissive for input validation: they accept `7d`, `0x1p3` and `NaN`.
Strings are therefore validated first, using patterns that run in linear time even on long invalid input.
"""

from cohortloom.functions.sql import double, string

WHITESPACE = r" \t\r\n"

# For strings limited to these characters, the casts accept exactly the valid integers and decimal numbers.
INTEGER_CHARACTERS = rf"{WHITESPACE}0-9+\-"
NUMBER_CHARACTERS = rf"{INTEGER_CHARACTERS}.eE"


def _contains_only(text: str, allowed_chars: str) -> str:
    pattern = string(rf"\A[{allowed_chars}]*\z")
    return f"({text} RLIKE {pattern})"


def is_blank(text: str) -> str:
    """Check whether `text` is null, empty or whitespace-only."""
    return f"coalesce({_contains_only(text, WHITESPACE)}, true)"


def parse_integer(text: str, sql_type: str = "BIGINT") -> str:
    """Parse `text` as an integer, returning null if it is invalid or overflows `sql_type`."""
    return f"if({_contains_only(text, INTEGER_CHARACTERS)}, try_cast({text} AS {sql_type}), NULL)"


def parse_number(text: str) -> str:
    """Parse `text` as a double, or null if invalid. `1e999` parses to infinity; see `finite_or_null`."""
    return f"if({_contains_only(text, NUMBER_CHARACTERS)}, try_cast({text} AS DOUBLE), NULL)"


def is_finite(value: str) -> str:
    """Check that `value` is neither infinite nor NaN, which Spark orders above every number."""
    return f"(abs({value}) < {double(float('inf'))})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null, using the fact that infinity minus itself is NaN.

    Avoiding a conditional lets Spark treat `value` as a common subexpression. It is evaluated once
    in a separate method, which keeps wide projections within the JIT method size limit.
    """
    return f"nanvl({value} - ({value} - {value}), NULL)"


def round_half_even(value: str, decimals: int) -> str:
    """Round half to even like NumPy and pandas, but normalize negative zero to zero."""
    factor = double(10**decimals)
    return f"(rint(({value}) * {factor}) / {factor} + 0.0D)"


def percentage(count: str, total: str) -> str:
    """Return `count` as a percentage of `total`, to one decimal. Dividing once before rounding keeps ties exact."""
    return f"(rint(1000.0D * {count} / {total}) / 10.0D)"


def is_outside(value: str, lower: float | None, upper: float | None) -> str:
    """Check whether `value` is strictly outside the bounds."""
    return f"({value} < {double(lower)} OR {value} > {double(upper)})"


def clip(value: str, lower: float | None, upper: float | None) -> str:
    """Clip `value` to the bounds. Null becomes `lower`, so impute missing values first."""
    return f"least(greatest({value}, {double(lower)}), {double(upper)})"
