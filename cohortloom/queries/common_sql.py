"""DuckDB SQL for the intermediate tables that many results are stated on.

This SQL defines results in the plainest way, with no thought for scale, and shares no logic with
the operators. Each upper-case constant is a list of common table expressions.
"""

from collections.abc import Iterable

from cohortloom.schema import FEATURES, PROFILE_FEATURES, USAGE_FEATURES

WHITESPACE_PATTERN = r"[ \t\r\n]*"


def render_each(
    template: str, names: Iterable[str] = FEATURES, separator: str = ", "
) -> str:
    """`template` once per name, with `@` standing for the name."""
    return separator.join(template.replace("@", name) for name in names)


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_double(text: str) -> str:
    pattern = rf"{WHITESPACE_PATTERN}([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){WHITESPACE_PATTERN}"
    return finite_or_null(
        f"TRY_CAST(regexp_extract({text}, '^{pattern}$', 1) AS DOUBLE)"
    )


def integer(text: str, sql_type: str = "BIGINT") -> str:
    return f"TRY_CAST(regexp_extract({text}, '^{WHITESPACE_PATTERN}([+-]?[0-9]+){WHITESPACE_PATTERN}$', 1) AS {sql_type})"


def blank(text: str) -> str:
    return f"coalesce(regexp_full_match({text}, '{WHITESPACE_PATTERN}'), true)"


def round_half_even(value: str, decimals: int) -> str:
    return f"(round_even(({value}) * {10**decimals}, 0) / {10**decimals} + 0.0)"


def unpivot_features(table: str, names: Iterable[str] = FEATURES) -> str:
    """`table` with one row per feature, as `feature` and `value`."""
    return f"(SELECT * FROM {table} UNPIVOT INCLUDE NULLS (value FOR feature IN ({render_each('@', names)})))"


def pivot_features(value: str) -> str:
    """Aggregates that turn rows of the long form back into one column per feature."""
    return render_each(f"max({value}) FILTER (feature = '@') AS @")


def iqr_fences_subquery(long_table: str, groups: str = "feature") -> str:
    return f"""(
        SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
        FROM (
            SELECT {groups}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
            FROM {long_table} GROUP BY ALL
        )
    )"""


def nearest_centre(long_table: str, key: str, centres: str = "model_centres") -> str:
    """Per `key`: the nearest centre's `segment`, and the `squared_distance` to it."""
    return f"""(
        SELECT * FROM (
            SELECT v.{key}, c.segment,
                sum(pow((v.value - mean_value) / scale_value - c.value, 2) ORDER BY feature_pos)
                    AS squared_distance
            FROM {long_table} v JOIN model_scaler USING (feature) JOIN {unpivot_features(centres)} c USING (feature)
            GROUP BY ALL
        )
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY squared_distance, segment) = 1
    )"""


def quality_metrics_subquery(table: str) -> str:
    """One row of quality figures on a table of numeric features."""
    complete = unpivot_features(f"(SELECT * FROM {table} WHERE {IS_COMPLETE})")
    return f"""(
        SELECT
            count(*) AS n_rows,
            coalesce(sum({render_each("(@ IS NULL)::INT", separator=" + ")}), 0)::BIGINT AS null_cells,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows,
            count(*) FILTER ({IS_COMPLETE}) AS complete_rows,
            (
                SELECT count(*) FROM {complete} JOIN {iqr_fences_subquery(complete)} USING (feature)
                WHERE value < lo OR value > hi
            ) AS outlier_cells
        FROM {table}
    )"""


def is_json_object(text: str) -> str:
    """DuckDB's parser also takes NaN, Infinity and trailing commas, so those are ruled out here."""
    outside_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""coalesce(CASE WHEN json_valid({text}) THEN
        json_type({text}) = 'OBJECT' AND NOT regexp_matches({outside_strings}, '(?i)nan|inf|,\s*[]}}]')
    END, false)"""


FEATURE_LIST = "[" + render_each("'@'") + "]"
IS_COMPLETE = render_each("@ IS NOT NULL", separator=" AND ")

JOINED_CTE = f"""
joined AS (
    SELECT line_no, id_cliente, {render_each("@", USAGE_FEATURES)}, {render_each("@::DOUBLE AS @", PROFILE_FEATURES)}
    FROM usage_export JOIN subscriber_profiles USING (id_cliente)
),
joined_numbers AS (SELECT * REPLACE ({render_each(parse_double("@") + " AS @", USAGE_FEATURES)}) FROM joined),
kept AS (
    SELECT id_cliente, line_no, {render_each("@")} FROM joined_numbers
    QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY line_no) = 1
)"""

IMPUTE_AND_CLIP_CTE = f"""
medians AS (SELECT feature, median(value) AS fill_value FROM {unpivot_features("kept")} GROUP BY ALL),
filled AS (
    SELECT id_cliente, feature, value AS observed, coalesce(value, fill_value) AS value
    FROM {unpivot_features("kept")} JOIN medians USING (feature)
),
fences AS {iqr_fences_subquery("filled")},
clipped AS (
    SELECT id_cliente, feature, CASE WHEN value < lo THEN lo WHEN value > hi THEN hi ELSE value END AS value
    FROM filled JOIN fences USING (feature)
),
clean AS (SELECT id_cliente, {pivot_features("value")} FROM clipped GROUP BY ALL)"""

CLEAN_CTE = f"{JOINED_CTE}, {IMPUTE_AND_CLIP_CTE}"

ASSIGNED_CTE = f"{CLEAN_CTE}, assigned AS {nearest_centre('clipped', 'id_cliente')}"

PUBLISHED_CTE = f"""
published AS (SELECT * REPLACE ({render_each(finite_or_null("@") + " AS @")}) FROM labelled_customers)"""

CENTROIDS_CTE = f"""
centroids AS (
    SELECT segment, {pivot_features("value * scale_value + mean_value")}
    FROM {unpivot_features("model_centres")} JOIN model_scaler USING (feature) GROUP BY ALL
)"""
