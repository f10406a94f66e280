"""DuckDB reference queries for `cohortloom.queries.ingest`."""

from cohortloom.queries.common_sql import (
    FEATURE_LIST,
    JOINED_CTE,
    blank,
    render_each,
    integer,
    unpivot_features,
    parse_double,
)
from cohortloom.schema import PROFILE_FEATURES, PROFILE_SCHEMA, USAGE_FEATURES

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_RAW_FIELD_EXPRS = {
    field.name: f"cells[{position}]"
    for position, field in enumerate(PROFILE_SCHEMA, start=1)
}
_TYPED_FIELD_EXPRS = {
    name: (
        parse_double(expr)
        if field.dataType.simpleString() == "double"
        else integer(expr, field.dataType.simpleString())
    )
    for (name, expr), field in zip(_RAW_FIELD_EXPRS.items(), PROFILE_SCHEMA)
}

_RECORDS_CTE = rf"""
records AS (
    SELECT line_no, line_text,
        CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
            regexp_replace(cell, '(?s)^"(.*)"$', '\1')
            FOR cell IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)
        ] END AS cells
    FROM profile_file
    WHERE NOT starts_with(line_text, 'id_cliente,') AND NOT {blank("line_text")}
)"""

_VALIDATED_CTE = f"""{_RECORDS_CTE},
typed AS (SELECT *, {", ".join(f"{expr} AS {name}" for name, expr in _TYPED_FIELD_EXPRS.items())} FROM records),
faults AS (
    SELECT *, CASE
        WHEN cells IS NULL OR len(cells) <> 7 THEN 'bad_shape'
        WHEN {" OR ".join(f"({name} IS NULL AND NOT {blank(expr)})" for name, expr in _RAW_FIELD_EXPRS.items())}
            THEN 'bad_value'
        WHEN id_cliente IS NULL THEN 'null_key'
    END AS fault
    FROM typed
),
judged AS (
    SELECT *, coalesce(
        fault,
        CASE WHEN line_no > min(line_no) OVER (PARTITION BY id_cliente, fault) THEN 'repeated_key' END
    ) AS reason
    FROM faults
)"""

BACKUP_PROFILES_CTE = f"""{_RECORDS_CTE},
backup AS (
    SELECT line_no, {_TYPED_FIELD_EXPRS["id_cliente"]} AS id_cliente,
        {", ".join(f"{parse_double(_RAW_FIELD_EXPRS[name])} AS {name}" for name in PROFILE_FEATURES)}
    FROM records WHERE len(cells) <= 7 AND id_cliente IS NOT NULL
)"""

LOADED_PROFILES = f"WITH {_VALIDATED_CTE} SELECT {render_each('@', _RAW_FIELD_EXPRS)} FROM judged WHERE reason IS NULL"

LOAD_VIOLATIONS = f"WITH {_VALIDATED_CTE} SELECT line_no, reason, line_text FROM judged WHERE reason IS NOT NULL"

USAGE_TYPES = f"""
WITH classed AS (
    SELECT feature, CASE
        WHEN {blank("value")} THEN 'empty'
        WHEN {integer("value")} IS NOT NULL THEN 'integer'
        WHEN {parse_double("value")} IS NOT NULL THEN 'decimal'
        ELSE 'text'
    END AS kind
    FROM {unpivot_features("usage_export", USAGE_FEATURES)}
),
counted AS (
    SELECT feature, {render_each("count(*) FILTER (kind = '@') AS n_@", ("empty", "integer", "decimal", "text"))}
    FROM classed GROUP BY ALL
)
SELECT feature,
    CASE WHEN n_text > 0 THEN 'string' WHEN n_decimal > 0 OR n_integer = 0 THEN 'double' ELSE 'bigint' END
        AS inferred_type,
    n_empty, n_integer, n_decimal, n_text
FROM counted
"""

SOURCE_CHECKS = f"""
WITH {JOINED_CTE},
observations AS (
    SELECT 'customers' AS check_name, 'joined' AS subject, count(*) AS observed FROM kept
    UNION ALL SELECT 'features', 'joined', len({FEATURE_LIST})
    UNION ALL {render_each("SELECT 'numbers', '@', count(@) FROM kept", separator=" UNION ALL ")}
)
SELECT *, observed > 0 AS passed FROM observations
UNION ALL SELECT 'absent_columns', unnest(['usage_export', 'subscriber_profiles']), 0, true
"""

JOINED_SOURCES = f"WITH {JOINED_CTE} SELECT * FROM joined"

DUPLICATE_KEY_ROWS = f"""
WITH {JOINED_CTE}
SELECT line_no, id_cliente, count(*) OVER same_key AS n_rows, line_no = min(line_no) OVER same_key AS is_kept,
    {render_each("@")}
FROM joined WINDOW same_key AS (PARTITION BY id_cliente) QUALIFY n_rows > 1
"""

DUPLICATE_KEY_PREVIEW = f"""
WITH {JOINED_CTE}
SELECT id_cliente, (row_number() OVER (ORDER BY min(line_no)))::INT AS preview_pos,
    min(line_no) AS first_line_no, count(*) AS n_rows
FROM joined GROUP BY id_cliente HAVING count(*) > 1 QUALIFY preview_pos <= 10
"""

DEDUPLICATED_ROWS = f"WITH {JOINED_CTE} SELECT * FROM kept"
