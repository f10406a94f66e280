"""DuckDB reference queries for `cohortloom.queries.cleaning`."""

from cohortloom.queries.common_sql import (
    CLEAN_CTE,
    FEATURE_LIST,
    quality_metrics_subquery,
)

_COUNTS_CTE = f"""{CLEAN_CTE},
counts AS (
    SELECT feature, list_position({FEATURE_LIST}, feature) AS feature_pos,
        count(*) FILTER (observed IS NULL) AS nulls_before,
        count(*) FILTER (value IS NULL) AS nulls_after,
        count(*) FILTER (value < lo OR value > hi) AS n_outliers
    FROM filled JOIN fences USING (feature) GROUP BY ALL
),
stages AS (
    SELECT feature, 'antes' AS etapa, value FROM filled
    UNION ALL SELECT feature, 'despues', value FROM clipped
)"""

CLEAN_CUSTOMERS = f"WITH {CLEAN_CTE} SELECT * FROM clean"

IMPUTATION_AUDIT = f"""
WITH {_COUNTS_CTE}
SELECT feature, nulls_before, fill_value, nulls_after FROM counts JOIN medians USING (feature)
"""

IQR_FENCES = f"""
WITH {_COUNTS_CTE}
SELECT feature, q1, q3, lo, hi, n_outliers FROM counts JOIN fences USING (feature)
"""

OUTLIER_AUDIT = f"""
WITH {_COUNTS_CTE}
SELECT feature AS variable, value AS valor, etapa FROM stages JOIN counts USING (feature) WHERE n_outliers > 0
"""

CLIPPING_EFFECT = f"""
WITH {_COUNTS_CTE}
SELECT feature, etapa, min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value, avg(value) AS mean_value
FROM stages GROUP BY ALL
"""

CLEANING_SUMMARY = f"""
WITH {_COUNTS_CTE},
repeated AS (
    SELECT id_cliente, min(line_no) AS first_line_no, count(*) AS n_rows
    FROM joined GROUP BY ALL HAVING count(*) > 1
)
SELECT
    (SELECT count(*) FROM joined) AS rows_before_dedup,
    (SELECT count(*) FROM kept) AS rows_after_cleaning,
    (SELECT coalesce(sum(n_rows), 0)::BIGINT FROM repeated) AS duplicate_rows_count,
    (SELECT coalesce(list(id_cliente ORDER BY first_line_no)[:10], []) FROM repeated) AS duplicate_ids_preview,
    (1 + count(*))::INT AS columns_before_cleaning,
    (1 + count(*))::INT AS columns_after_cleaning,
    list(feature ORDER BY feature_pos) AS numeric_columns,
    list(nulls_before ORDER BY feature_pos) AS nulls_before,
    list(nulls_after ORDER BY feature_pos) AS nulls_after,
    list(n_outliers ORDER BY feature_pos) AS outlier_counts
FROM counts
"""

QUALITY_REPORT = f"""
WITH {CLEAN_CTE},
raw AS (SELECT * EXCLUDE (line_no) FROM joined_numbers)
SELECT unnest(['rows', 'null_cells', 'duplicate_rows', 'outliers']) AS metric,
    unnest([b.n_rows, b.null_cells, b.duplicate_rows, b.outlier_cells]) AS before_value,
    unnest([a.n_rows, a.null_cells, a.duplicate_rows, a.outlier_cells]) AS after_value
FROM {quality_metrics_subquery("raw")} b POSITIONAL JOIN {quality_metrics_subquery("clean")} a
"""
