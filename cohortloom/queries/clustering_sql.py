"""DuckDB reference query for standardization, the only `cohortloom.queries.clustering` result expressible in SQL."""

from cohortloom.queries.common_sql import CLEAN_CTE, pivot_features

STANDARDIZED_FEATURES = f"""
WITH {CLEAN_CTE},
moments AS (
    SELECT feature, avg(value) AS mean, stddev_pop(value) AS deviation, min(value) = max(value) AS is_constant
    FROM clipped GROUP BY ALL
)
SELECT id_cliente, {pivot_features("CASE WHEN is_constant THEN 0 ELSE (value - mean) / deviation END")}
FROM clipped JOIN moments USING (feature) GROUP BY ALL
"""
