"""DuckDB SQL equivalents of the queries in `cohortloom.queries.runs`."""

from cohortloom.queries.common_sql import (
    CENTROIDS_CTE,
    FEATURE_LIST,
    PUBLISHED_CTE,
    render_each,
    is_json_object,
    quality_metrics_subquery,
)

RUNS_CTE = f"""
runs AS MATERIALIZED (
    SELECT run_id, {is_json_object("metrics_text")} AS readable,
        (CASE WHEN readable THEN metrics_text END)::JSON AS doc
    FROM run_documents
)"""


def _curve_subquery(metric: str) -> str:
    return f"""(
        SELECT run_id, (point ->> 'k')::INT AS k, (point ->> '{metric}')::DOUBLE AS {metric}
        FROM (SELECT run_id, unnest(doc -> '$.{metric}_by_k[*]') AS point FROM runs)
    )"""


def _sum_map_values(field_name: str) -> str:
    map_expr = f"(doc -> '$.preprocessing_summary.{field_name}')::MAP(VARCHAR, BIGINT)"
    return f"CASE WHEN {map_expr} IS NOT NULL THEN coalesce(list_sum(map_values({map_expr})), 0)::BIGINT END"


_CURVES_CTE = f"{RUNS_CTE}, inertias AS {_curve_subquery('inertia')}, silhouettes AS {_curve_subquery('silhouette')}"

MODEL_INFO = f"""
WITH {RUNS_CTE}
SELECT run_id, readable, run_id = max(run_id) OVER () AS is_latest,
    (doc ->> 'k_optimo')::INT AS k_optimo,
    (doc ->> 'silhouette_score')::DOUBLE AS silhouette_score,
    100 * (doc ->> 'varianza_pca')::DOUBLE AS variance_pct,
    doc ->> 'business_takeaway' AS business_takeaway,
    coalesce(doc ->> '$.comparison_models[*].name', []) AS challenger_names,
    coalesce((doc ->> '$.comparison_models[*].silhouette')::DOUBLE[], []) AS challenger_silhouettes
FROM runs
"""

K_CURVES = f"""
WITH {_CURVES_CTE}
SELECT run_id, k, inertia, silhouette, coalesce(k = (doc ->> 'k_optimo')::INT, false) AS is_selected
FROM inertias FULL JOIN silhouettes USING (run_id, k) JOIN runs USING (run_id)
"""

CHOSEN_K = f"""
WITH RECURSIVE {_CURVES_CTE},
gains AS (
    SELECT run_id, k, row_number() OVER (PARTITION BY run_id ORDER BY k) AS place, count(*) OVER run AS points,
        round(
            1 - (inertia - min(inertia) OVER run) / (max(inertia) OVER run - min(inertia) OVER run)
            - (k - min(k) OVER run) / (max(k) OVER run - min(k) OVER run), 9
        ) AS d
    FROM inertias WINDOW run AS (PARTITION BY run_id)
    QUALIFY min(inertia) OVER run < max(inertia) OVER run
),
turns AS (
    SELECT *, lead(d) OVER curve AS next_d,
        d >= coalesce(lag(d) OVER curve, d) AND d >= coalesce(lead(d) OVER curve, d) AS is_peak,
        d <= coalesce(lag(d) OVER curve, d) AND d <= coalesce(lead(d) OVER curve, d) AS is_trough
    FROM gains WINDOW curve AS (PARTITION BY run_id ORDER BY k)
),
walk(run_id, place, candidate, threshold, next_d) AS (
    SELECT run_id, min(place) - 1, NULL::INT, NULL::DOUBLE, NULL::DOUBLE FROM turns WHERE is_peak GROUP BY run_id
    UNION ALL
    SELECT t.run_id, t.place, CASE WHEN is_peak THEN k ELSE candidate END,
        CASE WHEN is_trough THEN 0 WHEN is_peak THEN d - 1 / (points - 1) ELSE threshold END, t.next_d
    FROM walk w JOIN turns t ON t.run_id = w.run_id AND t.place = w.place + 1
    WHERE (w.next_d < threshold) IS NOT TRUE
),
elbows AS (SELECT run_id, candidate AS elbow FROM walk WHERE next_d < threshold),
best AS (SELECT run_id, first(k ORDER BY silhouette DESC, k) AS best_k FROM silhouettes GROUP BY run_id)
SELECT run_id, coalesce(elbow, best_k) AS chosen_k,
    CASE WHEN elbow IS NOT NULL THEN 'elbow' WHEN best_k IS NOT NULL THEN 'silhouette' ELSE 'none' END AS chosen_by
FROM runs LEFT JOIN elbows USING (run_id) LEFT JOIN best USING (run_id) WHERE readable
"""

RUN_FEATURES = f"""
WITH {RUNS_CTE},
lists AS (
    SELECT run_id, doc ->> '$.feature_columns[*]' AS stored,
        CASE WHEN len(stored) > 0 THEN 'stored' ELSE 'table' END AS origin,
        CASE WHEN len(stored) > 0 THEN stored ELSE {FEATURE_LIST} END AS names
    FROM runs
),
entries AS (SELECT run_id, origin, unnest(names) AS feature, generate_subscripts(names, 1) AS place FROM lists)
SELECT run_id, feature, row_number() OVER (PARTITION BY run_id ORDER BY min(place))::INT AS feature_pos, origin
FROM entries WHERE list_contains({FEATURE_LIST}, feature) GROUP BY run_id, feature, origin
"""

RUN_HISTORY = f"""
WITH {RUNS_CTE}
SELECT run_id, (doc ->> 'trained_at')::TIMESTAMPTZ AT TIME ZONE 'UTC' AS trained_at,
    (doc ->> 'n_usuarios')::BIGINT AS n_usuarios,
    (doc ->> 'classifier_accuracy')::DOUBLE AS classifier_accuracy,
    (doc -> 'feature_columns')::VARCHAR[] AS feature_columns,
    (doc -> '$.preprocessing_summary.fuentes')::VARCHAR[] AS fuentes,
    (doc ->> '$.preprocessing_summary.rows_before_dedup')::BIGINT AS rows_before_dedup,
    (doc ->> '$.preprocessing_summary.rows_after_cleaning')::BIGINT AS rows_after_cleaning,
    {_sum_map_values("nulls_before")} AS total_nulls,
    {_sum_map_values("outlier_counts")} AS total_outliers
FROM runs WHERE readable
"""

QUALITY_SINCE_TRAINING = f"""
WITH {RUNS_CTE}, {PUBLISHED_CTE},
latest AS (FROM runs WHERE readable ORDER BY run_id DESC LIMIT 1)
SELECT unnest(['rows', 'null_cells', 'duplicate_rows', 'outliers']) AS metric, run_id,
    unnest([
        (doc ->> '$.preprocessing_summary.rows_before_dedup')::BIGINT,
        {_sum_map_values("nulls_before")},
        (doc ->> '$.preprocessing_summary.duplicate_rows_count')::BIGINT,
        {_sum_map_values("outlier_counts")}
    ]) AS before_value,
    unnest([n_rows, null_cells, duplicate_rows, outlier_cells]) AS after_value
FROM {quality_metrics_subquery("published")} LEFT JOIN latest ON true
"""

EXPORTED_RECORDS = f"""
WITH {PUBLISHED_CTE}, {CENTROIDS_CTE}
SELECT 'customer' AS kind, id_cliente, segment, {render_each("@")} FROM published
UNION ALL SELECT 'centroid', NULL, segment, {render_each("@")} FROM centroids
"""
