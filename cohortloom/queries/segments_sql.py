"""DuckDB SQL equivalents of the queries in `cohortloom.queries.segments`."""

from cohortloom.queries import runs_sql
from cohortloom.queries.common_sql import (
    CENTROIDS_CTE,
    FEATURE_LIST,
    IS_COMPLETE,
    PUBLISHED_CTE,
    render_each,
    iqr_fences_subquery,
    round_half_even,
    unpivot_features,
    quality_metrics_subquery,
)

SEGMENT_PROFILE_CTE = f"""
cells AS {unpivot_features("published")},
sizes AS (
    SELECT segment, count(*) AS n_customers,
        round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10 AS share_pct
    FROM published GROUP BY segment
),
means AS (SELECT segment, feature, avg(value) AS mean FROM cells GROUP BY ALL),
overall AS (
    SELECT feature, CASE WHEN avg(value) = 0 THEN 0.001 ELSE avg(value) END AS base FROM cells GROUP BY ALL
),
deltas AS (
    SELECT segment, feature, {round_half_even("(mean - base) / base * 100", 1)} AS delta_pct
    FROM means JOIN overall USING (feature)
),
traits AS (
    SELECT segment, CASE WHEN delta_pct > 0 THEN 'dominant' ELSE 'lacking' END AS side,
        row_number() OVER (
            PARTITION BY segment, side ORDER BY abs(delta_pct) DESC, list_position({FEATURE_LIST}, feature)
        )::INT AS trait_rank,
        feature, delta_pct
    FROM deltas WHERE abs(delta_pct) > 5 QUALIFY trait_rank <= 2
),
personas AS (
    SELECT segment,
        max(delta_pct) FILTER (feature = 'gasto_mensual') AS spend_delta,
        max(delta_pct) FILTER (feature = 'horas_consumo_mensual') AS usage_delta,
        CASE
            WHEN spend_delta > 10 AND usage_delta > 10 THEN 'high_value'
            WHEN spend_delta < -10 AND usage_delta < -10 THEN 'low_value'
            WHEN spend_delta > 5 AND usage_delta < -5 THEN 'infrequent_use'
            ELSE 'stable'
        END AS persona,
        CASE persona
            WHEN 'high_value' THEN 'premium_retention'
            WHEN 'low_value' THEN 'reactivation'
            WHEN 'infrequent_use' THEN 'recommendations'
            ELSE 'loyalty'
        END AS next_action
    FROM deltas GROUP BY segment
),
trait_texts AS (
    SELECT segment, side, string_agg(printf('%s (%+.1f%%)', feature, delta_pct), ', ' ORDER BY trait_rank) AS text
    FROM traits GROUP BY ALL
),
report AS (
    SELECT segment, n_customers, printf('%.1f%%', share_pct) AS share_text, persona,
        coalesce(dominant.text, 'in line with the mean') AS dominant,
        coalesce(lacking.text, 'in line with the mean') AS lacking,
        next_action
    FROM sizes JOIN personas USING (segment)
    LEFT JOIN (FROM trait_texts WHERE side = 'dominant') dominant USING (segment)
    LEFT JOIN (FROM trait_texts WHERE side = 'lacking') lacking USING (segment)
)"""

_PUBLISHED_PROFILE_CTE = f"{PUBLISHED_CTE}, {SEGMENT_PROFILE_CTE}"

_BOX_PLOT_CTE = f"""{_PUBLISHED_PROFILE_CTE},
boxed AS (
    SELECT *, value < lo OR value > hi AS is_beyond
    FROM cells JOIN {iqr_fences_subquery("cells", "segment, feature")} USING (segment, feature)
    WHERE value IS NOT NULL
)"""

_PROJECTED_CTE = f"""{PUBLISHED_CTE},
complete AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM published WHERE {IS_COMPLETE}),
projected AS (
    SELECT row_no, id_cliente, segment,
        {render_each("sum((value - mean_value) / scale_value * @_loading ORDER BY feature_pos) AS @", ("pc1", "pc2"))}
    FROM {unpivot_features("complete")} JOIN model_scaler USING (feature) GROUP BY ALL
)"""

SEGMENT_REPORT = f"WITH {_PUBLISHED_PROFILE_CTE} SELECT * FROM report"

SEGMENT_SIZES = f"WITH {_PUBLISHED_PROFILE_CTE} SELECT * FROM sizes"

SEGMENT_MEANS = f"""
WITH {PUBLISHED_CTE} SELECT segment, {render_each(round_half_even("avg(@)", 2) + " AS @")} FROM published GROUP BY segment
"""

SEGMENT_KPIS = f"""
WITH {_PUBLISHED_PROFILE_CTE}
SELECT coalesce(segment::VARCHAR, 'all') AS audience, feature AS metric, {round_half_even("avg(value)", 1)} AS mean_value
FROM cells WHERE feature IN ('gasto_mensual', 'cantidad_contenidos_vistos', 'horas_consumo_mensual')
GROUP BY feature, ROLLUP (segment)
"""

SEGMENT_DELTAS = f"WITH {_PUBLISHED_PROFILE_CTE} SELECT * FROM deltas"

SEGMENT_ZSCORES = f"""
WITH {_PUBLISHED_PROFILE_CTE}
SELECT *, CASE
    WHEN mean_value IS NULL THEN NULL
    WHEN min(mean_value) OVER peers = max(mean_value) OVER peers THEN 0
    ELSE {round_half_even("(mean_value - avg(mean_value) OVER peers) / stddev_pop(mean_value) OVER peers", 6)}
END AS z_score
FROM (SELECT segment, feature, {round_half_even("mean", 2)} AS mean_value FROM means)
WINDOW peers AS (PARTITION BY feature)
"""

SEGMENT_TRAITS = f"WITH {_PUBLISHED_PROFILE_CTE} SELECT * FROM traits"

SEGMENT_PERSONAS = f"WITH {_PUBLISHED_PROFILE_CTE} SELECT * FROM personas"

CUSTOMERS_OF_SEGMENT_TWO = "SELECT * FROM labelled_customers WHERE segment = 2"

COMPLETE_ROWS = f"WITH {PUBLISHED_CTE} SELECT * FROM published WHERE {IS_COMPLETE}"

BOX_STATS = f"""
WITH {_BOX_PLOT_CTE}
SELECT segment, feature, count(*) AS n_values, q1, median(value) AS median_value, q3,
    min(value) FILTER (NOT is_beyond) AS whisker_low, max(value) FILTER (NOT is_beyond) AS whisker_high,
    count(*) FILTER (is_beyond) AS n_beyond
FROM boxed GROUP BY ALL
"""

BOX_OUTLIERS = f"""
WITH {_BOX_PLOT_CTE}
SELECT DISTINCT id_cliente, feature, segment, value AS feature_value,
    CASE WHEN value < lo THEN 'low' ELSE 'high' END AS side, CASE WHEN value < lo THEN lo ELSE hi END AS fence
FROM boxed WHERE is_beyond
"""

PUBLISHED_QUALITY = (
    f"WITH {PUBLISHED_CTE} SELECT * FROM {quality_metrics_subquery('published')}"
)

FEATURE_RANGES = f"""
WITH {_PUBLISHED_PROFILE_CTE}
SELECT feature, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM cells GROUP BY ALL
"""

FEATURE_MAP = f"""
WITH {PUBLISHED_CTE}, {CENTROIDS_CTE}
SELECT 'customer' AS kind, id_cliente, segment, horas_consumo_mensual AS x, gasto_mensual AS y
FROM published WHERE x IS NOT NULL AND y IS NOT NULL
UNION ALL SELECT 'centroid', NULL, segment, horas_consumo_mensual, gasto_mensual FROM centroids
"""

COMPONENT_MAP = f"""
WITH {_PROJECTED_CTE}
SELECT 'customer' AS kind, id_cliente, segment, pc1, pc2 FROM projected
UNION ALL
SELECT 'centroid', NULL, segment, sum(value * pc1_loading), sum(value * pc2_loading)
FROM {unpivot_features("model_centres")} JOIN model_scaler USING (feature) GROUP BY segment
"""

DENSITY_MAP = f"""
WITH {_PROJECTED_CTE}
SELECT segment, floor(pc1 / 0.25)::BIGINT AS cell_x, floor(pc2 / 0.25)::BIGINT AS cell_y, count(*) AS n_customers
FROM projected GROUP BY ALL
"""

CAMPAIGN_LISTS = f"""
WITH {_PUBLISHED_PROFILE_CTE}
SELECT DISTINCT id_cliente, segment, persona, next_action FROM published JOIN personas USING (segment)
"""

DASHBOARD_TABLES = {
    "model_info": runs_sql.MODEL_INFO,
    "stored_k_curves": runs_sql.K_CURVES,
    "published_quality": PUBLISHED_QUALITY,
    "segment_box_stats": BOX_STATS,
    "segment_sizes": SEGMENT_SIZES,
    "segment_means": SEGMENT_MEANS,
    "segment_kpis": SEGMENT_KPIS,
    "segment_zscores": SEGMENT_ZSCORES,
    "segment_report": SEGMENT_REPORT,
    "segment_map_features": FEATURE_MAP,
    "segment_map_components": COMPONENT_MAP,
    "feature_ranges": FEATURE_RANGES,
}

DASHBOARD_MANIFEST = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, count(*) AS n_rows FROM ({query})"
    for name, query in DASHBOARD_TABLES.items()
)
