"""DuckDB SQL equivalents of the queries in `cohortloom.queries.stored_model`."""

from cohortloom.queries.common_sql import ASSIGNED_CTE, CENTROIDS_CTE, unpivot_features
from cohortloom.queries.segments_sql import SEGMENT_PROFILE_CTE

ASSIGNED_SEGMENTS = f"""
WITH {ASSIGNED_CTE} SELECT id_cliente, segment, sqrt(squared_distance) AS distance FROM assigned
"""

SEGMENT_INERTIA = f"""
WITH {ASSIGNED_CTE}
SELECT segment, count(id_cliente) AS n_customers, coalesce(sum(squared_distance), 0) AS inertia,
    (SELECT sum(squared_distance) FROM assigned) AS total_inertia
FROM model_centres LEFT JOIN assigned USING (segment) GROUP BY segment
"""

SEGMENT_MIGRATION = f"""
WITH {ASSIGNED_CTE}
SELECT earlier.segment AS from_segment, assigned.segment AS to_segment, count(*) AS n_customers,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.segment) AS from_share
FROM (SELECT DISTINCT id_cliente, segment FROM labelled_customers) earlier JOIN assigned USING (id_cliente)
GROUP BY earlier.segment, assigned.segment
"""

RESEGMENTED_REPORT = f"""
WITH {ASSIGNED_CTE},
published AS (SELECT clean.*, segment FROM clean JOIN assigned USING (id_cliente)),
{SEGMENT_PROFILE_CTE}
SELECT * FROM report
"""

MODEL_CENTROIDS = f"WITH {CENTROIDS_CTE} SELECT * FROM centroids"

MODEL_CONTENTS = f"""
SELECT segment, feature, feature_pos, value AS centre, mean_value, scale_value, pc1_loading, pc2_loading,
    false AS has_forest
FROM {unpivot_features("model_centres")} JOIN model_scaler USING (feature)
"""
