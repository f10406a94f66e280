"""DuckDB SQL equivalents of the queries in `cohortloom.queries.scoring`."""

from cohortloom.queries.common_sql import (
    CLEAN_CTE,
    JOINED_CTE,
    PUBLISHED_CTE,
    is_json_object,
    unpivot_features,
    nearest_centre,
    parse_double,
    pivot_features,
)
from cohortloom.queries.segments_sql import SEGMENT_PROFILE_CTE

SCORED_CTE = f"""
requests AS (
    SELECT * REPLACE (make_timestamp(epoch_us(requested_at)) AS requested_at) FROM score_requests
),
bodies AS MATERIALIZED (
    SELECT DISTINCT request_id, CASE WHEN {is_json_object("payload")} THEN payload END AS body FROM requests
),
absences AS (
    SELECT *, [name FOR name IN names IF NOT list_contains(json_keys(body), name)] AS missing_keys
    FROM (SELECT *, (SELECT list(feature ORDER BY feature_pos) FROM model_scaler) AS names FROM bodies)
),
verdicts AS (
    SELECT request_id, body, missing_keys, CASE
        WHEN body IS NULL THEN 'not_object' WHEN len(missing_keys) > 0 THEN 'missing_keys' ELSE 'accepted'
    END AS verdict
    FROM absences
),
members AS (
    SELECT request_id, unnest(json_keys(body)) AS feature, unnest(body -> '$.*') AS member,
        generate_subscripts(json_keys(body), 1) AS place
    FROM verdicts WHERE verdict = 'accepted'
),
given AS (
    SELECT request_id, feature, CASE
        WHEN json_type(member) = 'BOOLEAN' THEN member::BOOLEAN::DOUBLE ELSE {parse_double("member ->> '$'")}
    END AS value
    FROM members JOIN model_scaler USING (feature)
    QUALIFY place = max(place) OVER (PARTITION BY request_id, feature)
),
zero_filled AS (SELECT request_id, feature, coalesce(value, 0) AS value FROM given),
placed AS {nearest_centre("zero_filled", "request_id")},
scored AS (SELECT requests.*, segment FROM requests JOIN placed USING (request_id))"""

PAYLOAD_VERDICTS = f"""
WITH {SCORED_CTE} SELECT request_id, verdict, missing_keys FROM requests JOIN verdicts USING (request_id)
"""

PREPARED_REQUESTS = f"""
WITH {SCORED_CTE}
SELECT request_id, (count(*) FILTER (value IS NULL))::INT AS n_filled,
    {pivot_features("(coalesce(value, 0) - mean_value) / scale_value")}
FROM given JOIN model_scaler USING (feature) GROUP BY request_id
"""

BATCH_RESPONSES = (
    f"WITH {SCORED_CTE} SELECT request_id, id_cliente, payload, segment FROM scored"
)

STREAM_RESPONSES = f"WITH {SCORED_CTE} SELECT request_id, requested_at, id_cliente, segment FROM scored"

STRATEGIES = f"""
WITH {SCORED_CTE}
SELECT DISTINCT request_id, id_cliente, segment,
    CASE segment WHEN 0 THEN 'activation' WHEN 1 THEN 'loyalty' ELSE 'premium_retention' END AS strategy
FROM scored
"""

STRATEGIES_BY_PERSONA = f"""
WITH {SCORED_CTE}, {PUBLISHED_CTE}, {SEGMENT_PROFILE_CTE}
SELECT DISTINCT request_id, id_cliente, segment, coalesce(next_action, 'loyalty') AS strategy
FROM scored LEFT JOIN personas USING (segment)
"""

SCORES_WITH_CLEANING = f"""
WITH {SCORED_CTE}, {CLEAN_CTE},
cleaned AS (
    SELECT request_id, feature, least(greatest(coalesce(value, fill_value), lo), hi) AS value
    FROM given JOIN medians USING (feature) JOIN fences USING (feature)
)
SELECT request_id, c.segment, placed.segment AS plain_segment
FROM {nearest_centre("cleaned", "request_id")} c JOIN placed USING (request_id)
"""

RANGE_CHECK = f"""
WITH {SCORED_CTE}, {PUBLISHED_CTE},
ranges AS (
    SELECT feature, min(value) AS min_value, max(value) AS max_value FROM {unpivot_features("published")} GROUP BY ALL
)
SELECT feature, min_value, max_value,
    count(request_id) - count(value) AS n_unusable,
    count(*) FILTER (value < min_value) AS n_below,
    count(value) FILTER ((value BETWEEN min_value AND max_value) IS NOT FALSE) AS n_within,
    count(*) FILTER (value > max_value) AS n_above
FROM ranges LEFT JOIN given USING (feature) GROUP BY ALL
"""

DAILY_REJECTIONS = f"""
WITH {SCORED_CTE},
problems AS (
    SELECT requested_at::DATE AS request_day,
        unnest(CASE WHEN verdict = 'not_object' THEN [verdict] ELSE missing_keys END) AS problem
    FROM requests JOIN verdicts USING (request_id)
)
SELECT request_day, problem, count(*) AS n_requests FROM problems GROUP BY ALL
"""

DAILY_SEGMENTS = f"""
WITH {SCORED_CTE}
SELECT requested_at::DATE AS request_day, segment, count(*) AS n_requests, avg(gasto_mensual) AS mean_spend,
    avg(cantidad_contenidos_vistos) AS mean_titles, avg(horas_consumo_mensual) AS mean_hours
FROM scored JOIN (SELECT request_id, {pivot_features("value")} FROM zero_filled GROUP BY ALL) USING (request_id)
GROUP BY ALL
"""

CURRENT_SEGMENTS = f"""
WITH {SCORED_CTE}
SELECT id_cliente, request_id, requested_at, segment FROM scored WHERE id_cliente IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY requested_at DESC, request_id DESC) = 1
"""

SEGMENTS_FROM_USAGE = f"""
WITH {JOINED_CTE},
zero_filled AS (SELECT id_cliente, feature, coalesce(value, 0) AS value FROM {unpivot_features("kept")})
SELECT id_cliente, line_no, segment
FROM kept JOIN {nearest_centre("zero_filled", "id_cliente")} USING (id_cliente)
"""
