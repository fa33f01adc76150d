"""DuckDB reference SQL for the final output tables of the jobs in ``streams``."""

from scoreloom.plans import shared_sql as sql
from scoreloom.plans.drift_sql import BASELINE, CURRENT

STREAM_PREPARE_FEATURES = f"""
SELECT line_id, {sql.RAW_RECORD_COLUMNS}, {sql.DERIVED_COLUMNS}, delivered_at AS event_timestamp FROM {sql.VALID_LINES}"""

STREAM_MATERIALIZE = f"""
SELECT applicant_id, feature_row_id, event_timestamp, {sql.PROFILE_COLUMNS}
FROM (SELECT * FROM online_features UNION ALL BY NAME SELECT * FROM feature_history)
WHERE applicant_id IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY event_timestamp DESC, feature_row_id DESC NULLS LAST) = 1
"""

STREAM_SCORE = sql.responses(sql.DECODED_REQUESTS, sql.CHAMPION)

STREAM_MODEL_SWAP = sql.responses(
    sql.DECODED_REQUESTS, sql.champion_as_of("request.requested_at")
)

STREAM_DRIFT_WINDOWS = f"""
WITH past AS {sql.unpivot_finite_values(BASELINE)},
arrived AS (SELECT * FROM {sql.unpivot_finite_values(CURRENT, "applied_at::DATE AS day,")} WHERE day IS NOT NULL),
decile AS (
    SELECT column_name, [sorted[(i * len(sorted) + 9) // 10] FOR i IN range(1, 10)] AS edges
    FROM (SELECT column_name, list(value ORDER BY value) AS sorted FROM past GROUP BY ALL)),
expected AS (
    SELECT column_name, len([e FOR e IN edges IF e < value]) AS bin, count(*) AS b
    FROM past JOIN decile USING (column_name) GROUP BY ALL),
observed AS (
    SELECT day, column_name, len([e FOR e IN edges IF e < value]) AS bin, count(*) AS c
    FROM arrived JOIN decile USING (column_name) GROUP BY ALL),
shares AS (
    SELECT day, column_name, c, coalesce(b, 0) / sum(b) OVER w AS p, coalesce(c, 0) / sum(c) OVER w AS q
    FROM (SELECT *, unnest(range(10)) AS bin FROM (SELECT DISTINCT day, column_name FROM observed))
    LEFT JOIN expected USING (column_name, bin) LEFT JOIN observed USING (day, column_name, bin)
    WINDOW w AS (PARTITION BY day, column_name))
SELECT day, column_name, sum(c)::BIGINT AS n_current, {sql.JENSEN_SHANNON} AS score, score >= 0.1e0 AS drifted
FROM shares GROUP BY day, column_name"""

STREAM_PARITY_MONITOR = sql.compute_served_parity(
    f"(SELECT * FROM {sql.once('served_predictions')} LEFT JOIN online_features USING (applicant_id))",
    "model_version",
)
