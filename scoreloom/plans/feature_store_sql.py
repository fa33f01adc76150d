"""DuckDB reference SQL for the queries in ``feature_store``."""

from scoreloom.plans import shared_sql as sql

FEATURE_VIEW_SCAN = f"""
SELECT feature_row_id, applicant_id, event_timestamp, {sql.PROFILE_COLUMNS}, {sql.DERIVED_COLUMNS}
FROM {sql.once("feature_history")} WHERE applicant_id IS NOT NULL AND {sql.LAST_TEN_YEARS}"""

MATERIALIZE_FEATURES = f"""
SELECT applicant_id, event_timestamp, {sql.PROFILE_COLUMNS}, {sql.DERIVED_COLUMNS} FROM {sql.select_latest_history(sql.LAST_TEN_YEARS)}"""

SNAPSHOT_UPSERT = f"""
WITH incoming AS {sql.select_latest_history(f"event_timestamp BETWEEN TIMESTAMP '2024-10-01' AND {sql.NOW}")},
winning AS (
    SELECT i.applicant_id, CASE WHEN o.applicant_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
        i.event_timestamp, {sql.qualify_columns("i", sql.PROFILE_COLUMNS)}
    FROM incoming i LEFT JOIN online_features o ON o.applicant_id = i.applicant_id
    WHERE o.applicant_id IS NULL OR i.event_timestamp >= o.event_timestamp)
SELECT * FROM winning
UNION ALL
SELECT applicant_id, 'kept', event_timestamp, {sql.PROFILE_COLUMNS}
FROM online_features ANTI JOIN winning USING (applicant_id)"""

FEATURE_HISTORY_APPEND = f"""
SELECT event_date, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
    count(*) AS rows_after, count(DISTINCT applicant_id) AS n_applicants
FROM (
    SELECT event_timestamp::DATE AS event_date, applicant_id, false AS added FROM {sql.once("feature_history")}
    UNION ALL
    SELECT applied_at::DATE, applicant_id, true FROM {sql.once("incoming_applications")}
    WHERE age BETWEEN 18 AND 100 AND applicant_id IS NOT NULL AND applied_at IS NOT NULL AND gender IS NOT NULL
      AND {" AND ".join(f"isfinite({name}::DOUBLE)" for name in sql.NUMERIC_COLUMNS)})
GROUP BY event_date"""

FEATURE_LOOKUP = f"""
SELECT application_id, a.applicant_id, o.applicant_id IS NOT NULL AS found, o.event_timestamp,
    {sql.qualify_columns("o", ", ".join(sql.MONITORED_COLUMNS))}, o.credit_score_bucket
FROM {sql.once("incoming_applications")} a
LEFT JOIN {sql.derived("online_features")} o ON o.applicant_id = a.applicant_id"""

MISSING_ENTITIES = f"""
SELECT r.applicant_id, CASE WHEN count(o.applicant_id) = 0 THEN 'no_row' ELSE 'null_income' END AS reason,
    count(*) AS n_requests, min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at,
    EXISTS (SELECT 1 FROM feature_history h WHERE h.applicant_id = r.applicant_id) AS in_history
FROM {sql.DECODED_REQUESTS} r LEFT JOIN online_features o ON o.applicant_id = r.applicant_id
WHERE verdict = 'ok' AND o.annual_income IS NULL
GROUP BY r.applicant_id"""

_APPLICATIONS = (
    "(SELECT application_id, applicant_id, applied_at, approved FROM loan_applications)"
)
POINT_IN_TIME_JOIN = f"SELECT * FROM {sql.join_features_as_of(_APPLICATIONS, 'application_id', 'applied_at')}"

SNAPSHOT_BACKFILL = f"""
SELECT moment::DATE AS snapshot_date, applicant_id, feature_row_id, event_timestamp, {sql.PROFILE_COLUMNS}
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH) months(moment)
JOIN feature_history ON event_timestamp BETWEEN moment - INTERVAL 365 DAY AND moment
WHERE applicant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY moment, applicant_id ORDER BY event_timestamp DESC, feature_row_id DESC) = 1"""

FEATURE_COVERAGE = """
WITH application AS (
    SELECT date_trunc('month', applied_at)::DATE AS month,
        count(*) FILTER (event_timestamp BETWEEN applied_at - INTERVAL 365 DAY AND applied_at) > 0 AS live,
        count(*) FILTER (event_timestamp < applied_at - INTERVAL 365 DAY) > 0 AS older,
        count(*) FILTER (event_timestamp > applied_at) > 0 AS later
    FROM loan_applications a LEFT JOIN feature_history h ON h.applicant_id = a.applicant_id
    WHERE a.applicant_id IS NOT NULL AND applied_at IS NOT NULL
    GROUP BY application_id, applied_at)
SELECT month, count(*) AS n_rows, count(*) FILTER (live) AS n_live, count(*) FILTER (older AND NOT live) AS n_expired,
    count(*) FILTER (later AND NOT (live OR older)) AS n_future_only,
    count(*) FILTER (NOT (live OR older OR later)) AS n_no_history,
    count(*) FILTER (later) AS n_leaking, avg(live::INT) AS live_share
FROM application GROUP BY month"""

_MISMATCH_COUNT = " + ".join(
    f"(o.{name} IS DISTINCT FROM h.{name})::INT"
    for name in sql.PROFILE_COLUMNS.split(", ")
)
ONLINE_OFFLINE_CONSISTENCY = f"""
SELECT applicant_id,
    CASE WHEN offline_at IS NULL THEN 'only_online' WHEN online_at IS NULL THEN 'only_offline'
         WHEN online_at < offline_at THEN 'stale' WHEN online_at > offline_at THEN 'ahead'
         WHEN n_differing > 0 THEN 'differs' ELSE 'equal' END AS status,
    online_at, offline_at, n_differing, coalesce(online_at < {sql.NOW} - INTERVAL 365 DAY, false) AS expired
FROM (
    SELECT applicant_id, o.event_timestamp AS online_at, h.event_timestamp AS offline_at,
        CASE WHEN o.event_timestamp IS NOT NULL AND h.event_timestamp IS NOT NULL THEN {_MISMATCH_COUNT} END AS n_differing
    FROM online_features o FULL JOIN {sql.select_latest_history(sql.LAST_TEN_YEARS)} h USING (applicant_id))"""
