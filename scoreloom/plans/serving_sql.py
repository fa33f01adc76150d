"""DuckDB reference SQL for the exact queries in ``serving``."""

from scoreloom.plans import shared_sql as sql

_IS_CHAMPION = f"model_version = {sql.CHAMPION}"
_ONLINE_FEATURES = sql.derived("online_features")

SERVE_PREDICTIONS = sql.responses(sql.DECODED_REQUESTS, sql.CHAMPION)

_ROLLBACK_VERSION = f"""coalesce((
    SELECT model_version FROM (
        SELECT changed_at, arg_max(model_version, change_id) AS model_version FROM alias_changes
        WHERE alias_name = 'champion' GROUP BY changed_at)
    WHERE model_version <> {sql.CHAMPION} ORDER BY changed_at DESC LIMIT 1), {sql.CHAMPION})"""

ROLLBACK_RELEASE = f"""
SELECT request_id, b.applicant_id, b.status, {sql.CHAMPION} AS version_before, {_ROLLBACK_VERSION} AS version_after,
    b.approved AS approved_before, a.approved AS approved_after, b.approval_probability AS probability_before,
    a.approval_probability AS probability_after, b.approved <> a.approved AS changed
FROM ({SERVE_PREDICTIONS}) b JOIN ({sql.responses(sql.DECODED_REQUESTS, _ROLLBACK_VERSION)}) a USING (request_id)"""

REQUEST_VALIDATION = (
    f"SELECT request_id, verdict, applicant_id FROM {sql.DECODED_REQUESTS}"
)

PREDICT_TABLE = f"""
WITH application AS {sql.derived(sql.once("incoming_applications"))}
SELECT application_id, {sql.IS_SCORABLE} AS scorable, probability, (probability > 0.5)::BIGINT AS prediction,
    {sql.CHAMPION} AS model_version
FROM application LEFT JOIN {sql.probabilities("application", "application_id", _IS_CHAMPION)} USING (application_id)"""

REPLAY_REQUESTS = f"""
WITH valid AS (
    SELECT request_id, applicant_id, requested_at, {sql.champion_as_of("requested_at")} AS model_version
    FROM {sql.DECODED_REQUESTS} WHERE verdict = 'ok'),
matched AS MATERIALIZED {sql.join_features_as_of("valid", "request_id", "requested_at")},
used AS (SELECT DISTINCT feature_row_id, {sql.PROFILE_COLUMNS}, {sql.DERIVED_COLUMNS} FROM matched)
SELECT request_id, applicant_id, model_version, feature_row_id,
    CASE WHEN model_version IS NULL THEN 'no_model' WHEN feature_row_id IS NULL THEN 'not_found'
         WHEN probability IS NULL THEN 'unscorable' ELSE 'ok' END AS status, {sql.DECISION_COLUMNS}
FROM matched
LEFT JOIN {sql.probabilities("used", "feature_row_id", "model_version IN (SELECT model_version FROM matched)")}
    USING (feature_row_id, model_version)"""

CHAMPION_STRESS_TEST = f"""
WITH today AS {sql.derived("loan_applications")},
shifted AS (
    SELECT * REPLACE (
        {sql.clip("annual_income * 0.78e0", "15000", "'inf'::DOUBLE")} AS annual_income,
        {sql.clip("credit_score - 45e0", "300", "850")} AS credit_score,
        {sql.clip("debt_to_income * 1.25e0", "0", "0.95e0")} AS debt_to_income)
    FROM loan_applications)
SELECT credit_score_bucket, count(*) AS n_rows,
    count(*) FILTER (b.probability > 0.5) AS approved_before, count(*) FILTER (a.probability > 0.5) AS approved_after,
    count(*) FILTER (b.probability > 0.5 AND a.probability <= 0.5) AS n_lost,
    count(*) FILTER (a.probability > 0.5 AND b.probability <= 0.5) AS n_gained,
    avg(b.probability) AS mean_before, avg(a.probability) AS mean_after
FROM today
JOIN {sql.probabilities("today", "application_id", _IS_CHAMPION)} b USING (application_id)
JOIN {sql.probabilities(sql.derived("shifted"), "application_id", _IS_CHAMPION)} a USING (application_id)
GROUP BY credit_score_bucket"""

CHAMPION_CHALLENGER_FLIPS = f"""
SELECT gender, a.probability > 0.5 AS champion_approves, b.probability > 0.5 AS challenger_approves,
    count(*) AS n_applicants, avg(a.probability) AS mean_champion, avg(b.probability) AS mean_challenger
FROM online_features
JOIN {sql.probabilities(_ONLINE_FEATURES, "applicant_id", _IS_CHAMPION)} a USING (applicant_id)
JOIN {sql.probabilities(_ONLINE_FEATURES, "applicant_id", f"model_version = {sql.resolve_alias('challenger')}")} b USING (applicant_id)
GROUP BY ALL"""

_BUCKETS_WORST_TO_BEST = "['poor', 'fair', 'good', 'excellent']"
ENCODER_MISMATCH_IMPACT = f"""
WITH scored AS (
    SELECT model_version, credit_score_bucket AS bucket, s.probability AS saved, f.probability AS fixed
    FROM {sql.probabilities(_ONLINE_FEATURES, "applicant_id")} s
    JOIN {sql.probabilities(_ONLINE_FEATURES, "applicant_id", encoder=_BUCKETS_WORST_TO_BEST)} f USING (applicant_id, model_version)
    JOIN {_ONLINE_FEATURES} USING (applicant_id))
SELECT model_version, count(saved) AS n_rows,
    count(*) FILTER (list_position(bucket_order, bucket) <> list_position({_BUCKETS_WORST_TO_BEST}, bucket)) AS n_recoded,
    count(*) FILTER (fixed > 0.5 AND saved <= 0.5) AS n_wrongly_approved,
    count(*) FILTER (saved > 0.5 AND fixed <= 0.5) AS n_wrongly_refused,
    avg(abs(saved - fixed)) AS mean_abs_change, max(abs(saved - fixed)) AS max_abs_change
FROM model_versions LEFT JOIN scored USING (model_version) GROUP BY model_version"""

MODEL_LINEAGE = f"""
SELECT prediction_id, applicant_id, s.model_version, model_type, source_run_id, promoted_by, cycle_id,
    [entry.value FOR entry IN metrics IF entry.name = 'roc_auc'][1] AS run_roc_auc,
    [entry.value FOR entry IN params IF entry.name = 'training_rows'][1] AS training_rows,
    CASE WHEN s.model_version IS NULL THEN 'no_version' WHEN v.model_version IS NULL THEN 'unregistered'
         WHEN run_id IS NULL THEN 'no_run' ELSE 'complete' END AS trace
FROM {sql.once("served_predictions")} s
LEFT JOIN model_versions v ON v.model_version = s.model_version
LEFT JOIN training_runs ON run_id = source_run_id"""

STALE_REPLICA_AUDIT = f"""
SELECT replica, change_id, c.model_version AS champion_version, count(*) AS n_served,
    count(*) FILTER (s.model_version IS NULL) AS n_unknown,
    count(*) FILTER (s.model_version <> c.model_version) AS n_stale,
    max(served_at) FILTER (s.model_version <> c.model_version) AS last_stale_at
FROM (SELECT *, {sql.champion_as_of("served_at", "change_id")} AS change_id FROM {sql.once("served_predictions")}) s
JOIN alias_changes c USING (change_id)
GROUP BY ALL"""
