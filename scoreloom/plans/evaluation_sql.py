"""DuckDB reference SQL for the exact queries in ``evaluation``."""

from scoreloom.plans import shared_sql as sql
from scoreloom.plans.fairness_sql import compute_fairness_gaps

COMPARE_CANDIDATES = f"""
SELECT *, roc_auc IS NOT NULL AND row_number() OVER (ORDER BY roc_auc DESC NULLS LAST,
    candidate <> 'random_forest', candidate <> 'gradient_boosting', candidate) = 1 AS is_best
FROM {sql.evaluate_scores(sql.HELD_OUT_SCORES, "candidate")}"""

ROC_CURVE = f"""
SELECT DISTINCT candidate, dense_rank() OVER down AS point_no, score AS threshold,
    (sum(approved) OVER down)::BIGINT AS tp, (sum(1 - approved) OVER down)::BIGINT AS fp,
    {sql.share("sum(approved) OVER down", "sum(approved) OVER whole")} AS tpr,
    {sql.share("sum(1 - approved) OVER down", "sum(1 - approved) OVER whole")} AS fpr
FROM {sql.HELD_OUT_SCORES}
WINDOW whole AS (PARTITION BY candidate), down AS (PARTITION BY candidate ORDER BY score DESC)"""

THRESHOLD_SWEEP = f"""
WITH decided AS (
    SELECT candidate, gender, approved, threshold_percent, (score > threshold_percent / 100)::INT AS score
    FROM (SELECT *, unnest(range(101))::INT AS threshold_percent FROM {sql.HELD_OUT_SCORES})),
parity AS (
    SELECT candidate, threshold_percent, max(rate) - min(rate) AS parity_diff
    FROM (SELECT candidate, threshold_percent, gender, avg(score) AS rate
          FROM decided WHERE gender IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT candidate, threshold_percent, tp + fp AS n_selected, selection_rate, {sql.CLASSIFICATION_METRICS}, parity_diff
FROM (SELECT candidate, threshold_percent, avg(score) AS selection_rate, {sql.CONFUSION_COUNTS} FROM decided GROUP BY ALL)
LEFT JOIN parity USING (candidate, threshold_percent)"""

_SCORED_BY_ALL = f"""(
    SELECT model_version, date_trunc('quarter', applied_at)::DATE AS quarter, gender, approved, probability AS score
    FROM {sql.probabilities(sql.TRAINABLE_APPLICATIONS, "application_id")} JOIN loan_applications USING (application_id))"""

BACKTEST_VERSIONS = f"""
SELECT * EXCLUDE (tp, fp, tn, fn) FROM {sql.evaluate_scores(_SCORED_BY_ALL, "model_version, quarter")}
WHERE quarter IS NOT NULL"""

PROMOTION_GATE = f"""
WITH scored AS MATERIALIZED {_SCORED_BY_ALL}, quality AS {sql.evaluate_scores("scored", "model_version")}
SELECT model_version, roc_auc, parity_diff, odds_diff, coalesce(g.bias_flagged, false) AS bias_flagged,
    CASE WHEN model_version = {sql.CHAMPION} THEN 'champion'
         WHEN (roc_auc > (SELECT q.roc_auc FROM quality q WHERE q.model_version = {sql.CHAMPION})) IS NOT TRUE
         THEN 'not_better' WHEN g.bias_flagged THEN 'biased' ELSE 'eligible' END AS verdict
FROM model_versions LEFT JOIN quality USING (model_version)
LEFT JOIN {compute_fairness_gaps("scored", "model_version")} g USING (model_version)"""

LIVE_PERFORMANCE = f"""
WITH labelled AS (
    SELECT s.model_version, s.approved::INT AS score, a.approved
    FROM {sql.once("served_predictions")} s
    LEFT JOIN (SELECT * FROM loan_applications WHERE approved IN (0, 1)) a ON a.applicant_id = s.applicant_id
        AND a.applied_at BETWEEN s.served_at AND s.served_at + INTERVAL 30 DAY
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY applied_at, application_id) = 1)
SELECT *, {sql.CLASSIFICATION_METRICS}
FROM (SELECT model_version, count(*) AS n_served, count(approved) AS n_labelled, {sql.CONFUSION_COUNTS}
      FROM labelled GROUP BY model_version)"""

RUN_METRICS_TABLE = f"""
WITH run AS (
    SELECT cycle_id, run_id, run_name, params, metrics FROM training_runs
    UNION ALL
    SELECT (SELECT coalesce(max(cycle_id), 0) + 1 FROM training_runs), 'eval-' || candidate, candidate,
        [{{'name': 'model_type', 'value': candidate}},
         {{'name': 'training_rows', 'value':
           (SELECT count(*) FROM candidate_scores c WHERE c.candidate = e.candidate AND NOT is_test)::VARCHAR}}],
        [{{'name': 'accuracy', 'value': accuracy}}, {{'name': 'f1_score', 'value': f1_score}},
         {{'name': 'roc_auc', 'value': roc_auc}}]
    FROM {sql.evaluate_scores(sql.HELD_OUT_SCORES, "candidate")} e)
SELECT cycle_id, run_id, run_name, 'param' AS kind, entry.name, entry.value AS text_value, NULL::DOUBLE AS number_value
FROM (SELECT *, unnest(params) AS entry FROM run) WHERE entry.name IS NOT NULL
UNION ALL
SELECT cycle_id, run_id, run_name, 'metric', entry.name, NULL, entry.value
FROM (SELECT *, unnest(metrics) AS entry FROM run) WHERE entry.name IS NOT NULL"""
