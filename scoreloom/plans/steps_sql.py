"""DuckDB reference SQL for the queries in ``steps``."""

from scoreloom.plans import drift_sql, evaluation_sql, fairness_sql
from scoreloom.plans import shared_sql as sql

_DERIVED_FEATURES = sql.derived("loan_applications")
_METRICS_BY_SPLIT = sql.evaluate_scores(sql.EVALUABLE_SCORES, "candidate, is_test")
_HELD_OUT_GAPS = fairness_sql.compute_fairness_gaps(sql.HELD_OUT_SCORES, "candidate")

PARQUET_SCAN = "SELECT * FROM loan_applications"

PARQUET_SINK = f"SELECT *, received_at::DATE AS received_on FROM {sql.once('incoming_applications')}"

CSV_SINK = f"""
SELECT false AS malformed,
    CASE WHEN COLUMNS({sql.RAW_RECORD_COLUMNS.split(", ")})::VARCHAR
              NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL', 'None', 'nan', '-nan')
         THEN COLUMNS({sql.RAW_RECORD_COLUMNS.split(", ")}) END
FROM loan_applications"""

SELECT_COLUMNS = f"""
SELECT application_id, annual_income, credit_score, loan_amount, employment_years, debt_to_income, previous_defaults,
    income_to_loan_ratio, credit_score_bucket, age, approved, gender
FROM {_DERIVED_FEATURES}"""

DROP_MISSING = f"SELECT * FROM {sql.COMPLETE_APPLICATIONS}"

FILTER_BY_AGE_RANGE = "SELECT * FROM loan_applications WHERE age >= 18 AND age <= 100"

FILTER_BY_TIME_RANGE = f"SELECT * FROM feature_history WHERE {sql.LAST_TEN_YEARS}"

CLIP = f"""
SELECT application_id, {sql.clip("annual_income", "15000", "250000")} AS annual_income,
    {sql.clip("credit_score", "300", "850")} AS credit_score,
    {sql.clip("loan_amount", "1000", "80000")} AS loan_amount,
    {sql.clip("debt_to_income", "0", "0.9e0")} AS debt_to_income
FROM loan_applications"""

ROUND_HALF_EVEN = f"""
SELECT application_id, {sql.round_half_even("annual_income", 2)} AS annual_income,
    {sql.round_half_even("credit_score", 0)} AS credit_score, {sql.round_half_even("loan_amount", 2)} AS loan_amount,
    {sql.round_half_even("debt_to_income", 3)} AS debt_to_income
FROM {sql.once("incoming_applications")}"""

DERIVE_RATIO_FEATURE = f"SELECT application_id, annual_income, loan_amount, income_to_loan_ratio FROM {_DERIVED_FEATURES}"

BUCKETIZE = (
    f"SELECT application_id, credit_score, credit_score_bucket FROM {_DERIVED_FEATURES}"
)

ADD_EVENT_TIMESTAMP = f"SELECT application_id, applicant_id, {sql.NOW} AS event_timestamp FROM loan_applications"

COMPARE_GROUP_OFFSETS = f"""
SELECT gender, avg(score) AS mean_score, avg(adjusted_score) AS mean_adjusted_score
FROM {sql.SCORECARD} GROUP BY gender"""

ORDINAL_ENCODE_FIXED = f"""
SELECT application_id, credit_score_bucket,
    CASE credit_score_bucket WHEN 'poor' THEN 0 WHEN 'fair' THEN 1 WHEN 'good' THEN 2
         WHEN 'excellent' THEN 3 END AS code
FROM {_DERIVED_FEATURES}"""

APPLY_DECISION_THRESHOLD = f"""
SELECT score_id, score > 0.5 AND NOT isnan(score) AS approved, {sql.round_half_even("score", 4)} AS approval_probability
FROM candidate_scores"""

COMPUTE_GROUP_APPROVAL_RATES = """
SELECT gender, count(*) AS n_rows, count(approved) AS n_labelled, avg(approved) AS rate
FROM loan_applications GROUP BY gender"""

ACCURACY = f"SELECT candidate, is_test, accuracy FROM {_METRICS_BY_SPLIT}"

F1_SCORE = f"SELECT candidate, is_test, f1_score FROM {_METRICS_BY_SPLIT}"

ROC_AUC = f"SELECT candidate, is_test, roc_auc FROM {_METRICS_BY_SPLIT}"

SELECT_BEST_MODEL = f"SELECT candidate, roc_auc FROM ({evaluation_sql.COMPARE_CANDIDATES}) WHERE is_best"

GET_LATEST_PER_ENTITY = (
    f"SELECT * FROM {sql.select_latest_history('event_timestamp IS NOT NULL')}"
)

_ENTITIES = "(SELECT DISTINCT application_id AS request_id, applicant_id FROM incoming_applications)"
SCORE_ENTITIES = f"SELECT * RENAME (request_id AS application_id) FROM ({sql.responses(_ENTITIES, sql.CHAMPION)})"

DEMOGRAPHIC_PARITY_DIFF = f"SELECT candidate, parity_diff FROM {_HELD_OUT_GAPS}"

EQUALIZED_ODDS_DIFF = (
    f"SELECT candidate, tpr_diff, fpr_diff, odds_diff FROM {_HELD_OUT_GAPS}"
)

FLAG_BIAS = f"SELECT candidate, bias_flagged FROM {_HELD_OUT_GAPS}"

AUDIT_FAIRNESS = f"""
WITH rule(gender, t0, t1, p0) AS (VALUES ('Male', 0.5e0, 0.5e0, 1e0), ('Female', 0.55e0, 0.45e0, 0.5e0)),
ruled AS (SELECT * FROM {sql.HELD_OUT_SCORES} LEFT JOIN rule USING (gender))
SELECT * FROM {fairness_sql.compute_fairness_gaps(fairness_sql.expand_mitigation_stages("ruled"), "candidate, stage", "chance")}"""

_NUMERIC_DRIFT = drift_sql.detect_column_drift(
    drift_sql.compare_numeric_columns(drift_sql.CLEAN_BASELINE)
)
_CATEGORICAL_DRIFT = drift_sql.detect_column_drift(
    drift_sql.compare_categorical_columns(
        drift_sql.CLEAN_BASELINE, ["gender", "credit_score_bucket"]
    ),
    numeric=False,
)
DRIFT_REPORT = f"""
SELECT {drift_sql.SAMPLE_SIZE_COLUMNS}, method, score, threshold, drifted FROM {_NUMERIC_DRIFT}
UNION ALL
SELECT {drift_sql.SAMPLE_SIZE_COLUMNS}, method, score, threshold, drifted FROM {_CATEGORICAL_DRIFT}"""

DATASET_DRIFT = f"SELECT {drift_sql.DRIFT_SUMMARY} FROM {_NUMERIC_DRIFT}"
