"""DuckDB reference SQL for the exact queries in ``preparation``."""

from scoreloom.plans import shared_sql as sql

INGEST_APPLICATIONS = """
SELECT 'all' AS scope, NULL AS gender, count(*) AS n_rows, count(approved) AS n_decided, avg(approved) AS approval_rate
FROM loan_applications
UNION ALL
SELECT 'gender', gender, count(*), count(approved), avg(approved)
FROM loan_applications WHERE gender IS NOT NULL GROUP BY gender"""

APPLICATION_CSV_SCAN = f"SELECT * EXCLUDE (delivered_at) FROM {sql.PARSED_LINES}"

PREPARE_FEATURES = f"""
SELECT line_id, {sql.RAW_RECORD_COLUMNS}, {sql.DERIVED_COLUMNS}, {sql.NOW} AS event_timestamp FROM {sql.VALID_LINES}"""

DELIVERY_QUALITY_REPORT = f"""
WITH line AS (SELECT *, {sql.RECORD_IS_COMPLETE} AS complete FROM {sql.PARSED_LINES})
SELECT file_name, count(line_id) AS n_lines,
    count(*) FILTER (malformed) AS n_malformed,
    count(*) FILTER (NOT malformed AND NOT complete) AS n_incomplete,
    count(*) FILTER (complete AND age NOT BETWEEN 18 AND 100) AS n_bad_age,
    count(*) FILTER (complete AND age BETWEEN 18 AND 100) AS n_kept,
    count(DISTINCT applicant_id) FILTER (complete AND age BETWEEN 18 AND 100) AS n_applicants,
    {sql.share("n_kept", "n_lines")} AS kept_share
FROM (SELECT DISTINCT file_name FROM application_lines) LEFT JOIN line USING (file_name)
GROUP BY file_name"""

TABLE_SUMMARY = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, lower(typeof(min({name}))) AS data_type, count(*) AS n_rows,
    count(*) FILTER ({name} IS NULL) AS n_null, count(*) FILTER (NOT isfinite({name}::DOUBLE)) AS n_nonfinite,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS std_value
FROM (SELECT *, {sql.finite_or_null(f"{name}::DOUBLE")} AS x FROM loan_applications)"""
    for name in (*sql.NUMERIC_COLUMNS, "approved")
)

APPROVAL_RATE_BY_SEGMENT = f"""
SELECT credit_score_bucket, gender, count(*) AS n_rows, sum(approved)::BIGINT AS n_approved,
    avg(approved) AS approval_rate, any_value(in_bucket) AS bucket_rate
FROM (SELECT *, avg(approved) OVER (PARTITION BY credit_score_bucket) AS in_bucket
      FROM {sql.derived("loan_applications")} WHERE approved IN (0, 1))
GROUP BY credit_score_bucket, gender"""

CLIP_AND_ROUND = f"""
SELECT application_id,
    {sql.round_half_even(sql.clip("a.annual_income", "15000", "250000"), 2)} AS annual_income,
    TRY_CAST({sql.round_half_even(sql.clip("a.credit_score", "300", "850"), 0)} AS BIGINT) AS credit_score,
    {sql.round_half_even(sql.clip("a.loan_amount", "1000", "80000"), 2)} AS loan_amount,
    {sql.round_half_even(sql.clip("a.debt_to_income", "0", "0.9e0"), 3)} AS debt_to_income,
    len([x FOR x IN [[a.annual_income, 15000, 250000], [a.credit_score, 300, 850],
                     [a.loan_amount, 1000, 80000], [a.debt_to_income, 0, 0.9e0]]
         IF NOT isnan(x[1]) AND (x[1] < x[2] OR x[1] > x[3])])::INT AS n_clipped
FROM {sql.once("incoming_applications")} a"""

ORDINAL_ENCODE_FIT = f"""
SELECT column_name, category, (row_number() OVER (PARTITION BY column_name ORDER BY category) - 1)::INT AS code,
    count(*) AS n_rows
FROM (SELECT unnest(['gender', 'credit_score_bucket']) AS column_name, unnest([gender, credit_score_bucket]) AS category
      FROM {sql.derived("loan_applications")})
WHERE category IS NOT NULL GROUP BY column_name, category"""

MODEL_INPUT_TABLE = f"""
SELECT application_id, annual_income, credit_score, loan_amount, employment_years::DOUBLE AS employment_years,
    debt_to_income, previous_defaults::DOUBLE AS previous_defaults, income_to_loan_ratio,
    list_position(['poor', 'fair', 'good', 'excellent'], credit_score_bucket) - 1e0 AS credit_score_bucket,
    age::DOUBLE AS age
FROM (SELECT * FROM {sql.derived(sql.once("incoming_applications"))} WHERE {sql.IS_SCORABLE})"""
