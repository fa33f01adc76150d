"""DuckDB reference SQL for the exact queries in ``drift``."""

from collections.abc import Sequence

from scoreloom.plans import shared_sql as sql

BASELINE = sql.derived("loan_applications")
CLEAN_BASELINE = sql.derived(
    f"(SELECT * FROM {sql.COMPLETE_APPLICATIONS} WHERE age BETWEEN 18 AND 100)"
)
CURRENT = sql.derived(sql.once("incoming_applications"))


def compare_distributions(
    baseline: str, current: str, group_by: str = "column_name", number: str = "value"
) -> str:
    """Build SQL for per-group drift statistics, computed from the merged empirical distributions of two relations."""
    return f"""(
    WITH tagged AS MATERIALIZED (
        SELECT {group_by}, value, true AS is_old FROM {baseline} UNION ALL SELECT {group_by}, value, false FROM {current}),
    moments AS (
        SELECT {group_by}, count(*) FILTER (is_old) AS n, count(*) FILTER (NOT is_old) AS m,
            stddev_pop({number}) FILTER (is_old) AS baseline_std, avg({number}) FILTER (is_old) AS baseline_mean,
            avg({number}) FILTER (NOT is_old) AS current_mean
        FROM tagged GROUP BY ALL),
    step AS (
        SELECT *, b / n AS p, c / m AS q, (b + c) / (n + m) AS pooled,
            abs(sum(b) OVER up / n - sum(c) OVER up / m) AS gap, lead({number}) OVER up - {number} AS width
        FROM (SELECT {group_by}, value, count(*) FILTER (is_old) AS b, count(*) FILTER (NOT is_old) AS c
              FROM tagged GROUP BY ALL)
        JOIN moments USING ({group_by}) WHERE n > 0 AND m > 0
        WINDOW up AS (PARTITION BY {group_by} ORDER BY value)),
    statistic AS (
        SELECT {group_by}, coalesce(sum(gap * width), 0) AS distance, max(gap) AS ks, {sql.JENSEN_SHANNON} AS js,
            sum(pow(c - p * m, 2) / (p * m)) FILTER (b > 0) AS chi,
            coalesce(max(abs(p - q) / sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))) FILTER (pooled < 1), 0) AS z
        FROM step GROUP BY {group_by}),
    variety AS (
        SELECT {group_by}, count(DISTINCT value) AS k, count(DISTINCT value) - count(DISTINCT value) FILTER (is_old) AS unseen
        FROM tagged GROUP BY ALL)
    SELECT *, distance / greatest(baseline_std, 0.001e0) AS scaled
    FROM moments JOIN variety USING ({group_by}) LEFT JOIN statistic USING ({group_by}))"""


def _fill_missing_columns(comparison: str, columns: Sequence[str]) -> str:
    return f"""(
    SELECT * REPLACE (coalesce(n, 0) AS n, coalesce(m, 0) AS m, coalesce(k, 0) AS k, coalesce(unseen, 0) AS unseen)
    FROM (SELECT unnest({list(columns)}) AS column_name) LEFT JOIN {comparison} USING (column_name))"""


def compare_numeric_columns(baseline: str) -> str:
    """Build SQL that compares each monitored numeric column of the incoming applications with a baseline."""
    return _fill_missing_columns(
        compare_distributions(
            sql.unpivot_finite_values(baseline), sql.unpivot_finite_values(CURRENT)
        ),
        sql.MONITORED_COLUMNS,
    )


def compare_categorical_columns(baseline: str, columns: Sequence[str]) -> str:
    """Build SQL that compares categorical columns of the incoming applications with a baseline."""
    string_casts = ", ".join(f"{name}::VARCHAR" for name in columns)
    baseline_values, current_values = (
        f"""(SELECT * FROM (SELECT unnest({list(columns)}) AS column_name, unnest([{string_casts}]) AS value FROM {relation})
             WHERE value IS NOT NULL)"""
        for relation in (baseline, CURRENT)
    )
    return _fill_missing_columns(
        compare_distributions(baseline_values, current_values, number="0e0"), columns
    )


def _clamp_p_value(p_value: str) -> str:
    return f"[CASE WHEN tail < 1e-9 THEN 0 WHEN tail > 1 THEN 1 ELSE tail END FOR tail IN [{p_value}]][1]"


def _chi_square_tail(statistic: str, degrees_of_freedom: str) -> str:
    """Build SQL for the chi-square p-value as one minus the power series of the incomplete gamma function.

    Very large statistics skip the series because their tail probability is effectively 0.
    """
    half_statistic = f"(({statistic}) / 2)"
    shape = f"(({degrees_of_freedom}) / 2)"
    term = f"exp(({shape} + i) * ln({half_statistic}) - {half_statistic} - lgamma({shape} + i + 1))"
    return _clamp_p_value(
        f"""CASE WHEN {half_statistic} = 0 THEN 1 WHEN {half_statistic} > 100 + 3 * {shape} THEN 0
        ELSE 1 - list_sum([{term} FOR i IN range(400 + 4 * ({degrees_of_freedom}))]) END"""
    )


_KS_P_VALUE = _clamp_p_value(
    """CASE WHEN ks * sqrt(n * m / (n + m)) < 0.01 THEN 1
    ELSE 2 * list_sum([pow(-1, i - 1) * exp(-2 * i * i * ks * ks * n * m / (n + m)) FOR i IN range(1, 1000)]) END"""
)
_CHI_SQUARE_P_VALUE = f"""CASE WHEN chi IS NULL THEN NULL WHEN unseen > 0 THEN 0 WHEN k = 1 THEN 1
    ELSE {_chi_square_tail("chi", "k - 1")} END"""


def detect_column_drift(comparison: str, numeric: bool = True) -> str:
    """Build SQL that selects a ``method`` per comparison row and adds ``score``, ``threshold`` and ``drifted``."""
    return f"""(
    SELECT *, coalesce(CASE WHEN n > 1000 THEN score >= threshold ELSE score < threshold END, false) AS drifted FROM (
        SELECT *, CASE WHEN method IS NULL THEN NULL WHEN n > 1000 THEN 0.1e0 ELSE 0.05e0 END AS threshold,
            CASE method WHEN 'wasserstein' THEN scaled WHEN 'jensen_shannon' THEN js WHEN 'ks' THEN {_KS_P_VALUE}
                 WHEN 'chi_square' THEN {_CHI_SQUARE_P_VALUE} WHEN 'z_test' THEN {_chi_square_tail("z * z", "1")}
            END AS score
        FROM (SELECT *,
                  CASE WHEN n = 0 OR m = 0 THEN NULL WHEN n > 1000 AND {numeric} AND k > 5 THEN 'wasserstein'
                       WHEN n > 1000 THEN 'jensen_shannon' WHEN {numeric} AND k > 5 THEN 'ks'
                       WHEN k > 2 THEN 'chi_square' ELSE 'z_test' END AS method
              FROM {comparison})))"""


DRIFT_SUMMARY = """count(*) FILTER (drifted) AS n_drifted,
    coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (drifted), '') AS drifted_columns,
    n_drifted / 8 AS drift_share, n_drifted >= 4 AS dataset_drift"""
SAMPLE_SIZE_COLUMNS = "column_name, n AS n_baseline, m AS n_current"
_CATEGORICAL_COMPARISON = compare_categorical_columns(
    BASELINE, ["gender", "previous_defaults", "credit_score_bucket"]
)


def compare_by_period(baseline: str, unit: str) -> str:
    """Build SQL that compares each ``period`` of incoming applications with the baseline, replicated per period."""
    period = f"date_trunc('{unit}', applied_at)::DATE"
    periods = f"(SELECT list(DISTINCT {period}) FROM {CURRENT})"
    baseline_by_period = f"(SELECT *, unnest({periods}) AS period FROM {sql.unpivot_finite_values(baseline)})"
    return compare_distributions(
        baseline_by_period,
        sql.unpivot_finite_values(CURRENT, f"{period} AS period,"),
        "period, column_name",
    )


MONITOR_DRIFT = f"""
SELECT {SAMPLE_SIZE_COLUMNS}, method, score, drifted, count(*) FILTER (drifted) OVER () >= 4 AS dataset_drift
FROM {detect_column_drift(compare_numeric_columns(CLEAN_BASELINE))}"""

DRIFT_WASSERSTEIN = f"""
SELECT {SAMPLE_SIZE_COLUMNS}, distance, baseline_std, scaled AS score, coalesce(scaled >= 0.1e0, false) AS drifted
FROM {compare_numeric_columns(BASELINE)}"""

DRIFT_JENSEN_SHANNON = f"""
SELECT {SAMPLE_SIZE_COLUMNS}, k AS n_values, js AS score, coalesce(js >= 0.1e0, false) AS drifted FROM {_CATEGORICAL_COMPARISON}"""

_SIGNIFICANT = "coalesce(p_value < 0.05e0, false) AS drifted"
DRIFT_KS = f"""
SELECT *, {_SIGNIFICANT}
FROM (SELECT {SAMPLE_SIZE_COLUMNS}, ks AS statistic, {_KS_P_VALUE} AS p_value FROM {compare_numeric_columns(BASELINE)})"""

DRIFT_CHI_SQUARE = f"""
SELECT *, {_SIGNIFICANT}
FROM (SELECT {SAMPLE_SIZE_COLUMNS}, k AS n_values, unseen AS n_new, chi AS statistic, {_CHI_SQUARE_P_VALUE} AS p_value
      FROM {_CATEGORICAL_COMPARISON})"""

DRIFT_Z_TEST = f"""
WITH side AS (
    SELECT true AS is_old, previous_defaults, gender, credit_score_bucket FROM {BASELINE}
    UNION ALL SELECT false, previous_defaults, gender, credit_score_bucket FROM {CURRENT}
    UNION ALL SELECT NULL, NULL, NULL, NULL),
counted AS (
    SELECT trait, count(has) FILTER (is_old) AS n_baseline, count(has) FILTER (NOT is_old) AS n_current,
        avg(has::INT) FILTER (is_old) AS baseline_share, avg(has::INT) FILTER (NOT is_old) AS current_share,
        avg(has::INT) AS pooled
    FROM (SELECT is_old, unnest(['has_defaults', 'is_female', 'poor_credit']) AS trait,
              unnest([previous_defaults > 0, gender = 'Female', credit_score_bucket = 'poor']) AS has FROM side)
    GROUP BY trait),
tested AS (
    SELECT * EXCLUDE (pooled), CASE WHEN n_baseline = 0 OR n_current = 0 THEN NULL WHEN pooled IN (0, 1) THEN 0
        ELSE (baseline_share - current_share) / sqrt(pooled * (1 - pooled) * (1 / n_baseline + 1 / n_current)) END AS z
    FROM counted)
SELECT *, {_SIGNIFICANT} FROM (SELECT *, {_chi_square_tail("z * z", "1")} AS p_value FROM tested)"""

DATASET_DRIFT_BY_WEEK = f"""
SELECT period AS week_start, n_rows, {DRIFT_SUMMARY}
FROM (SELECT date_trunc('week', applied_at)::DATE AS period, count(*) AS n_rows
      FROM {CURRENT} WHERE applied_at IS NOT NULL GROUP BY ALL)
LEFT JOIN {detect_column_drift(compare_by_period(CLEAN_BASELINE, "week"))} USING (period)
GROUP BY period, n_rows"""

DRIFT_BY_GROUP = f"""
SELECT gender, {SAMPLE_SIZE_COLUMNS}, baseline_mean, current_mean, scaled AS score, scaled >= 0.1e0 AS drifted
FROM {compare_distributions(sql.unpivot_finite_values(BASELINE, "gender,"), sql.unpivot_finite_values(CURRENT, "gender,"), "gender, column_name")}
WHERE n > 0 AND m > 0"""

DRIFT_HISTOGRAMS = f"""
WITH tagged AS (
    SELECT *, true AS is_old FROM {sql.unpivot_finite_values(BASELINE)}
    UNION ALL SELECT *, false FROM {sql.unpivot_finite_values(CURRENT)}),
span AS (
    SELECT column_name, min(value) AS lo, max(value) AS hi, count(*) FILTER (is_old) AS n,
        count(*) FILTER (NOT is_old) AS m
    FROM tagged GROUP BY ALL),
binned AS (
    SELECT column_name, is_old,
        CASE WHEN hi = lo THEN 0 ELSE least(floor((value - lo) / (hi - lo) * 20), 19) END::INT AS bin_no
    FROM tagged JOIN span USING (column_name))
SELECT column_name, bin_no, lo, hi, count(*) FILTER (is_old) AS n_baseline, count(*) FILTER (NOT is_old) AS n_current,
    {sql.share("n_baseline", "n")} AS baseline_share, {sql.share("n_current", "m")} AS current_share
FROM (SELECT *, unnest(range(20))::INT AS bin_no FROM span) LEFT JOIN binned USING (column_name, bin_no)
GROUP BY column_name, bin_no, lo, hi, n, m"""

PREDICTION_DRIFT = f"""
WITH served AS (
    SELECT date_trunc('month', served_at)::DATE AS month, approved, approval_probability AS value
    FROM {sql.once("served_predictions")} WHERE isfinite(approval_probability)),
earliest AS (
    SELECT unnest((SELECT list(DISTINCT month) FROM served)) AS month, value
    FROM (SELECT value FROM served WHERE month = (SELECT min(month) FROM served)))
SELECT month, m AS n_served, approval_rate, current_mean AS mean_probability, scaled AS score,
    scaled >= 0.1e0 AS drifted
FROM {compare_distributions("earliest", "served", "month")}
JOIN (SELECT month, avg(approved::INT) AS approval_rate FROM served GROUP BY month) USING (month)"""
