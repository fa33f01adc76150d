"""DuckDB reference SQL for the exact queries in ``fairness``."""

from scoreloom.plans import shared_sql as sql


def compute_group_metrics(
    scores: str, group_by: str, probability: str = "(score > 0.5)::INT"
) -> str:
    """Build SQL for the row count, accuracy, selection rate and error rates per group and non-null gender."""
    return f"""(
    SELECT {group_by}, gender, count(*) AS n_rows,
        avg(CASE approved WHEN 1 THEN {probability} ELSE 1 - {probability} END) AS accuracy, avg({probability}) AS selection_rate,
        avg({probability}) FILTER (approved = 1) AS tpr, avg({probability}) FILTER (approved = 0) AS fpr
    FROM {scores} WHERE gender IS NOT NULL GROUP BY ALL)"""


def compute_fairness_gaps(
    scores: str, group_by: str, probability: str = "(score > 0.5)::INT"
) -> str:
    """Build SQL for the fairness gaps between genders and the bias flag, per group."""
    return f"""(
    SELECT {group_by}, count(*) AS n_groups, max(selection_rate) - min(selection_rate) AS parity_diff,
        max(tpr) - min(tpr) AS tpr_diff, max(fpr) - min(fpr) AS fpr_diff, greatest(tpr_diff, fpr_diff) AS odds_diff,
        greatest(parity_diff, odds_diff) > 0.10e0 AS bias_flagged
    FROM {compute_group_metrics(scores, group_by, probability)} GROUP BY {group_by})"""


def expand_mitigation_stages(scores_with_rules: str) -> str:
    """Build SQL that expands each score into one row per ``stage``, with its approval probability as ``chance``."""
    return f"""(
    SELECT *, unnest(['before', 'after']) AS stage,
        unnest([(score > 0.5)::DOUBLE,
                coalesce(p0 * (score > t0)::INT + (1 - p0) * (score > t1)::INT, (score > 0.5)::INT)]) AS chance
    FROM {scores_with_rules})"""


METRICS_BY_GROUP = (
    f"SELECT * FROM {compute_group_metrics(sql.HELD_OUT_SCORES, 'candidate')}"
)

FAIRNESS_GAPS = (
    f"SELECT * FROM {compute_fairness_gaps(sql.EVALUABLE_SCORES, 'candidate, is_test')}"
)

INTERSECTIONAL_FAIRNESS = f"""
WITH aged AS (SELECT *, (floor(age / 10) * 10)::BIGINT AS age_decade FROM {sql.HELD_OUT_SCORES} WHERE age IS NOT NULL)
SELECT candidate, gender, age_decade, n_rows, accuracy, selection_rate,
    max(selection_rate) OVER same_age - min(selection_rate) OVER same_age AS decade_parity_diff,
    max(selection_rate) OVER whole - min(selection_rate) OVER whole AS overall_parity_diff
FROM {compute_group_metrics("aged", "candidate, age_decade")}
WINDOW same_age AS (PARTITION BY candidate, age_decade), whole AS (PARTITION BY candidate)"""

# Upper convex hull by gift wrapping (Jarvis march): the next vertex is the farthest point with the steepest slope.
_HULL_VERTICES_CTE = f"""
WITH RECURSIVE level AS (
    SELECT candidate, gender, score, count(*) AS n, sum(approved) AS ones
    FROM {sql.EVALUABLE_SCORES} WHERE NOT is_test AND gender IS NOT NULL GROUP BY ALL),
size AS (
    SELECT candidate, gender, sum(n)::BIGINT AS n_rows, sum(ones)::BIGINT AS n_positive,
        sum(n - ones)::BIGINT AS n_negative
    FROM level GROUP BY ALL HAVING n_positive > 0 AND n_negative > 0),
point AS MATERIALIZED (
    SELECT candidate, gender, (sum(n) OVER down)::BIGINT AS n_selected, (sum(ones) OVER down)::BIGINT AS tp,
        coalesce((score + lead(score) OVER down) / 2, '-inf'::DOUBLE) AS threshold
    FROM level WINDOW down AS (PARTITION BY candidate, gender ORDER BY score DESC)),
wrapped AS (
    SELECT candidate, gender, 0::BIGINT AS n_selected, 0::BIGINT AS tp, 'inf'::DOUBLE AS threshold FROM size
    UNION ALL
    SELECT p.* FROM wrapped w
    JOIN point p ON p.candidate = w.candidate AND p.gender = w.gender AND p.n_selected > w.n_selected
    QUALIFY row_number() OVER (PARTITION BY p.candidate, p.gender
        ORDER BY (p.tp - w.tp) / (p.n_selected - w.n_selected) DESC, p.n_selected DESC) = 1),
corner AS (
    SELECT *, n_selected - tp AS fp, 2 * tp - n_selected + n_negative AS n_correct,
        n_selected / n_rows AS selection_rate, n_correct / n_rows AS accuracy
    FROM wrapped JOIN size USING (candidate, gender)),
gridded AS (SELECT *, unnest(range(1001)) / 1000 AS x FROM corner)"""

FAIR_TRADEOFF_CURVE = f"""{_HULL_VERTICES_CTE}
SELECT candidate, gender, n_selected, n_correct, threshold, selection_rate, accuracy FROM corner"""

_LOWEST_OPTIMAL_RATE = """
    SELECT * FROM (
        SELECT * FROM overall
        QUALIFY expected_accuracy >= max(expected_accuracy) OVER (PARTITION BY candidate) - 1e-12)
    QUALIFY row_number() OVER (PARTITION BY candidate ORDER BY x) = 1"""

FAIR_THRESHOLDS_FIT = f"""{_HULL_VERTICES_CTE},
between_corners AS (
    SELECT candidate, gender, n_rows, x,
        max({{'rate': selection_rate, 'accuracy': accuracy, 't': threshold}}) FILTER (selection_rate <= x) AS lo,
        min({{'rate': selection_rate, 'accuracy': accuracy, 't': threshold}}) FILTER (selection_rate >= x) AS hi
    FROM gridded GROUP BY ALL),
mixed AS (
    SELECT *, CASE WHEN lo.rate = hi.rate THEN 1 ELSE (hi.rate - x) / (hi.rate - lo.rate) END AS p0
    FROM between_corners),
overall AS (
    SELECT candidate, x, sum(n_rows * (p0 * lo.accuracy + (1 - p0) * hi.accuracy)) / sum(n_rows) AS expected_accuracy
    FROM mixed GROUP BY ALL)
SELECT candidate, gender, x AS target_rate, expected_accuracy, lo.t AS t0, hi.t AS t1, p0
FROM mixed JOIN ({_LOWEST_OPTIMAL_RATE}) USING (candidate, x)"""

MITIGATION_REPORT = f"""
WITH ruled AS (SELECT * FROM {sql.HELD_OUT_SCORES} LEFT JOIN ({FAIR_THRESHOLDS_FIT}) USING (candidate, gender)),
staged AS MATERIALIZED {expand_mitigation_stages("ruled")}
SELECT candidate, stage, gender, n_rows, selection_rate, accuracy, parity_diff, odds_diff, bias_flagged
FROM {compute_group_metrics("staged", "candidate, stage", "chance")}
JOIN {compute_fairness_gaps("staged", "candidate, stage", "chance")} USING (candidate, stage)"""

_EQUALIZED_ODDS_CTE = f"""{_HULL_VERTICES_CTE},
between_corners AS (
    SELECT candidate, gender, n_positive, n_negative, x,
        max({{'fpr': fp / n_negative, 'tpr': tp / n_positive, 't': threshold}}) FILTER (fp / n_negative <= x) AS lo,
        min({{'fpr': fp / n_negative, 'tpr': tp / n_positive, 't': threshold}}) FILTER (fp / n_negative > x) AS hi
    FROM gridded GROUP BY ALL),
curve AS (
    SELECT *, lo.tpr + coalesce((hi.tpr - lo.tpr) * (x - lo.fpr) / (hi.fpr - lo.fpr), 0) AS group_tpr
    FROM between_corners),
overall AS (
    SELECT candidate, x, min(group_tpr) AS target_tpr,
        (sum(n_positive) * min(group_tpr) + sum(n_negative) * (1 - x)) / sum(n_positive + n_negative)
            AS expected_accuracy
    FROM curve GROUP BY candidate, x),
shared AS (SELECT * FROM curve JOIN ({_LOWEST_OPTIMAL_RATE}) USING (candidate, x))"""

EQUALIZED_ODDS_FIT = f"""{_EQUALIZED_ODDS_CTE}
SELECT candidate, gender, x AS target_fpr, target_tpr, expected_accuracy, group_tpr FROM shared"""

EQUALIZED_ODDS_APPLY = f"""{_EQUALIZED_ODDS_CTE},
mixing AS MATERIALIZED (
    SELECT candidate, gender, x, lo.t AS t0, CASE WHEN lo.fpr = x THEN lo.t ELSE hi.t END AS t1,
        CASE WHEN lo.fpr = x THEN 1 ELSE (hi.fpr - x) / (hi.fpr - lo.fpr) END AS p0,
        CASE WHEN group_tpr - target_tpr < 1e-12 THEN 0 ELSE (group_tpr - target_tpr) / (group_tpr - x) END AS p_ignore
    FROM shared),
decided AS MATERIALIZED (
    SELECT *, CASE WHEN is_test THEN coalesce(
        p_ignore * x + (1 - p_ignore) * (p0 * (score > t0)::INT + (1 - p0) * (score > t1)::INT), (score > 0.5)::INT
    ) END AS chance
    FROM {sql.EVALUABLE_SCORES} LEFT JOIN mixing USING (candidate, gender))
SELECT candidate, gender, t0, t1, p0, p_ignore, n_test, tpr, fpr, accuracy,
    round(greatest(max(tpr) OVER own - min(tpr) OVER own, max(fpr) OVER own - min(fpr) OVER own), 12) AS odds_diff
FROM {compute_group_metrics("decided", "candidate", "chance")}
JOIN (SELECT candidate, gender, count(chance) AS n_test FROM decided GROUP BY ALL) USING (candidate, gender)
LEFT JOIN mixing USING (candidate, gender)
WINDOW own AS (PARTITION BY candidate)"""

_SERVED = f"(SELECT *, date_trunc('month', served_at)::DATE AS month FROM {sql.once('served_predictions')})"
SERVED_PARITY_BY_MONTH = sql.compute_served_parity(
    sql.join_features_as_of(_SERVED, "prediction_id", "served_at"), "month"
)
