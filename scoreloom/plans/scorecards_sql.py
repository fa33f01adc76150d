"""DuckDB reference SQL for the exact queries in ``scorecards``."""

from scoreloom.plans import shared_sql as sql


def _quantile_cutoff(score_col: str) -> str:
    return f"""(
    SELECT below + (above - below) * (hundredths % 100 / 100)
    FROM (SELECT hundredths, sorted[hundredths // 100 + 1] AS below, sorted[(hundredths + 99) // 100 + 1] AS above
          FROM (SELECT list({score_col} ORDER BY {score_col}) AS sorted, 42 * (count(*) - 1) AS hundredths
                FROM {sql.SCORECARD} WHERE score IS NOT NULL)))"""


LINEAR_SCORECARD = f"SELECT application_id, score, adjusted_score FROM {sql.SCORECARD}"

QUANTILE_LABEL = f"""
SELECT *, (score > cutoff)::BIGINT AS label
FROM (SELECT application_id, score, {_quantile_cutoff("score")} AS cutoff FROM {sql.SCORECARD} WHERE score IS NOT NULL)"""

GROUP_OFFSET_IMPACT = f"""
SELECT gender, count(*) AS n_rows, avg(plain::INT) AS rate_plain, avg(adjusted::INT) AS rate_adjusted,
    count(*) FILTER (plain AND NOT adjusted) AS n_lost, count(*) FILTER (adjusted AND NOT plain) AS n_gained
FROM (SELECT gender, score > {_quantile_cutoff("score")} AS plain, adjusted_score > {_quantile_cutoff("adjusted_score")} AS adjusted
      FROM {sql.SCORECARD} WHERE score IS NOT NULL)
GROUP BY gender"""
