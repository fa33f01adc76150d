"""Column-level and dataset-level drift detection based on the comparisons in ``distances``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.tails import chi_square_tail, kolmogorov_tail, normal_tail
from scoreloom.operators.distances import (
    union_baseline_and_current,
    compare_categories,
    compare_numbers,
    scaled_wasserstein,
)


@dataclass(frozen=True)
class DriftRules:
    """Thresholds for column and dataset drift.

    Large baselines use distance metrics because significance tests would flag negligible differences.
    """

    small_baseline: int = 1000
    few_values: int = 5
    distance_limit: float = 0.1
    significance: float = 0.05
    dataset_share: float = 0.5

    def is_far(self, distance: Column) -> Column:
        """Return whether the distance is at or above the drift threshold; false for null."""
        return F.coalesce(distance >= self.distance_limit, F.lit(False))

    def is_significant(self, p_value: Column) -> Column:
        """Return whether the p-value is below the significance level; false for null."""
        return F.coalesce(p_value < self.significance, F.lit(False))


DEFAULT_RULES = DriftRules()


def ks_p_value() -> Column:
    """Return the asymptotic p-value of the two-sample Kolmogorov-Smirnov test."""
    return kolmogorov_tail(
        F.expr(
            "ks * sqrt(try_divide(1D * n_baseline * n_current, n_baseline + n_current))"
        )
    )


def chi_square_p_value() -> Column:
    """Return the chi-square goodness-of-fit p-value; 0 if a current value is missing from the baseline."""
    statistic = F.col("chi_square")
    return (
        F.when(statistic.isNull(), None)
        .when(F.col("n_new") > 0, 0.0)
        .when(F.col("n_values") == 1, 1.0)
        .otherwise(chi_square_tail(statistic, F.col("n_values") - 1))
    )


def detect_column_drift(
    comparisons: DataFrame, by: Sequence[str] = (), rules: DriftRules = DEFAULT_RULES
) -> DataFrame:
    """Select and apply a drift ``method`` for each comparison based on baseline size and cardinality.

    Returns ``score`` (a distance or a p-value), its ``threshold`` and ``drifted``. A column that is empty
    in either dataset has a null method and is not flagged as drifted.
    """
    scores = {
        "jensen_shannon": F.col("jensen_shannon"),
        "chi_square": chi_square_p_value(),
        "z_test": normal_tail(F.col("z")),
    }
    is_continuous = F.lit(False)
    if "wasserstein" in comparisons.columns:
        scores |= {"wasserstein": scaled_wasserstein(), "ks": ks_p_value()}
        is_continuous = F.col("n_values") > rules.few_values
    is_large_baseline = F.col("n_baseline") > rules.small_baseline
    method = (
        F.when(F.least("n_baseline", "n_current") == 0, None)
        .when(is_large_baseline & is_continuous, "wasserstein")
        .when(is_large_baseline, "jensen_shannon")
        .when(is_continuous, "ks")
        .when(F.col("n_values") > 2, "chi_square")
        .otherwise("z_test")
    )
    selected_method = F.col("method")
    score = F.col("score")
    threshold = (
        F.when(selected_method.isNull(), None)
        .when(is_large_baseline, rules.distance_limit)
        .otherwise(rules.significance)
    )
    return (
        comparisons.withColumn("method", method)
        .withColumn(
            "score",
            F.coalesce(
                *(
                    F.when(selected_method == name, value)
                    for name, value in scores.items()
                )
            ),
        )
        .select(
            *by,
            "column_name",
            "n_baseline",
            "n_current",
            "method",
            "score",
            threshold.alias("threshold"),
            F.when(is_large_baseline, rules.is_far(score))
            .otherwise(rules.is_significant(score))
            .alias("drifted"),
        )
    )


def drift_report(
    baseline: DataFrame,
    current: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Detect drift in numeric and categorical columns, returning one row per column."""
    reports = [
        detect_column_drift(compare(baseline, current, columns), rules=rules)
        for compare, columns in (
            (compare_numbers, numeric_cols),
            (compare_categories, categorical_cols),
        )
        if columns
    ]
    if not reports:
        raise ValueError("at least one column must be monitored")
    return reports[0] if len(reports) == 1 else reports[0].unionByName(reports[1])


def summarize_dataset_drift(
    report: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate a report into ``n_drifted``, ``drifted_columns``, ``drift_share`` and ``dataset_drift``."""
    drifted_name = F.when(F.col("drifted"), F.col("column_name"))
    names = [
        F.when(F.count_if(drifted_name == name) > 0, name) for name in sorted(columns)
    ]
    drift_share = F.count(drifted_name) / len(columns)
    return report.groupBy(*by).agg(
        F.count(drifted_name).alias("n_drifted"),
        F.concat_ws(",", *names).alias("drifted_columns"),
        drift_share.alias("drift_share"),
        (drift_share >= rules.dataset_share).alias("dataset_drift"),
    )


def run_proportion_tests(
    baseline: DataFrame,
    current: DataFrame,
    indicators: dict[str, Column],
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Run a pooled two-proportion z-test for each boolean indicator (``trait``), ignoring nulls."""

    def build_proportion_stats(name: str) -> Column:
        indicator_sql = f"CAST(`{name}` AS int)"
        return F.struct(
            F.lit(name).alias("trait"),
            F.expr(f"count({indicator_sql}) FILTER (WHERE _old) AS n_baseline"),
            F.expr(f"count({indicator_sql}) FILTER (WHERE NOT _old) AS n_current"),
            F.expr(f"avg({indicator_sql}) FILTER (WHERE _old) AS baseline_share"),
            F.expr(f"avg({indicator_sql}) FILTER (WHERE NOT _old) AS current_share"),
            F.expr(f"avg({indicator_sql}) AS pooled"),
        )

    z = """CASE WHEN least(n_baseline, n_current) = 0 THEN NULL WHEN pooled IN (0, 1) THEN 0D
        ELSE (baseline_share - current_share) / sqrt(pooled * (1 - pooled) * (1 / n_baseline + 1 / n_current)) END"""
    return (
        union_baseline_and_current(
            baseline,
            current,
            [indicator.alias(name) for name, indicator in indicators.items()],
        )
        .agg(F.array(*map(build_proportion_stats, indicators)).alias("traits"))
        .select(F.inline("traits"))
        .withColumn("z", F.expr(z))
        .withColumn("p_value", normal_tail(F.col("z")))
        .withColumn("drifted", rules.is_significant(F.col("p_value")))
        .drop("pooled")
    )
