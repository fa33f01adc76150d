"""Check new applications for drift against a baseline."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom import loans
from scoreloom.operators.cleaning import drop_missing, filter_between
from scoreloom.operators.drift import (
    DEFAULT_RULES,
    DriftRules,
    summarize_dataset_drift,
    drift_report,
)
from scoreloom.operators.sizing import collect_at_most
from scoreloom.sources.folders import Folder
from scoreloom.sources.schemas import records_to_dataframe, require_numeric_columns


def get_training_baseline(applications: DataFrame) -> DataFrame:
    """Return the applications that pass cleaning: no missing values and an age in the valid range."""
    require_numeric_columns(applications, loans.NUMERIC_COLS, "baseline")
    return filter_between(drop_missing(applications), "age", *loans.VALID_AGE_RANGE)


def monitor(
    baseline: DataFrame,
    current: DataFrame,
    report: Folder,
    rules: DriftRules = DEFAULT_RULES,
) -> DataFrame:
    """Detect column-level and dataset-level drift, then overwrite and return the stored report."""
    require_numeric_columns(baseline, loans.NUMERIC_COLS, "baseline")
    require_numeric_columns(current, loans.NUMERIC_COLS, "current data")
    report.require_apart_from(baseline, current)
    drift_df = drift_report(
        loans.with_derived_features(baseline),
        loans.with_derived_features(current),
        loans.MONITORED_COLS,
        rules=rules,
    )
    column_results = [
        row.asDict()
        for row in collect_at_most(drift_df, len(loans.MONITORED_COLS), "columns")
    ]
    drift_share = sum(result["drifted"] for result in column_results) / len(
        column_results
    )
    report_df = records_to_dataframe(report.spark, column_results, drift_df.schema)
    return report.write(
        report_df.withColumn("dataset_drift", F.lit(drift_share >= rules.dataset_share))
    )


def verdict(report: DataFrame, rules: DriftRules = DEFAULT_RULES) -> dict[str, Any]:
    """Summarize a drift report as ``n_drifted``, ``drifted_columns``, ``drift_share`` and ``dataset_drift``."""
    return (
        summarize_dataset_drift(report, loans.MONITORED_COLS, rules=rules)
        .first()
        .asDict()
    )
