"""Drift and approval parity reports that are updated incrementally, including for arbitrarily late data."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scoreloom import loans
from scoreloom.functions.times import period_start
from scoreloom.jobs.journal import StageJournal
from scoreloom.jobs.serve import StoreReader
from scoreloom.operators.bins import BaselineBins
from scoreloom.operators.cleaning import unpivot_finite_values
from scoreloom.operators.drift import DEFAULT_RULES, DriftRules
from scoreloom.operators.fairness import count_served_decisions, with_served_parity
from scoreloom.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    STRING,
    records_to_dataframe,
    record,
)
from scoreloom.sources.snapshots import SnapshotTable
from scoreloom.streaming.runner import StreamConfig, deduplicate_stream

DAILY_DRIFT_SCHEMA = record(
    day=DATE, column_name=STRING, n_current=BIGINT, score=DOUBLE, drifted=BOOLEAN
)
RUNNING_PARITY_SCHEMA = record(
    model_version=BIGINT,
    gender=STRING,
    n_served=BIGINT,
    n_approved=BIGINT,
    selection_rate=DOUBLE,
    parity_diff=DOUBLE,
    bias_flagged=BOOLEAN,
)


def monitor_drift(
    applications: DataFrame,
    baseline: DataFrame,
    report: SnapshotTable,
    config: StreamConfig,
    rules: DriftRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Compute daily drift of incoming applications as the Jensen-Shannon distance over the baseline's deciles.

    The bins are fitted before the first start and reused on restarts. The streaming state holds ten counts
    per day and column, and each batch upserts only the affected days.
    """
    config.claim(report.folder)
    bin_params = StageJournal(report.folder / "_baseline").once(
        "bins", lambda: _fit_bins(baseline)
    )
    bins = BaselineBins(**bin_params)
    with_day = applications.withColumn("day", period_start("applied_at", "day")).dropna(
        subset=["day"]
    )
    deduped = deduplicate_stream(
        with_day.select("application_id", "day", *loans.NUMERIC_COLS), "application_id"
    )
    counts = bins.count(
        unpivot_finite_values(
            loans.with_derived_features(deduped), loans.MONITORED_COLS, ["day"]
        ),
        ["day"],
    )
    drift_scores = counts.withColumn("score", bins.distance()).withColumn(
        "drifted", rules.is_far(F.col("score"))
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        # A day's row count only increases, so the highest count identifies its latest version.
        report.upsert(batch, ["day", "column_name"], ["n_current"])

    if not report.exists():
        report.replace(
            records_to_dataframe(applications.sparkSession, [], DAILY_DRIFT_SCHEMA)
        )
    return config.for_each_batch(
        drift_scores.drop("counts"), upsert_batch, mode="update"
    )


def monitor_parity(
    predictions: DataFrame,
    read_store: StoreReader,
    report: SnapshotTable,
    config: StreamConfig,
) -> StreamingQuery:
    """Track approval rates per model version and gender, and flag versions whose parity gap exceeds the threshold.

    Each batch's counts are added to the stored totals. The report records the last batch id it includes, so a
    replayed batch is not double-counted.
    """
    config.claim(report.folder)
    group_cols = ["model_version", loans.SENSITIVE_COL]

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= report.notes()["last_batch"]:
            return
        decisions = loans.LOAN_FEATURES.online_features(
            batch, read_store(batch), [loans.SENSITIVE_COL]
        )
        counts = count_served_decisions(decisions, group_cols, "approved")
        totals = (
            counts.unionByName(report.read().select(*counts.columns))
            .groupBy(*group_cols)
            .agg(
                F.sum("n_served").alias("n_served"),
                F.sum("n_approved").alias("n_approved"),
            )
        )
        report.replace(
            with_served_parity(totals, ["model_version"], loans.SENSITIVE_COL),
            last_batch=batch_id,
        )

    if not report.exists():
        report.replace(
            records_to_dataframe(predictions.sparkSession, [], RUNNING_PARITY_SCHEMA),
            last_batch=-1,
        )
    decision_stream = predictions.select(
        "prediction_id", loans.APPLICANT_ID_COL, "model_version", "approved"
    )
    return config.for_each_batch(
        deduplicate_stream(decision_stream, "prediction_id"), update_totals
    )


def _fit_bins(baseline: DataFrame) -> dict:
    return asdict(
        BaselineBins.fit(loans.with_derived_features(baseline), loans.MONITORED_COLS)
    )
