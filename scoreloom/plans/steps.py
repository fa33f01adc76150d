"""Individual job steps that can be run in isolation to inspect their output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom import loans
from scoreloom.features.store import FULL_LOAD_LOOKBACK
from scoreloom.functions import numeric
from scoreloom.functions.times import period_start, within
from scoreloom.jobs import audit, serve
from scoreloom.jobs.monitor import get_training_baseline
from scoreloom.loans import (
    APPLICANT_ID_COL,
    CREDIT_BUCKET_COL,
    EVENT_TIME_COL,
    LABEL_COL,
    SENSITIVE_COL,
)
from scoreloom.models.registry import CHAMPION
from scoreloom.models.scoring import is_approved, decision
from scoreloom.operators import cleaning, drift, evaluation, fairness, thresholds
from scoreloom.operators.latest import get_latest_per_key
from scoreloom.operators.sizing import materialize_if_large
from scoreloom.operators.summary import compute_label_rates
from scoreloom.plans.evaluation import compare_candidates
from scoreloom.plans.fairness import GROUPS, build_agreed_rules, fairness_gaps
from scoreloom.sources.csv_files import read_csv, write_csv
from scoreloom.sources.schemas import conform_to_schema
from scoreloom.sources.scratch import resolve_output_folder
from scoreloom.tables import EXPORTED_AT, SCHEMAS, Tables

KEY = "application_id"


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the applications, failing if the files do not conform to the declared schema."""
    return conform_to_schema(
        Tables(spark, data_dir).read_as_stored("loan_applications"),
        SCHEMAS["loan_applications"],
    )


def parquet_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming applications and write them as Parquet, partitioned by date received."""
    incoming_df = Tables(spark, data_dir).read_once("incoming_applications")
    rebalanced_df = incoming_df.withColumn(
        "received_on", period_start("received_at", "day")
    ).hint("rebalance", "received_on")
    return (resolve_output_folder(spark, out_dir) / "applications").write(
        rebalanced_df, "received_on"
    )


def csv_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the applications as raw CSV and return the records read back from the files."""
    folder = resolve_output_folder(spark, out_dir) / "raw_csv"
    write_csv(
        conform_to_schema(_read_applications(spark, data_dir), loans.RAW_RECORD_SCHEMA),
        folder,
    )
    return read_csv(folder, loans.RAW_RECORD_SCHEMA)


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the training and audit columns: the key, the model inputs in order, the label and gender."""
    return loans.with_derived_features(_read_applications(spark, data_dir)).select(
        KEY, *loans.MODEL_INPUTS.columns, LABEL_COL, SENSITIVE_COL
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop applications with a null or NaN in any column."""
    return cleaning.drop_missing(_read_applications(spark, data_dir))


def filter_by_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the applications to the valid age range."""
    return cleaning.filter_between(
        _read_applications(spark, data_dir), "age", *loans.VALID_AGE_RANGE
    )


def filter_by_time_range(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Filter the feature history to the lookback window for a full load of the online store."""
    return (
        Tables(spark, data_dir)
        .read("feature_history")
        .filter(within(EVENT_TIME_COL, as_of - FULL_LOAD_LOOKBACK, as_of))
    )


def clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the applications' numeric values to the raw record bounds, preserving missing values."""
    clipped_cols = (
        numeric.clip(F.col(name), *bounds).alias(name)
        for name, bounds in loans.VALUE_BOUNDS.items()
    )
    return _read_applications(spark, data_dir).select(KEY, *clipped_cols)


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round incoming applications' numeric values to the raw record precision, using half-even rounding."""
    rounded_cols = (
        numeric.round_half_even(F.col(name), decimal_places).alias(name)
        for name, decimal_places in loans.DECIMAL_PLACES.items()
    )
    return (
        Tables(spark, data_dir)
        .read_once("incoming_applications")
        .select(KEY, *rounded_cols)
    )


def derive_ratio_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each application's income-to-loan ratio."""
    return loans.with_derived_features(_read_applications(spark, data_dir)).select(
        KEY, "annual_income", "loan_amount", loans.INCOME_TO_LOAN_COL
    )


def bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each application to a credit score bucket."""
    return loans.with_derived_features(_read_applications(spark, data_dir)).select(
        KEY, "credit_score", CREDIT_BUCKET_COL
    )


def add_event_timestamp(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Set every application's event timestamp to the run timestamp, ``as_of``."""
    return cleaning.with_batch_timestamp(
        _read_applications(spark, data_dir).select(KEY, APPLICANT_ID_COL),
        EVENT_TIME_COL,
        as_of,
    )


def compare_group_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean scorecard value by gender, with and without the historical penalty."""
    return (
        loans.with_scorecard(_read_applications(spark, data_dir))
        .groupBy(SENSITIVE_COL)
        .agg(
            F.avg("score").alias("mean_score"),
            F.avg("adjusted_score").alias("mean_adjusted_score"),
        )
    )


def ordinal_encode_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode credit score buckets in a fixed worst-to-best order, failing on unknown buckets."""
    encoded_col = numeric.ordinal_code(
        F.col(CREDIT_BUCKET_COL), loans.CREDIT_BUCKET_LABELS, strict=True
    )
    return loans.with_derived_features(_read_applications(spark, data_dir)).select(
        KEY, CREDIT_BUCKET_COL, encoded_col.alias("code")
    )


def apply_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold each unrounded score and report the score to four decimal places; NaN is never approved."""
    return (
        Tables(spark, data_dir)
        .read("candidate_scores")
        .select("score_id", *decision("score"))
    )


def compute_group_approval_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical approval rate by gender."""
    return compute_label_rates(
        _read_applications(spark, data_dir), [SENSITIVE_COL], LABEL_COL
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's accuracy on the train and test splits."""
    return _compute_confusion_metrics(spark, data_dir).select(
        "candidate", "is_test", "accuracy"
    )


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's F1 score for approvals on the train and test splits."""
    return _compute_confusion_metrics(spark, data_dir).select(
        "candidate", "is_test", "f1_score"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's exact ROC AUC on the train and test splits."""
    metrics_df = evaluation.evaluate(
        Tables(spark, data_dir).judged_scores(),
        ["candidate", "is_test"],
        "score",
        LABEL_COL,
    )
    return metrics_df.select("candidate", "is_test", "roc_auc")


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the candidate with the highest held-out ROC AUC."""
    return (
        compare_candidates(spark, data_dir)
        .filter("is_best")
        .select("candidate", "roc_auc")
    )


def get_latest_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feature history row for each applicant, with no lookback limit."""
    history_df = (
        Tables(spark, data_dir)
        .read("feature_history")
        .dropna(subset=[APPLICANT_ID_COL, EVENT_TIME_COL])
    )
    return get_latest_per_key(
        history_df, [APPLICANT_ID_COL], [EVENT_TIME_COL, "feature_row_id"]
    )


def score_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming application with the champion model, using the applicant's online store features."""
    tables = Tables(spark, data_dir)
    entities_df = tables.read_once("incoming_applications").select(
        F.col(KEY).alias("request_id"), APPLICANT_ID_COL
    )
    return _score_requests(tables, entities_df).withColumnRenamed("request_id", KEY)


def score_json_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each JSON request, returning its status and, on success, a JSON response."""
    tables = Tables(spark, data_dir)
    scored_df = _score_requests(
        tables, serve.deduplicate_requests(tables.read("prediction_requests"))
    )
    response_col = F.when(
        F.col("status") == "ok", serve.response_json(F.col("model_version"))
    )
    return scored_df.select("request_id", "status", response_col.alias("response"))


def demographic_parity_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's held-out difference in selection rate between genders."""
    return (
        fairness_gaps(spark, data_dir)
        .filter("is_test")
        .select("candidate", "parity_diff")
    )


def equalized_odds_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's held-out TPR and FPR differences between genders, and the larger of the two."""
    return (
        fairness_gaps(spark, data_dir)
        .filter("is_test")
        .select("candidate", "tpr_diff", "fpr_diff", "odds_diff")
    )


def flag_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag candidates with a held-out fairness gap between genders above the bias threshold."""
    return (
        fairness_gaps(spark, data_dir)
        .filter("is_test")
        .select("candidate", "bias_flagged")
    )


def audit_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's held-out fairness gaps from expected rates, before and after the agreed threshold rules."""
    held_out_df = (
        Tables(spark, data_dir).held_out_scores().dropna(subset=[SENSITIVE_COL])
    )
    probabilities_df = thresholds.with_approval_probability(
        held_out_df, build_agreed_rules(spark), [SENSITIVE_COL], "score"
    )
    decisions_df = audit.explode_by_stage(
        probabilities_df,
        GROUPS,
        before=is_approved("score"),
        after=F.col("approve_chance"),
    )
    group_metrics_df = fairness.compute_group_metrics(
        decisions_df, [*GROUPS, "stage"], LABEL_COL, F.col("chance")
    )
    return fairness.compute_fairness_gaps(group_metrics_df, ["candidate", "stage"])


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in the monitored numeric columns, gender and credit score bucket, choosing a method per column."""
    return _build_drift_report(
        Tables(spark, data_dir), SENSITIVE_COL, CREDIT_BUCKET_COL
    )


def dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and names of the drifted columns, with a dataset-level drift flag."""
    return drift.summarize_dataset_drift(
        _build_drift_report(Tables(spark, data_dir)), loans.MONITORED_COLS
    )


def _read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("loan_applications")


def _compute_confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    count_exprs = evaluation.confusion_counts(is_approved("score"), F.col(LABEL_COL))
    return evaluation.with_classification_metrics(
        Tables(spark, data_dir)
        .judged_scores()
        .groupBy("candidate", "is_test")
        .agg(*count_exprs)
    )


def _score_requests(tables: Tables, requests: DataFrame) -> DataFrame:
    version = tables.registry.require(CHAMPION)
    return serve.answer(
        materialize_if_large(requests),
        tables.read("online_features"),
        tables.registry.load(version),
        version,
    )


def _build_drift_report(tables: Tables, *categorical_cols: str) -> DataFrame:
    baseline_df = loans.with_derived_features(
        get_training_baseline(tables.read("loan_applications"))
    )
    current_df = loans.with_derived_features(tables.read_once("incoming_applications"))
    return drift.drift_report(
        baseline_df, current_df, loans.MONITORED_COLS, categorical_cols
    )
