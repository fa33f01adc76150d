"""Drift detection queries for incoming applications, served probabilities and stored features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom import loans
from scoreloom.functions.numeric import is_finite
from scoreloom.functions.times import period_start
from scoreloom.jobs.monitor import monitor, get_training_baseline
from scoreloom.loans import CATEGORICAL_COLS, MONITORED_COLS, SENSITIVE_COL
from scoreloom.operators import drift
from scoreloom.operators.bins import compute_shared_histograms
from scoreloom.operators.cleaning import deduplicate
from scoreloom.operators.distances import (
    compare_categories,
    compare_numbers,
    compare_periods,
    scaled_wasserstein,
)
from scoreloom.operators.drift import DEFAULT_RULES
from scoreloom.operators.sizing import materialize_if_large
from scoreloom.operators.summary import sketch_columns
from scoreloom.sources.scratch import resolve_output_folder, materialize_to_scratch
from scoreloom.tables import Tables

SIZES = ("column_name", "n_baseline", "n_current")


def monitor_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether new applications have drifted from the training baseline, using a suitable test per column."""
    tables = Tables(spark, data_dir)
    baseline_df = get_training_baseline(tables.read_as_stored("loan_applications"))
    current_df = deduplicate(
        tables.read_as_stored("incoming_applications"), "application_id"
    )
    return monitor(
        baseline_df, current_df, resolve_output_folder(spark, out_dir) / "drift_report"
    ).drop("threshold")


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric column's drift as the exact Wasserstein distance, in baseline standard deviations."""
    comparison_df = compare_numbers(
        *_load_baseline_and_current(spark, data_dir), MONITORED_COLS
    )
    distance = F.col("wasserstein").alias("distance")
    score = scaled_wasserstein().alias("score")
    return _flag_drift_by_distance(
        comparison_df.select(*SIZES, distance, "baseline_std", score)
    )


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in categorical and low-cardinality columns as the Jensen-Shannon distance."""
    comparison_df = compare_categories(
        *_load_baseline_and_current(spark, data_dir), CATEGORICAL_COLS
    )
    return _flag_drift_by_distance(
        comparison_df.selectExpr(*SIZES, "n_values", "jensen_shannon AS score")
    )


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each numeric column for drift with the two-sample Kolmogorov-Smirnov test."""
    comparison_df = compare_numbers(
        *_load_baseline_and_current(spark, data_dir), MONITORED_COLS
    ).withColumn("p_value", drift.ks_p_value())
    return _flag_drift_by_p_value(
        comparison_df.selectExpr(*SIZES, "ks AS statistic", "p_value")
    )


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square goodness-of-fit test of new applications' category counts against the baseline proportions."""
    comparison_df = compare_categories(
        *_load_baseline_and_current(spark, data_dir), CATEGORICAL_COLS
    )
    results_df = comparison_df.withColumn("p_value", drift.chi_square_p_value())
    return _flag_drift_by_p_value(
        results_df.selectExpr(
            *SIZES, "n_values", "n_new", "chi_square AS statistic", "p_value"
        )
    )


def drift_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test binary applicant features for drift with the pooled two-proportion z-test."""
    binary_features = {
        "has_defaults": F.col("previous_defaults") > 0,
        "is_female": F.col(SENSITIVE_COL) == "Female",
        "poor_credit": F.col(loans.CREDIT_BUCKET_COL) == "poor",
    }
    return drift.run_proportion_tests(
        *_load_baseline_and_current(spark, data_dir), binary_features
    )


def dataset_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dataset-level drift for each week of new applications, to show when drift began."""
    tables = Tables(spark, data_dir)
    baseline_df = loans.with_derived_features(
        get_training_baseline(tables.read("loan_applications"))
    )
    current_df = materialize_if_large(
        _load_current_by_period(tables, "week", "week_start")
    )
    column_drift_df = drift.detect_column_drift(
        compare_periods(baseline_df, current_df, MONITORED_COLS, "week_start"),
        ["week_start"],
    )
    weekly_counts_df = current_df.groupBy("week_start").agg(
        F.count("*").alias("n_rows")
    )
    return drift.summarize_dataset_drift(
        weekly_counts_df.join(column_drift_df, "week_start", "left"),
        MONITORED_COLS,
        ["week_start", "n_rows"],
    )


def drift_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift for each gender against its own baseline, to identify the most affected group."""
    baseline_df, current_df = (
        df.dropna(subset=[SENSITIVE_COL])
        for df in _load_baseline_and_current(spark, data_dir)
    )
    comparison_df = compare_numbers(
        baseline_df, current_df, MONITORED_COLS, [SENSITIVE_COL]
    ).filter("n_baseline > 0 AND n_current > 0")
    score = scaled_wasserstein().alias("score")
    return _flag_drift_by_distance(
        comparison_df.select(
            SENSITIVE_COL, *SIZES, "baseline_mean", "current_mean", score
        )
    )


def drift_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Compute baseline and current histograms of each monitored column on shared bins, for drift reports."""
    return compute_shared_histograms(
        *_load_baseline_and_current(spark, data_dir), MONITORED_COLS, bins
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's served probabilities with those of the first month. No labels are required."""
    probability_col = "approval_probability"
    predictions_df = (
        Tables(spark, data_dir)
        .read_once("served_predictions")
        .filter(is_finite(probability_col))
    )
    predictions_df = materialize_to_scratch(
        predictions_df.select(
            period_start("served_at", "month").alias("month"),
            "approved",
            probability_col,
        )
    )
    first_month = predictions_df.agg(F.min("month").cast("string")).first()[0]
    is_baseline = F.col("month") == F.lit(first_month).cast("date")
    comparison_df = compare_periods(
        predictions_df.filter(is_baseline),
        predictions_df.filter(~is_baseline),
        [probability_col],
        "month",
    )
    monthly_stats_df = predictions_df.groupBy("month").agg(
        F.count("*").alias("n_served"),
        F.avg(F.col("approved").cast("int")).alias("approval_rate"),
        F.avg(probability_col).alias("mean_probability"),
    )
    scores_df = comparison_df.select("month", scaled_wasserstein().alias("score"))
    return _flag_drift_by_distance(
        monthly_stats_df.join(scores_df, "month", "left").fillna({"score": 0.0})
    )


def daily_drift_approx(
    spark: SparkSession, data_dir: str, resolution: float = 0.005
) -> DataFrame:
    """Estimate daily drift per column to within 0.008 plus 0.25%. Scales to baselines of any size."""
    tables = Tables(spark, data_dir)
    baseline_df = loans.with_derived_features(tables.read("loan_applications"))
    comparison_df = compare_periods(
        baseline_df,
        _load_current_by_period(tables, "day", "day"),
        MONITORED_COLS,
        "day",
        resolution,
    )
    return _flag_drift_by_distance(
        comparison_df.select(
            "day", "column_name", "n_current", scaled_wasserstein().alias("score")
        )
    )


def feature_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the full feature history by month using sketches, to detect gradual drift."""
    history_df = loans.with_derived_features(
        Tables(spark, data_dir).read_once("feature_history")
    )
    monthly_df = history_df.withColumn(
        "month", period_start(loans.EVENT_TIME_COL, "month")
    ).dropna(subset=["month"])
    return sketch_columns(monthly_df, ["month"], MONITORED_COLS)


def _load_baseline_and_current(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    baseline_df = tables.read("loan_applications")
    current_df = tables.read_once("incoming_applications")
    return loans.with_derived_features(baseline_df), loans.with_derived_features(
        current_df
    )


def _load_current_by_period(tables: Tables, time_unit: str, period: str) -> DataFrame:
    current_df = loans.with_derived_features(tables.read_once("incoming_applications"))
    return current_df.select(
        period_start("applied_at", time_unit).alias(period), *MONITORED_COLS
    ).dropna(subset=[period])


def _flag_drift_by_distance(rows: DataFrame) -> DataFrame:
    return rows.withColumn("drifted", DEFAULT_RULES.is_far(F.col("score")))


def _flag_drift_by_p_value(rows: DataFrame) -> DataFrame:
    return rows.withColumn("drifted", DEFAULT_RULES.is_significant(F.col("p_value")))
