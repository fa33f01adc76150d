"""Gender bias detection for models and served decisions, and mitigation with per-gender thresholds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom import loans
from scoreloom.functions.times import period_start
from scoreloom.jobs import audit, serve
from scoreloom.jobs.journal import RetrainingCycle
from scoreloom.jobs.workspace import Workspace
from scoreloom.loans import APPLICANT_ID_COL, LABEL_COL, SENSITIVE_COL
from scoreloom.models.registry import CHAMPION
from scoreloom.models.scoring import is_approved
from scoreloom.operators import fairness, thresholds
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.sizing import materialize_if_large
from scoreloom.operators.totals import with_group_ranges
from scoreloom.sources.csv_files import write_csv
from scoreloom.sources.schemas import DOUBLE, STRING, records_to_dataframe, record
from scoreloom.sources.scratch import resolve_output_folder, materialize_to_scratch
from scoreloom.tables import MODEL_LOGS, Tables

GROUPS = ("candidate", SENSITIVE_COL)
ODDS_RULE = ("t0", "t1", "p0", "p_ignore")

# Manually configured rules: use threshold t0 with probability p0, and t1 otherwise.
AGREED_RULES = (
    {"gender": "Male", "t0": 0.5, "t1": 0.5, "p0": 1.0},
    {"gender": "Female", "t0": 0.55, "t1": 0.45, "p0": 0.5},
)


def bias_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Audit the champion for gender bias on the held-out split, before and after mitigation, and log the audit."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(resolve_output_folder(spark, out_dir)).start_from(
        tables, *MODEL_LOGS
    )
    return audit.audit(
        tables.read("loan_applications"),
        "application_id",
        RetrainingCycle.new(workspace),
    ).report


def metrics_by_group(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    extra: Mapping[str, fairness.Metric] | None = None,
) -> DataFrame:
    """Compute each candidate's accuracy, selection rate and error rates per gender, and write them to CSV."""
    scores_df = Tables(spark, data_dir).held_out_scores().dropna(subset=[SENSITIVE_COL])
    report_df = materialize_to_scratch(
        fairness.compute_group_metrics(
            scores_df, GROUPS, LABEL_COL, is_approved("score"), extra
        )
    )
    write_csv(report_df, resolve_output_folder(spark, out_dir) / "metrics_by_group")
    return report_df


def fairness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's demographic parity and equalized odds gaps on both splits, and flag large gaps."""
    scores_df = Tables(spark, data_dir).judged_scores().dropna(subset=[SENSITIVE_COL])
    metrics_df = fairness.compute_group_metrics(
        scores_df, [*GROUPS, "is_test"], LABEL_COL, is_approved("score")
    )
    return fairness.compute_fairness_gaps(metrics_df, ["candidate", "is_test"])


def intersectional_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each candidate by gender and age decade jointly, to find gaps that neither attribute shows alone."""
    scores_df = (
        Tables(spark, data_dir).held_out_scores().dropna(subset=[SENSITIVE_COL, "age"])
    )
    with_decade_df = scores_df.withColumn("age_decade", F.expr("age - pmod(age, 10)"))
    metrics_df = fairness.compute_group_metrics(
        with_decade_df, [*GROUPS, "age_decade"], LABEL_COL, is_approved("score")
    ).drop("tpr", "fpr")
    metrics_df = with_group_ranges(
        metrics_df,
        ["candidate", "age_decade"],
        {"decade_parity_diff": F.col("selection_rate")},
    )
    return with_group_ranges(
        metrics_df, ["candidate"], {"overall_parity_diff": F.col("selection_rate")}
    )


def fair_tradeoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upper convex hull vertices of accuracy versus selection rate, per candidate and gender."""
    vertices_df = thresholds.find_hull_thresholds(
        _load_training_scores(Tables(spark, data_dir)), GROUPS, "score", LABEL_COL
    )
    return vertices_df.selectExpr(
        *GROUPS,
        "n_selected",
        "n_correct",
        "threshold",
        "n_selected / n_rows AS selection_rate",
        "n_correct / n_rows AS accuracy",
    )


def fair_thresholds_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save randomized per-gender thresholds that maximize accuracy subject to demographic parity."""
    return (resolve_output_folder(spark, out_dir) / "fairness_rules").write(
        _fit_parity_rules(Tables(spark, data_dir))
    )


def fair_thresholds_apply(
    spark: SparkSession, data_dir: str, rules: DataFrame | None = None
) -> DataFrame:
    """Classify scores with per-gender rules that randomize between two thresholds, using deterministic sampling."""
    rules = build_agreed_rules(spark) if rules is None else rules
    probabilities_df = thresholds.with_approval_probability(
        Tables(spark, data_dir).finite_scores(), rules, [SENSITIVE_COL], "score"
    )
    prediction = (
        thresholds.sample_approval("score_id", audit.MITIGATION_SEED)
        .cast("long")
        .alias("prediction")
    )
    return probabilities_df.select(
        "score_id", "candidate", "has_rule", "approve_chance", prediction
    )


def mitigation_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each candidate's held-out fairness before and after mitigation, as expected values without sampling."""
    tables = Tables(spark, data_dir)
    held_out_df = tables.held_out_scores().dropna(subset=[SENSITIVE_COL])
    probabilities_df = thresholds.with_approval_probability(
        held_out_df, materialize_to_scratch(_fit_parity_rules(tables)), GROUPS, "score"
    )
    by_stage_df = audit.explode_by_stage(
        probabilities_df,
        GROUPS,
        before=is_approved("score"),
        after=F.col("approve_chance"),
    )
    metrics_df = fairness.compute_group_metrics(
        by_stage_df, ["candidate", "stage", SENSITIVE_COL], LABEL_COL, F.col("chance")
    )
    report_df = fairness.with_fairness_gaps(metrics_df, ["candidate", "stage"]).select(
        "candidate",
        "stage",
        SENSITIVE_COL,
        "n_rows",
        "selection_rate",
        "accuracy",
        *fairness.BIAS_COLUMNS,
    )
    return audit.write_stage_reports(
        report_df, resolve_output_folder(spark, out_dir) / "fairness"
    )


def equalized_odds_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the error rates that maximize accuracy subject to equalized odds across genders.

    Demographic parity alone does not remove the equalized odds gap.
    """
    return _fit_equalized_odds_rules(Tables(spark, data_dir)).drop(*ODDS_RULE)


def equalized_odds_apply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save randomized equalized odds rules, and measure the remaining gap on the held-out split.

    Rates are expected values, computed without sampling. A gender with no rule falls back to the default threshold.
    """
    tables = Tables(spark, data_dir)
    rules_df = (resolve_output_folder(spark, out_dir) / "equalized_odds_rules").write(
        _fit_equalized_odds_rules(tables)
    )
    probabilities_df = thresholds.with_approval_probability(
        tables.judged_scores().dropna(subset=[SENSITIVE_COL]), rules_df, GROUPS, "score"
    )
    held_out_probability = F.when(F.col("is_test"), F.col("approve_chance"))
    metrics_df = fairness.compute_group_metrics(
        probabilities_df,
        GROUPS,
        LABEL_COL,
        held_out_probability,
        {"n_test": lambda label, probability: F.count(probability)},
    )
    odds_gap = F.when(
        F.col("odds_diff") < thresholds.ACCURACY_TOLERANCE, 0.0
    ).otherwise(F.col("odds_diff"))
    report_df = lookup_join(
        fairness.with_fairness_gaps(metrics_df, ["candidate"]), rules_df, GROUPS
    )
    return report_df.select(
        *GROUPS,
        *ODDS_RULE,
        "n_test",
        "tpr",
        "fpr",
        "accuracy",
        odds_gap.alias("odds_diff"),
    )


def serve_mitigated(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve scorable requests with the champion and its fitted parity rules, using each applicant's stored gender.

    Sampling is deterministic per applicant, so repeated requests get the same decision.
    """
    tables = Tables(spark, data_dir)
    version = tables.registry.require(CHAMPION)
    model = tables.registry.load(version)
    scored_df = audit.score_applications(
        loans.filter_trainable(tables.read("loan_applications")), model, version
    )
    rules_df = audit.fit_and_save_rules(
        scored_df, Workspace(resolve_output_folder(spark, out_dir)), version
    )
    requests_df = materialize_if_large(
        serve.deduplicate_requests(tables.read("prediction_requests"))
    )
    return serve.predict_with_mitigation(
        requests_df, tables.read("online_features"), model, rules_df
    )


def served_parity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly demographic parity of served decisions, using the gender recorded at serving time."""
    tables = Tables(spark, data_dir)
    predictions_df = tables.read_once("served_predictions").select(
        "prediction_id", APPLICANT_ID_COL, "served_at", "approved"
    )
    decisions_df = loans.LOAN_FEATURES.historical_features(
        materialize_if_large(predictions_df),
        "served_at",
        tables.read("feature_history"),
        "feature_row_id",
        [SENSITIVE_COL],
    ).withColumn("month", period_start("served_at", "month"))
    counts_df = fairness.count_served_decisions(
        decisions_df, ["month", SENSITIVE_COL], "approved"
    )
    return fairness.with_served_parity(counts_df, ["month"], SENSITIVE_COL)


def build_agreed_rules(spark: SparkSession) -> DataFrame:
    """Return ``AGREED_RULES`` as a DataFrame."""
    return records_to_dataframe(
        spark, AGREED_RULES, record(gender=STRING, t0=DOUBLE, t1=DOUBLE, p0=DOUBLE)
    )


def _load_training_scores(tables: Tables) -> DataFrame:
    return tables.judged_scores().filter("NOT is_test").dropna(subset=[SENSITIVE_COL])


def _fit_parity_rules(tables: Tables) -> DataFrame:
    return thresholds.fit_parity_rules(
        _load_training_scores(tables), ["candidate"], SENSITIVE_COL, "score", LABEL_COL
    )


def _fit_equalized_odds_rules(tables: Tables) -> DataFrame:
    return thresholds.fit_equalized_odds(
        _load_training_scores(tables), ["candidate"], SENSITIVE_COL, "score", LABEL_COL
    )
