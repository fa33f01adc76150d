"""Request and batch scoring with registered model versions, and auditing of served predictions."""

from __future__ import annotations

from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom import loans
from scoreloom.functions.numeric import ordinal_code
from scoreloom.jobs import serve
from scoreloom.jobs.cycles import roll_back
from scoreloom.jobs.journal import RetrainingCycle
from scoreloom.jobs.workspace import Workspace
from scoreloom.loans import APPLICANT_ID_COL, MODEL_INPUTS, SENSITIVE_COL
from scoreloom.models.registry import CHALLENGER, CHAMPION
from scoreloom.models.runs import get_logged_value
from scoreloom.models.scoring import (
    is_approved,
    decision,
    score_with_versions,
    score_with_row_version,
)
from scoreloom.operators.cleaning import deduplicate
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.sizing import materialize_if_large
from scoreloom.operators.synthesis import shift_columns
from scoreloom.sources.scratch import resolve_output_folder, materialize_to_scratch
from scoreloom.tables import Tables


def serve_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve raw JSON requests: validate, look up online features, score with the champion and report its version."""
    tables = Tables(spark, data_dir)
    responses_folder = resolve_output_folder(spark, out_dir) / "responses"
    online_features = tables.read("online_features")
    return serve.serve(
        tables.read("prediction_requests"),
        lambda _: online_features,
        tables.registry,
        responses_folder,
    )


def rollback_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Roll back to the previous champion and compare each request's prediction before and after.

    Idempotent for a given ``out_dir``: a rerun does not roll back further and returns the same rows.
    """
    tables = Tables(spark, data_dir)
    workspace = Workspace(resolve_output_folder(spark, out_dir)).start_from(
        tables, "model_versions", "alias_changes"
    )
    version_before, version_after = itemgetter("version_before", "version_after")(
        roll_back(RetrainingCycle(workspace, "rollback"))
    )
    requests = materialize_if_large(
        serve.deduplicate_requests(tables.read("prediction_requests"))
    )
    return serve.compare_predictions(
        requests,
        tables.read("online_features"),
        workspace.registry,
        version_before,
        version_after,
    )


def request_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each request body and report any failure reason. Invalid requests are quarantined with their body."""
    decoded = serve.decode_requests(Tables(spark, data_dir).read("prediction_requests"))
    results = materialize_to_scratch(
        deduplicate(
            decoded.withColumn("body", F.expr("if(verdict = 'ok', NULL, body)")),
            "request_id",
        )
    )
    (resolve_output_folder(spark, out_dir) / "quarantine").write(
        results.filter("verdict != 'ok'").drop(APPLICANT_ID_COL)
    )
    return results.select("request_id", "verdict", APPLICANT_ID_COL)


def response_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw probabilities to approval decisions and serialize them as JSON serving responses."""
    scores = Tables(spark, data_dir).finite_scores().dropna(subset=[APPLICANT_ID_COL])
    decisions = scores.select(
        "score_id", APPLICANT_ID_COL, *decision("score"), "candidate"
    )
    return decisions.withColumn(
        "response", serve.response_json(F.col("candidate"))
    ).drop("candidate")


def predict_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Batch score incoming applications with the champion, using their own columns, and write the results."""
    tables = Tables(spark, data_dir)
    version = tables.registry.require(CHAMPION)
    scored = tables.registry.load(version).score(
        loans.with_derived_features(tables.read_once("incoming_applications"))
    )
    scored = scored.select(
        "application_id", MODEL_INPUTS.scorable().alias("scorable"), "probability"
    )
    prediction_cols = {
        "prediction": is_approved("probability").cast("long"),
        "model_version": F.lit(version).cast("long"),
    }
    return (resolve_output_folder(spark, out_dir) / "scores").write(
        scored.withColumns(prediction_cols)
    )


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected prediction for each valid request, using the features and champion as of request time."""
    tables = Tables(spark, data_dir)
    version_col = "model_version"
    valid_requests = materialize_if_large(
        serve.deduplicate_requests(tables.read("prediction_requests")).dropna(
            subset=[APPLICANT_ID_COL]
        )
    )
    requests = tables.registry.with_alias_at(
        valid_requests, "requested_at"
    ).withColumnRenamed(f"{CHAMPION}_version", version_col)
    request_features = loans.LOAN_FEATURES.historical_features(
        requests,
        "requested_at",
        tables.read("feature_history"),
        "feature_row_id",
        MODEL_INPUTS.columns,
    )
    status = (
        F.when(F.col(version_col).isNull(), "no_model")
        .when(F.col("feature_row_id").isNull(), "not_found")
        .when(F.col("probability").isNull(), "unscorable")
        .otherwise("ok")
    )
    scored = score_with_row_version(
        request_features,
        tables.registry,
        version_col,
        serve.get_distinct_versions(requests, version_col),
    )
    return scored.select(
        "request_id",
        APPLICANT_ID_COL,
        version_col,
        "feature_row_id",
        status.alias("status"),
        *decision("probability"),
    )


def champion_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the champion's decisions before and after a simulated downturn, by credit score bucket."""
    tables = Tables(spark, data_dir)
    model = tables.registry.load(tables.registry.require(CHAMPION))
    baseline = loans.with_derived_features(tables.read("loan_applications")).filter(
        MODEL_INPUTS.scorable()
    )
    baseline = model.score(baseline, "before").withColumn(
        "segment", F.col(loans.CREDIT_BUCKET_COL)
    )
    stressed = loans.with_derived_features(
        shift_columns(baseline, loans.DOWNTURN_SHIFTS)
    ).filter(MODEL_INPUTS.scorable())
    approved_before = is_approved("before")
    approved_after = is_approved("after")
    return (
        model.score(stressed, "after")
        .groupBy(F.col("segment").alias(loans.CREDIT_BUCKET_COL))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(approved_before).alias("approved_before"),
            F.count_if(approved_after).alias("approved_after"),
            F.count_if(approved_before & ~approved_after).alias("n_lost"),
            F.count_if(approved_after & ~approved_before).alias("n_gained"),
            F.avg("before").alias("mean_before"),
            F.avg("after").alias("mean_after"),
        )
    )


def champion_challenger_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate champion and challenger decisions by gender. Returns no rows if either alias is unset."""
    tables = Tables(spark, data_dir)
    scored = _load_scorable_features(tables)
    for alias in (CHAMPION, CHALLENGER):
        version = tables.registry.resolve(alias)
        if version is None:
            scored = scored.filter("false").withColumn(
                alias, F.lit(None).cast("double")
            )
        else:
            scored = tables.registry.load(version).score(scored, alias)
    return scored.groupBy(
        SENSITIVE_COL,
        is_approved(CHAMPION).alias("champion_approves"),
        is_approved(CHALLENGER).alias("challenger_approves"),
    ).agg(
        F.count("*").alias("n_applicants"),
        F.avg(CHAMPION).alias("mean_champion"),
        F.avg(CHALLENGER).alias("mean_challenger"),
    )


def encoder_mismatch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew per version if buckets were encoded worst to best instead of in saved order."""
    tables = Tables(spark, data_dir)
    bucket = F.col(loans.CREDIT_BUCKET_COL)
    scorers = {
        "saved": lambda model: model,
        "fixed": lambda model: model.recoded(loans.CREDIT_BUCKET_LABELS),
        "recoding": lambda model: ordinal_code(bucket, model.inputs.bucket_order)
        - ordinal_code(bucket, loans.CREDIT_BUCKET_LABELS),
    }
    saved_order_approved = is_approved("saved")
    fixed_order_approved = is_approved("fixed")
    abs_change = F.expr("abs(saved - fixed)")
    count_aggs = {
        "n_rows": F.count("*"),
        "n_recoded": F.count_if(F.col("recoding") != 0),
        "n_wrongly_approved": F.count_if(fixed_order_approved & ~saved_order_approved),
        "n_wrongly_refused": F.count_if(saved_order_approved & ~fixed_order_approved),
    }
    impact = (
        score_with_versions(
            _load_scorable_features(tables), tables.registry, [], scorers
        )
        .groupBy("model_version")
        .agg(
            *(expr.alias(name) for name, expr in count_aggs.items()),
            F.avg(abs_change).alias("mean_abs_change"),
            F.max(abs_change).alias("max_abs_change"),
        )
    )
    versions = tables.read("model_versions").select("model_version")
    return versions.join(impact, "model_version", "left").fillna(0, list(count_aggs))


def model_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each served prediction to its model version and training run, flagging any gap in the lineage."""
    tables = Tables(spark, data_dir)
    runs = tables.read("training_runs").select(
        F.col("run_id").alias("source_run_id"),
        "cycle_id",
        get_logged_value("metrics", "roc_auc").alias("run_roc_auc"),
        get_logged_value("params", "training_rows").alias("training_rows"),
        F.lit("complete").alias("trace"),
    )
    versions = tables.read("model_versions").select(
        "model_version", "model_type", "source_run_id", "promoted_by"
    )
    lineage = lookup_join(versions, runs, ["source_run_id"]).fillna({"trace": "no_run"})
    predictions = tables.read_once("served_predictions").select(
        "prediction_id", APPLICANT_ID_COL, "model_version"
    )
    return lookup_join(predictions, lineage, ["model_version"]).withColumn(
        "trace",
        F.expr(
            "if(model_version IS NULL, 'no_version', coalesce(trace, 'unregistered'))"
        ),
    )


def stale_replica_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit replicas for predictions that did not use the champion as of serving time, e.g. after a missed reload."""
    tables = Tables(spark, data_dir)
    predictions = tables.read_once("served_predictions").select(
        "prediction_id", "replica", "served_at", "model_version"
    )
    is_stale = F.expr("model_version != champion_version")
    return (
        tables.registry.with_alias_at(predictions, "served_at")
        .dropna(subset=["change_id"])
        .groupBy("replica", "change_id", "champion_version")
        .agg(
            F.count("*").alias("n_served"),
            F.count_if(F.col("model_version").isNull()).alias("n_unknown"),
            F.count_if(is_stale).alias("n_stale"),
            F.max(F.when(is_stale, F.col("served_at"))).alias("last_stale_at"),
        )
    )


def _load_scorable_features(tables: Tables) -> DataFrame:
    return loans.with_derived_features(tables.read("online_features")).filter(
        MODEL_INPUTS.scorable()
    )
