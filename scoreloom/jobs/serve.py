"""Serve scoring requests. An invalid request gets an error status without affecting other requests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom import loans
from scoreloom.functions.json_bodies import decode_id
from scoreloom.jobs.audit import MITIGATION_SEED
from scoreloom.models.fitting import Scorer
from scoreloom.models.registry import CHAMPION, MAX_VERSIONS, ModelRegistry
from scoreloom.models.scoring import (
    is_approved,
    round_probability,
    score_with_row_version,
)
from scoreloom.operators.cleaning import with_pushdown_barrier, deduplicate
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.sizing import collect_at_most, materialize_if_large
from scoreloom.operators.thresholds import sample_approval, with_approval_probability
from scoreloom.sources.folders import Folder
from scoreloom.sources.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, record

RESPONSE_SCHEMA = record(
    request_id=BIGINT,
    applicant_id=BIGINT,
    status=STRING,
    approved=BOOLEAN,
    approval_probability=DOUBLE,
    model_version=STRING,
)

# Returns the online store rows that the given decoded requests may need, like ``OnlineStore.read``.
StoreReader = Callable[[DataFrame], DataFrame]

_FEATURE_VIEW = loans.LOAN_FEATURES


def decode_requests(requests: DataFrame) -> DataFrame:
    """Parse each body, adding ``verdict`` and, if it is ``ok``, ``applicant_id``. Supports streaming input."""
    decoded_df = with_pushdown_barrier(
        requests.withColumn(
            "_decoded", decode_id(F.col("body"), loans.APPLICANT_ID_COL)
        ),
        ["_decoded"],
    )
    return decoded_df.selectExpr(
        *requests.columns,
        "_decoded.verdict",
        f"_decoded.id AS {loans.APPLICANT_ID_COL}",
    )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Decode requests and deduplicate by ``request_id``. Bodies can be large, so they are dropped before the shuffle."""
    return deduplicate(
        decode_requests(requests).select(
            "request_id", "requested_at", loans.APPLICANT_ID_COL
        ),
        "request_id",
    )


def answer(
    requests: DataFrame,
    features_df: DataFrame,
    model: Scorer,
    version: int,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Build a response for each decoded request using one model version and its fairness ``rules``, if given.

    The requested feature rows are scored before the join, so each applicant is scored once regardless of
    request count, and the probability is shuffled instead of the full feature row.
    """
    scored_df = model.score(_FEATURE_VIEW.project(features_df)).withColumn(
        "approved", is_approved("probability")
    )
    if rules is not None:
        mitigated_df = with_approval_probability(
            scored_df, rules, [loans.SENSITIVE_COL], "probability"
        )
        scored_df = mitigated_df.withColumn(
            "approved", sample_approval(loans.APPLICANT_ID_COL, MITIGATION_SEED)
        )
    decisions_df = scored_df.select(
        loans.APPLICANT_ID_COL, "annual_income", "probability", "approved"
    )
    return _build_responses(
        lookup_join(requests, decisions_df, [loans.APPLICANT_ID_COL], costly=True),
        F.lit(version),
    )


def compare_predictions(
    requests: DataFrame,
    features_df: DataFrame,
    registry: ModelRegistry,
    version_before: int,
    version_after: int,
) -> DataFrame:
    """Return each decoded request's decision and probability under two versions, flagging ``changed`` decisions."""
    scored_df = registry.load(version_after).score(
        registry.load(version_before).score(_FEATURE_VIEW.project(features_df)), "after"
    )
    predictions_df = scored_df.select(
        loans.APPLICANT_ID_COL, "annual_income", "probability", "after"
    )
    probabilities = {"before": F.col("probability"), "after": F.col("after")}
    return lookup_join(
        requests, predictions_df, [loans.APPLICANT_ID_COL], costly=True
    ).select(
        "request_id",
        loans.APPLICANT_ID_COL,
        _response_status(F.lit(version_before)),
        F.lit(version_before).cast("long").alias("version_before"),
        F.lit(version_after).cast("long").alias("version_after"),
        *(
            is_approved(value).alias(f"approved_{suffix}")
            for suffix, value in probabilities.items()
        ),
        *(
            round_probability(value).alias(f"probability_{suffix}")
            for suffix, value in probabilities.items()
        ),
        (is_approved("probability") != is_approved("after")).alias("changed"),
    )


def predict_by_version(
    requests: DataFrame, features_df: DataFrame, registry: ModelRegistry, version: str
) -> DataFrame:
    """Build a response for each decoded request using the model version in the given column."""
    enriched_df = _FEATURE_VIEW.online_features(
        requests, features_df, registry.inputs.columns
    )
    scored_df = score_with_row_version(
        enriched_df, registry, version, get_distinct_versions(requests, version)
    )
    return _build_responses(
        scored_df.withColumn("approved", is_approved("probability")), F.col(version)
    )


def predict_with_mitigation(
    requests: DataFrame, features_df: DataFrame, model: Scorer, rules: DataFrame
) -> DataFrame:
    """Apply the fairness rule for the stored gender to each scorable request, sampling once per applicant."""
    scorable_df = _FEATURE_VIEW.project(features_df).filter(model.inputs.scorable())
    scored_df = model.score(scorable_df).select(
        loans.APPLICANT_ID_COL, loans.SENSITIVE_COL, "probability"
    )
    mitigated_df = with_approval_probability(
        scored_df, rules, [loans.SENSITIVE_COL], "probability"
    )
    joined_df = lookup_join(
        requests.select("request_id", loans.APPLICANT_ID_COL),
        mitigated_df,
        [loans.APPLICANT_ID_COL],
        costly=True,
    )
    matched_df = joined_df.dropna(subset=["has_rule"]).drop("has_rule")
    return matched_df.withColumn(
        "approved", sample_approval(loans.APPLICANT_ID_COL, MITIGATION_SEED)
    )


def get_distinct_versions(df: DataFrame, version: str) -> list[int]:
    """Collect the distinct model versions in a column, so that only those have to be loaded."""
    version_rows = collect_at_most(
        df.select(version).dropna().distinct(), MAX_VERSIONS, "model versions"
    )
    return [model_version for (model_version,) in version_rows]


def serve(
    requests: DataFrame,
    read_features: StoreReader,
    registry: ModelRegistry,
    responses: Folder,
    version: int | None = None,
    rules: DataFrame | None = None,
) -> DataFrame:
    """Score raw requests with a model version (the champion by default) and write all responses, including failures."""
    version = registry.require(CHAMPION) if version is None else version
    deduplicated_df = materialize_if_large(deduplicate_requests(requests))
    features_df = read_features(deduplicated_df)
    responses.require_apart_from(requests, features_df)
    return responses.write(
        answer(deduplicated_df, features_df, registry.load(version), version, rules)
    )


def response_json(version: Column) -> Column:
    """Serialize an applicant's decision and the model version as a JSON response body."""
    return F.to_json(
        F.struct(
            loans.APPLICANT_ID_COL,
            "approved",
            "approval_probability",
            version.alias("model_version"),
        )
    )


def _response_status(version: Column) -> Column:
    # A feature row with a null income is a placeholder and is treated as not found.
    return (
        F.when(F.col(loans.APPLICANT_ID_COL).isNull(), "invalid")
        .when(version.isNull(), "no_model")
        .when(F.col("annual_income").isNull(), "not_found")
        .when(F.col("probability").isNotNull(), "ok")
        .otherwise("unscorable")
        .alias("status")
    )


def _build_responses(decisions_df: DataFrame, version: Column) -> DataFrame:
    is_scored = F.col("probability").isNotNull()
    return decisions_df.select(
        "request_id",
        loans.APPLICANT_ID_COL,
        _response_status(version),
        F.when(is_scored, F.col("approved")).alias("approved"),
        round_probability(F.col("probability")).alias("approval_probability"),
        F.when(is_scored, version.cast("string")).alias("model_version"),
    )
