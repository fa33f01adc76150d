"""Columns, features and constants specific to the loan approval model."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.features.view import FeatureView
from scoreloom.functions.numeric import (
    ScorecardTerm,
    bucketize,
    apply_group_offset,
    linear_score,
    ratio,
)
from scoreloom.models.inputs import ModelInputs
from scoreloom.operators.synthesis import (
    Categories,
    ClippedNormal,
    Shift,
    UniformInteger,
)
from scoreloom.sources.schemas import BIGINT, DOUBLE, STRING, record

APPLICANT_ID_COL = "applicant_id"
LABEL_COL = "approved"
SENSITIVE_COL = "gender"
EVENT_TIME_COL = "event_timestamp"
INCOME_TO_LOAN_COL = "income_to_loan_ratio"
CREDIT_BUCKET_COL = "credit_score_bucket"

# Self-reported fields from the application form.
PROFILE_FIELDS = {
    "age": BIGINT,
    "gender": STRING,
    "annual_income": DOUBLE,
    "credit_score": BIGINT,
    "loan_amount": DOUBLE,
    "employment_years": BIGINT,
    "debt_to_income": DOUBLE,
    "previous_defaults": BIGINT,
}
NUMERIC_COLS = tuple(name for name in PROFILE_FIELDS if name != SENSITIVE_COL)
MONITORED_COLS = (*NUMERIC_COLS, INCOME_TO_LOAN_COL)
CATEGORICAL_COLS = (SENSITIVE_COL, "previous_defaults", CREDIT_BUCKET_COL)

# Schema of a raw CSV record, in column order.
RAW_RECORD_SCHEMA = record(applicant_id=BIGINT, **PROFILE_FIELDS, approved=BIGINT)

# Plausible age range (inclusive).
VALID_AGE_RANGE = (18, 100)

# Bounds and decimal places for numeric fields in a raw record.
VALUE_BOUNDS = {
    "annual_income": (15000, 250000),
    "credit_score": (300, 850),
    "loan_amount": (1000, 80000),
    "debt_to_income": (0.0, 0.9),
}
DECIMAL_PLACES = {
    "annual_income": 2,
    "credit_score": 0,
    "loan_amount": 2,
    "debt_to_income": 3,
}

# Credit score bucket labels, from worst to best, and their right-closed edges.
CREDIT_BUCKET_LABELS = ("poor", "fair", "good", "excellent")
CREDIT_BUCKET_EDGES = (0, 580, 670, 740, 850)

# Underwriting scorecard, the score penalty that biased historical decisions, and the historical rejection rate.
SCORECARD = (
    ScorecardTerm("credit_score", weight=0.45, offset=300, scale=550),
    ScorecardTerm("debt_to_income", weight=-0.25, offset=1),
    ScorecardTerm("annual_income", weight=0.15, scale=250000),
    ScorecardTerm("employment_years", weight=0.10, scale=35),
    ScorecardTerm("previous_defaults", weight=-0.15),
)
HISTORICAL_BIAS = {"Female": -0.06}
REJECTION_RATE = 0.42

# Distributions for generating synthetic applicants, and the standard deviation of the decision noise.
POPULATION_DISTRIBUTIONS = {
    "age": UniformInteger(21, 64),
    "gender": Categories({"Male": 0.55, "Female": 0.45}),
    "annual_income": ClippedNormal(58000, 22000, *VALUE_BOUNDS["annual_income"]),
    "credit_score": ClippedNormal(680, 65, *VALUE_BOUNDS["credit_score"]),
    "loan_amount": ClippedNormal(18000, 9000, *VALUE_BOUNDS["loan_amount"]),
    "employment_years": UniformInteger(0, 34),
    "debt_to_income": ClippedNormal(0.32, 0.12, *VALUE_BOUNDS["debt_to_income"]),
    "previous_defaults": Categories({0: 0.82, 1: 0.14, 2: 0.04}),
}
DECISION_NOISE = 0.05

# Simulated economic downturn: lower incomes, lower credit scores and more debt.
DOWNTURN_SHIFTS = {
    "annual_income": Shift(scale=0.78, noise=2000, low=15000),
    "credit_score": Shift(offset=-45, noise=10, low=300, high=850),
    "debt_to_income": Shift(scale=1.25, low=0, high=0.95),
}

# Training encodes the buckets in alphabetical order. Gender is deliberately excluded from the features.
MODEL_INPUTS = ModelInputs(
    columns=(
        "annual_income",
        "credit_score",
        "loan_amount",
        "employment_years",
        "debt_to_income",
        "previous_defaults",
        INCOME_TO_LOAN_COL,
        CREDIT_BUCKET_COL,
        "age",
    ),
    bucket_column=CREDIT_BUCKET_COL,
    bucket_order=tuple(sorted(CREDIT_BUCKET_LABELS)),
)


def income_to_loan_ratio() -> Column:
    """Return annual income divided by loan amount, rounded to three decimal places, or null if not finite."""
    return ratio(F.col("annual_income"), F.col("loan_amount"), places=3)


def credit_score_bucket() -> Column:
    """Return the credit score's bucket label, or null if the score is out of range."""
    return bucketize(F.col("credit_score"), CREDIT_BUCKET_EDGES, CREDIT_BUCKET_LABELS)


LOAN_FEATURES = FeatureView(
    name="loan_features",
    key=APPLICANT_ID_COL,
    time_field=EVENT_TIME_COL,
    fields=record(
        **PROFILE_FIELDS, income_to_loan_ratio=DOUBLE, credit_score_bucket=STRING
    ),
    lifetime=timedelta(days=365),
    derived={
        INCOME_TO_LOAN_COL: income_to_loan_ratio,
        CREDIT_BUCKET_COL: credit_score_bucket,
    },
)


def with_derived_features(profiles: DataFrame) -> DataFrame:
    """Add or recompute the two derived features."""
    return profiles.withColumns(
        {name: derive() for name, derive in LOAN_FEATURES.derived.items()}
    )


def with_scorecard(profiles: DataFrame) -> DataFrame:
    """Add the scorecard ``score`` and an ``adjusted_score`` that includes the historical bias."""
    scored = profiles.withColumn("score", linear_score(SCORECARD))
    return scored.withColumn(
        "adjusted_score",
        apply_group_offset(F.col("score"), F.col(SENSITIVE_COL), HISTORICAL_BIAS),
    )


def filter_trainable(applications: DataFrame) -> DataFrame:
    """Return the applications eligible for training and evaluation, with derived features added.

    Rows must be scorable and have a binary label, a valid age, and a non-null applicant ID and gender.
    """
    has_required_fields = (
        F.col(APPLICANT_ID_COL).isNotNull() & F.col(SENSITIVE_COL).isNotNull()
    )
    valid_df = applications.filter(
        has_required_fields
        & F.col(LABEL_COL).isin(0, 1)
        & F.col("age").between(*VALID_AGE_RANGE)
    )
    return with_derived_features(valid_df).filter(MODEL_INPUTS.scorable())
