"""Schemas and readers for the loan approval tables, each stored as ``<name>.parquet`` in one folder."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.numeric import is_finite
from scoreloom.loans import LABEL_COL, MODEL_INPUTS, PROFILE_FIELDS
from scoreloom.models.registry import ALIAS_CHANGE, MODEL_VERSION, ModelRegistry
from scoreloom.models.runs import TRAINING_RUN_SCHEMA
from scoreloom.operators.cleaning import deduplicate
from scoreloom.operators.evaluation import filter_evaluable
from scoreloom.sources.folders import Folder
from scoreloom.sources.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP, record

# When the tables were exported, and when the online store was last loaded before that. Queries
# accept other timestamps as arguments.
EXPORTED_AT = datetime(2025, 2, 1)
STORE_LOADED_AT = datetime(2024, 10, 1)

SCHEMAS = {
    "loan_applications": record(
        application_id=BIGINT,
        applicant_id=BIGINT,
        applied_at=TIMESTAMP,
        **PROFILE_FIELDS,
        approved=BIGINT,
    ),
    "incoming_applications": record(
        application_id=BIGINT,
        applicant_id=BIGINT,
        applied_at=TIMESTAMP,
        received_at=TIMESTAMP,
        **(PROFILE_FIELDS | {"credit_score": DOUBLE}),
    ),
    "application_lines": record(
        line_id=BIGINT,
        file_name=STRING,
        line_no=BIGINT,
        delivered_at=TIMESTAMP,
        raw_line=STRING,
    ),
    "feature_history": record(
        feature_row_id=BIGINT,
        applicant_id=BIGINT,
        event_timestamp=TIMESTAMP,
        created_at=TIMESTAMP,
        **PROFILE_FIELDS,
    ),
    "online_features": record(
        applicant_id=BIGINT, event_timestamp=TIMESTAMP, **PROFILE_FIELDS
    ),
    "prediction_requests": record(
        request_id=BIGINT, requested_at=TIMESTAMP, body=STRING
    ),
    "served_predictions": record(
        prediction_id=BIGINT,
        applicant_id=BIGINT,
        served_at=TIMESTAMP,
        replica=STRING,
        model_version=BIGINT,
        approval_probability=DOUBLE,
        approved=BOOLEAN,
    ),
    "candidate_scores": record(
        score_id=BIGINT,
        candidate=STRING,
        applicant_id=BIGINT,
        is_test=BOOLEAN,
        gender=STRING,
        age=BIGINT,
        approved=BIGINT,
        score=DOUBLE,
    ),
    "training_runs": TRAINING_RUN_SCHEMA,
    "model_versions": MODEL_VERSION,
    "alias_changes": ALIAS_CHANGE,
}

# The registry and run log tables, which training and audit jobs append to.
MODEL_LOGS = ("training_runs", "model_versions", "alias_changes")

# Feeds have at-least-once delivery: rows with the same key are duplicates.
DEDUP_KEYS = {
    "incoming_applications": "application_id",
    "feature_history": "feature_row_id",
    "prediction_requests": "request_id",
    "served_predictions": "prediction_id",
}


@dataclass(frozen=True)
class Tables:
    """Read-only access to a folder of tables."""

    spark: SparkSession
    data_dir: str

    def location(self, name: str) -> Folder:
        """Return a table's storage location."""
        return Folder(self.spark, self.data_dir) / f"{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, including duplicates."""
        return self.location(name).read(SCHEMAS[name])

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files, for validation jobs."""
        return self.location(name).read()

    def read_once(self, name: str) -> DataFrame:
        """Read a feed, deduplicated on its key in ``DEDUP_KEYS``."""
        return deduplicate(self.read(name), DEDUP_KEYS[name])

    def finite_scores(self) -> DataFrame:
        """Return the finite candidate scores."""
        return self.read("candidate_scores").filter(is_finite("score"))

    def judged_scores(self) -> DataFrame:
        """Return the finite candidate scores of labeled rows, from both the train and test splits."""
        return filter_evaluable(self.read("candidate_scores"), "score", LABEL_COL)

    def held_out_scores(self) -> DataFrame:
        """Return ``judged_scores`` filtered to the test split."""
        return self.judged_scores().filter("is_test")

    @property
    def registry(self) -> ModelRegistry:
        """The model registry."""
        return ModelRegistry.at(
            self.location("model_versions"),
            self.location("alias_changes"),
            MODEL_INPUTS,
        )
