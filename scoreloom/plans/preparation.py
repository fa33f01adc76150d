"""Ingestion, cleaning, profiling, splitting and encoding of loan applications."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom import loans
from scoreloom.jobs import ingest, prepare, train
from scoreloom.operators import sampling
from scoreloom.operators.encoding import fit_ordinal_encoder
from scoreloom.operators.summary import describe_columns
from scoreloom.operators.totals import with_group_aggregates
from scoreloom.sources.scratch import resolve_output_folder, materialize_to_scratch
from scoreloom.tables import EXPORTED_AT, Tables


def ingest_applications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the source applications as raw CSV and report counts and approval rates, overall and by gender."""
    return ingest.ingest(
        Tables(spark, data_dir).read("loan_applications"),
        resolve_output_folder(spark, out_dir) / "raw_csv",
    )


def application_csv_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV lines into typed columns and write malformed records to a quarantine table."""
    records = prepare.parse_delivery_records(
        Tables(spark, data_dir).read("application_lines")
    )
    records = materialize_to_scratch(
        records.withColumn("raw_line", F.when(F.col("malformed"), F.col("raw_line")))
    )
    rejected = records.filter("malformed").select(
        "line_id", "file_name", "line_no", "raw_line"
    )
    (resolve_output_folder(spark, out_dir) / "quarantine").write(rejected)
    return records.select(
        "line_id", "file_name", "malformed", *loans.RAW_RECORD_SCHEMA.names
    )


def prepare_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = EXPORTED_AT,
) -> DataFrame:
    """Build the feature table from raw CSV lines: keep complete rows with a valid age and add derived features."""
    records = prepare.parse_delivery_records(
        Tables(spark, data_dir).read("application_lines")
    )
    return prepare.prepare(
        records, resolve_output_folder(spark, out_dir) / "features", as_of
    )


def delivery_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped during cleaning by file and reason, to identify sources with poor data quality."""
    return prepare.compute_delivery_quality(
        Tables(spark, data_dir).read("application_lines")
    )


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the raw applications' numeric columns. The label mean is the approval rate."""
    return describe_columns(
        Tables(spark, data_dir).read("loan_applications"),
        [*loans.NUMERIC_COLS, loans.LABEL_COL],
    )


def approval_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gender's historical approval rate with the overall rate in each credit score bucket."""
    labeled = loans.with_derived_features(
        Tables(spark, data_dir).read("loan_applications").filter("approved IN (0, 1)")
    )
    segments = labeled.groupBy(loans.CREDIT_BUCKET_COL, loans.SENSITIVE_COL).agg(
        F.count("*").alias("n_rows"), F.sum(loans.LABEL_COL).alias("n_approved")
    )
    bucket_aggs = {
        "bucket_rows": F.sum("n_rows"),
        "bucket_approved": F.sum("n_approved"),
    }
    return with_group_aggregates(
        segments, [loans.CREDIT_BUCKET_COL], bucket_aggs
    ).selectExpr(
        *segments.columns,
        "n_approved / n_rows AS approval_rate",
        "bucket_approved / bucket_rows AS bucket_rate",
    )


def clip_and_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip and round numeric values in incoming applications to the raw record's bounds and precision."""
    applications = Tables(spark, data_dir).read_once("incoming_applications")
    return ingest.clip_to_raw_ranges(applications).select(
        "application_id", *loans.VALUE_BOUNDS, "n_clipped"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of labeled applications in a deterministic stratified split with an exact count per label."""
    applications = Tables(spark, data_dir).read("loan_applications")
    return train.split(
        applications.select("application_id", loans.LABEL_COL), "application_id"
    )


def sample_exact(
    spark: SparkSession, data_dir: str, size: int = 1500, seed: int = 7
) -> DataFrame:
    """Return a reproducible, exact-size random sample of applications, without replacement."""
    return sampling.sample_exact(
        Tables(spark, data_dir).read("loan_applications"), "application_id", size, seed
    )


def ordinal_encode_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save an ordinal encoder for gender and credit score bucket, assigning codes in sorted order."""
    applications = loans.with_derived_features(
        Tables(spark, data_dir).read("loan_applications")
    )
    return (resolve_output_folder(spark, out_dir) / "encoder").write(
        fit_ordinal_encoder(
            applications, [loans.SENSITIVE_COL, loans.CREDIT_BUCKET_COL]
        )
    )


def model_input_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode incoming applications as the nine numeric model inputs, with buckets ordered from worst to best.

    Applications with null or non-finite inputs are excluded and written to ``rejected`` with those inputs' names.
    """
    inputs = loans.MODEL_INPUTS.recoded(loans.CREDIT_BUCKET_LABELS)
    applications = loans.with_derived_features(
        Tables(spark, data_dir).read_once("incoming_applications")
    )
    encoded = materialize_to_scratch(
        applications.select(
            "application_id", *inputs.encoded(), inputs.scorable().alias("scorable")
        )
    )
    invalid_inputs_sql = ", ".join(
        f"if(abs({name}) < double('inf'), NULL, '{name}')" for name in inputs.columns
    )
    rejected = encoded.filter("NOT scorable").selectExpr(
        "application_id", f"array_compact(array({invalid_inputs_sql})) AS inputs"
    )
    (resolve_output_folder(spark, out_dir) / "rejected").write(rejected)
    return encoded.filter("scorable").drop("scorable")
