"""Build the feature table from raw CSV. Cleaning is row-wise, so delivered lines are never shuffled."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom import loans
from scoreloom.operators.cleaning import (
    drop_missing,
    filter_between,
    with_batch_timestamp,
)
from scoreloom.sources.csv_files import parse_lines, read_csv
from scoreloom.sources.folders import Folder, CommitLog

LINE_ID = "line_id"

_IS_DATA_LINE = "line_no > 1 AND trim(raw_line) != ''"
_STRIDE = 2**16

_log = logging.getLogger(__name__)


def parse_delivery_records(lines_df: DataFrame) -> DataFrame:
    """Parse delivered CSV lines, skipping headers and lines that are empty or contain only spaces."""
    return parse_lines(
        lines_df.filter(_IS_DATA_LINE), "raw_line", loans.RAW_RECORD_SCHEMA
    )


def read_ingested_records(raw_csv: Folder, multiline: bool = True) -> DataFrame:
    """Read the complete records from the raw CSV dataset and assign each a deterministic ``line_id``.

    The ID hashes the fields and the record's index among its duplicates, so the split and snapshot derived from it
    are independent of file layout and partitioning. Duplicates are aggregated map-side before the shuffle.
    """
    fields = loans.RAW_RECORD_SCHEMA.names
    records_df = drop_missing(
        read_csv(
            raw_csv, loans.RAW_RECORD_SCHEMA, multiline=multiline, finite_only=True
        ),
        fields,
    )
    # Generate indices in chunks to bound the array size regardless of the duplicate count.
    chunk_starts = F.sequence(F.lit(0), F.col("count") - 1, F.lit(_STRIDE))
    duplicate_indices = F.sequence(
        "stride", F.least(F.col("stride") + _STRIDE, "count") - 1
    )
    chunks_df = (
        records_df.groupBy(*fields)
        .count()
        .withColumn("stride", F.explode(chunk_starts))
    )
    return chunks_df.withColumn("copy", F.explode(duplicate_indices)).select(
        *fields, F.xxhash64(*fields, "copy").alias(LINE_ID)
    )


def feature_rows(records_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Filter to complete records with a valid age and add the derived features. Supports streaming input."""
    valid_df = filter_between(
        drop_missing(records_df, loans.RAW_RECORD_SCHEMA.names),
        "age",
        *loans.VALID_AGE_RANGE,
    )
    return loans.with_derived_features(valid_df).select(
        LINE_ID,
        *loans.RAW_RECORD_SCHEMA.names,
        loans.INCOME_TO_LOAN_COL,
        loans.CREDIT_BUCKET_COL,
        *keep_cols,
    )


def prepare(records_df: DataFrame, feature_table: Folder, as_of: datetime) -> DataFrame:
    """Overwrite the feature table with the records' features and the batch timestamp, and return it.

    The row count and column types are logged and saved in the table's ``_summary`` folder.
    """
    stored_df = feature_table.write(
        with_batch_timestamp(feature_rows(records_df), loans.EVENT_TIME_COL, as_of)
    )
    CommitLog(feature_table / "_summary").append(
        {"rows": stored_df.count(), "columns": dict(stored_df.dtypes)}
    )
    _log.info(
        "wrote %s: %s", feature_table.path, summarize_feature_table(feature_table)
    )
    return stored_df


def summarize_feature_table(feature_table: Folder) -> dict[str, Any]:
    """Return the ``rows`` and ``columns`` summary written by ``prepare``."""
    return CommitLog(feature_table / "_summary").last()


def compute_delivery_quality(lines_df: DataFrame) -> DataFrame:
    """Count, per delivered file, the data lines dropped by each cleaning rule and the lines kept."""
    has_nulls_sql = " OR ".join(
        f"{name} IS NULL" for name in loans.RAW_RECORD_SCHEMA.names
    )
    line_status = (
        F.when(~F.expr(_IS_DATA_LINE), None)
        .when(F.col("malformed"), "malformed")
        .when(F.expr(has_nulls_sql), "incomplete")
        .when(~F.col("age").between(*loans.VALID_AGE_RANGE), "bad_age")
        .otherwise("kept")
    )
    statuses = ("malformed", "incomplete", "bad_age", "kept")
    return (
        parse_lines(lines_df, "raw_line", loans.RAW_RECORD_SCHEMA)
        .withColumn("fate", line_status)
        .groupBy("file_name")
        .agg(
            F.count("fate").alias("n_lines"),
            *(
                F.count_if(F.col("fate") == status).alias(f"n_{status}")
                for status in statuses
            ),
            F.count_distinct(
                F.when(F.col("fate") == "kept", F.col(loans.APPLICANT_ID_COL))
            ).alias("n_applicants"),
        )
        .withColumn("kept_share", F.try_divide("n_kept", "n_lines"))
    )
