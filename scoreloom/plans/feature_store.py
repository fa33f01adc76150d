"""Loading, querying and validating the offline feature history and the online store."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom import loans
from scoreloom.features import health
from scoreloom.features.history import FeatureHistory
from scoreloom.features.store import FULL_LOAD_LOOKBACK
from scoreloom.features.view import EVENT_DATE
from scoreloom.functions.numeric import finite_or_null, round_to_whole
from scoreloom.functions.times import period_start
from scoreloom.jobs.serve import deduplicate_requests
from scoreloom.jobs.workspace import Workspace
from scoreloom.loans import APPLICANT_ID_COL, EVENT_TIME_COL, LOAN_FEATURES
from scoreloom.operators.cleaning import deduplicate, drop_missing, filter_between
from scoreloom.operators.latest import get_latest_as_of_dates
from scoreloom.operators.sizing import materialize_if_large
from scoreloom.sources.scratch import resolve_output_folder
from scoreloom.tables import EXPORTED_AT, SCHEMAS, STORE_LOADED_AT, Tables

ROW_ID = "feature_row_id"


def feature_view_scan(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Read the feature view's entity key, event time and ten typed fields from the last ten years of history."""
    history_df = Tables(spark, data_dir).read_as_stored("feature_history")
    return deduplicate(
        LOAN_FEATURES.scan(history_df, as_of - FULL_LOAD_LOOKBACK, as_of, ROW_ID),
        ROW_ID,
    )


def materialize_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = EXPORTED_AT,
) -> DataFrame:
    """Load each applicant's latest features from the history into a new snapshot for serving."""
    store = Workspace(resolve_output_folder(spark, out_dir)).store
    store.load(
        Tables(spark, data_dir).read_as_stored("feature_history"),
        ROW_ID,
        end=as_of,
        afresh=True,
    )
    return store.table.read()


def snapshot_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    loaded_until: datetime = STORE_LOADED_AT,
    as_of: datetime = EXPORTED_AT,
) -> DataFrame:
    """Upsert the history since the last load into the online store, never replacing a row with an older one."""
    tables = Tables(spark, data_dir)
    store = Workspace(resolve_output_folder(spark, out_dir)).store
    online_table = "online_features"
    store.table.adopt(
        tables.location(online_table),
        SCHEMAS[online_table],
        loaded_until=loaded_until.isoformat(),
    )
    return store.load(tables.read_as_stored("feature_history"), ROW_ID, end=as_of).drop(
        *LOAN_FEATURES.derived
    )


def feature_history_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the history by event date, append the valid incoming applications, and return row counts per date.

    The stored table has all columns of ``feature_history`` plus the ``origin`` of each row. The batch is appended
    twice to simulate a retry; the append is idempotent, so the second call adds no rows.
    """
    tables = Tables(spark, data_dir)
    history_path = resolve_output_folder(spark, out_dir) / "feature_history.parquet"
    history = FeatureHistory(history_path, ["origin", ROW_ID], EVENT_TIME_COL)
    history.append(
        tables.read("feature_history").withColumn("origin", F.lit("history"))
    )

    # Hash the application ID into a surrogate key that is unlikely to collide with the history's sequential IDs.
    incoming_df = tables.read("incoming_applications").selectExpr(
        f"xxhash64(application_id) AS {ROW_ID}",
        APPLICANT_ID_COL,
        f"applied_at AS {EVENT_TIME_COL}",
        "received_at AS created_at",
        *loans.PROFILE_FIELDS,
        "'application' AS origin",
    )
    finite_df = incoming_df.withColumns(
        {name: finite_or_null(F.col(name)) for name in loans.NUMERIC_COLS}
    )
    batch_df = filter_between(drop_missing(finite_df), "age", *loans.VALID_AGE_RANGE)
    for _ in range(2):
        history.append(
            batch_df.withColumn("credit_score", round_to_whole(F.col("credit_score")))
        )

    return (
        history.read()
        .groupBy(EVENT_DATE)
        .agg(
            F.expr("count_if(origin = 'history') AS rows_before"),
            F.expr("count_if(origin = 'application') AS rows_added"),
            F.count("*").alias("rows_after"),
            F.count_distinct(APPLICANT_ID_COL).alias("n_applicants"),
        )
    )


def feature_lookup(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = (
        *loans.NUMERIC_COLS,
        loans.INCOME_TO_LOAN_COL,
        loans.CREDIT_BUCKET_COL,
    ),
) -> DataFrame:
    """Enrich each incoming application with its applicant's features from the online store."""
    tables = Tables(spark, data_dir)
    entities_df = materialize_if_large(
        tables.read_once("incoming_applications").select(
            "application_id", APPLICANT_ID_COL
        )
    )
    return LOAN_FEATURES.online_features(
        entities_df, tables.read("online_features"), features
    )


def missing_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requested applicants with missing online features, and whether they appear in the feature history."""
    tables = Tables(spark, data_dir)
    request_stats_df = (
        deduplicate_requests(tables.read("prediction_requests"))
        .dropna(subset=[APPLICANT_ID_COL])
        .groupBy(APPLICANT_ID_COL)
        .agg(
            F.count("*").alias("n_requests"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
    )
    online_df = tables.read("online_features").select(
        APPLICANT_ID_COL, "annual_income", F.lit(True).alias("stored")
    )
    history_keys_df = (
        tables.read("feature_history")
        .select(APPLICANT_ID_COL)
        .distinct()
        .withColumn("known", F.lit(True))
    )
    return (
        request_stats_df.join(online_df, APPLICANT_ID_COL, "left")
        .filter("annual_income IS NULL")
        .join(history_keys_df, APPLICANT_ID_COL, "left")
        .selectExpr(
            APPLICANT_ID_COL,
            "if(stored, 'null_income', 'no_row') AS reason",
            "n_requests",
            "first_requested_at",
            "last_requested_at",
            "known IS NOT NULL AS in_history",
        )
    )


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application to its features as of the application time, to build a training set without leakage."""
    tables = Tables(spark, data_dir)
    applications_df = tables.read("loan_applications").select(
        "application_id", APPLICANT_ID_COL, "applied_at", loans.LABEL_COL
    )
    history_df = tables.read("feature_history")
    return LOAN_FEATURES.historical_features(
        applications_df, "applied_at", history_df, ROW_ID, list(loans.PROFILE_FIELDS)
    )


def snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dates: Sequence[date] = tuple(
        date(EXPORTED_AT.year - 1, month, 1) for month in range(1, 13)
    ),
) -> DataFrame:
    """Backfill feature snapshots as of the start of each given date, for backtests.

    Snapshots are partitioned by date, and a run overwrites only the partitions in ``dates``.
    """
    history_df = (
        Tables(spark, data_dir)
        .read("feature_history")
        .select(APPLICANT_ID_COL, ROW_ID, EVENT_TIME_COL, *loans.PROFILE_FIELDS)
    )
    snapshots_df = get_latest_as_of_dates(
        history_df,
        APPLICANT_ID_COL,
        EVENT_TIME_COL,
        ROW_ID,
        dates,
        LOAN_FEATURES.lifetime,
    )
    return (resolve_output_folder(spark, out_dir) / "snapshots").write_dates(
        snapshots_df, "snapshot_date", dates
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications per month with unexpired features, and those where the latest row would leak future data."""
    tables = Tables(spark, data_dir)
    applications_df = (
        tables.read("loan_applications")
        .select("application_id", APPLICANT_ID_COL, "applied_at")
        .dropna()
    )
    with_month_df = applications_df.withColumn(
        "month", period_start("applied_at", "month")
    )
    return health.compute_feature_coverage(
        LOAN_FEATURES,
        with_month_df,
        "applied_at",
        tables.read("feature_history"),
        ["month"],
    )


def online_offline_consistency(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPORTED_AT
) -> DataFrame:
    """Find applicants whose online features are stale, expired or inconsistent with the offline history."""
    tables = Tables(spark, data_dir)
    online_df = tables.read("online_features")
    history_df = tables.read("feature_history")
    return health.check_online_offline_consistency(
        LOAN_FEATURES, online_df, history_df, ROW_ID, as_of
    )
