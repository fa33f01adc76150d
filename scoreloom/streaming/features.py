"""Streaming updates to the offline feature history and the online store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scoreloom import loans
from scoreloom.features.store import OnlineStore
from scoreloom.features.view import EVENT_DATE
from scoreloom.functions.times import period_start
from scoreloom.jobs.prepare import parse_delivery_records, feature_rows
from scoreloom.sources.folders import Folder
from scoreloom.sources.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, record
from scoreloom.streaming.runner import StreamConfig

PREPARED_SCHEMA = record(
    line_id=BIGINT,
    applicant_id=BIGINT,
    **loans.PROFILE_FIELDS,
    approved=BIGINT,
    income_to_loan_ratio=DOUBLE,
    credit_score_bucket=STRING,
    event_timestamp=TIMESTAMP,
)


def prepare_stream(
    lines_df: DataFrame, feature_table: Folder, config: StreamConfig
) -> StreamingQuery:
    """Clean delivered lines and append their features to a date-partitioned table, with delivery time as event time.

    The query is stateless, so late data is never dropped. Spark's file sink commits each batch exactly once.
    """
    features_df = feature_rows(
        parse_delivery_records(lines_df), "delivered_at"
    ).withColumnRenamed("delivered_at", loans.EVENT_TIME_COL)
    output_df = features_df.withColumn(
        EVENT_DATE, period_start(loans.EVENT_TIME_COL, "day")
    )
    return config.start(
        output_df.writeStream.format("parquet")
        .partitionBy(EVENT_DATE)
        .option("path", feature_table.path)
    )


def read_prepared(feature_table: Folder) -> DataFrame:
    """Read all batches committed by ``prepare_stream``."""
    return feature_table.read(PREPARED_SCHEMA).select(*PREPARED_SCHEMA.names)


def materialize_stream(
    history_df: DataFrame, row_id_col: str, store: OnlineStore, config: StreamConfig
) -> StreamingQuery:
    """Upsert incoming feature rows into the online store without blocking readers.

    Keeps the latest row per key by event time, breaking ties by the highest ``row_id_col`` (nulls rank lowest).
    The result is independent of arrival order, so late data, duplicates and replayed batches are safe, and
    the query can be stateless.
    """
    view = store.view
    features_df = (
        view.project(history_df, row_id_col)
        .dropna(subset=[view.key, view.time_field])
        .drop(*view.derived)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.table.upsert(
            batch_df, [view.key], [view.time_field, row_id_col], view=view.describe()
        )

    return config.for_each_batch(features_df, upsert_batch)
