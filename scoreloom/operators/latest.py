"""Select the latest record per key, either overall or as of a series of snapshot dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.functions.expressions import literal
from scoreloom.functions.times import within


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to ``order_by``, with nulls sorting first.

    Partial aggregation leaves one row per key in each task before the shuffle, so a skewed key costs no more
    than any other.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return latest_df.select(*key_cols, "_row.*").select(*df.columns)


def get_latest_as_of_dates(
    df: DataFrame,
    key_col: str,
    event_time: str,
    tiebreaker: str,
    dates: Sequence[date],
    ttl: timedelta,
) -> DataFrame:
    """Return each key's latest record as of the start of every ``snapshot_date``, unless older than ``ttl``.

    The history is read once and never cross-joined with the dates. Each record is assigned to the first
    snapshot at or after its event time, and the latest one is carried forward until it is superseded.
    """
    snapshot_times = sorted({datetime.combine(day, time.min) for day in dates})
    if not snapshot_times:
        raise ValueError("at least one snapshot date is needed")
    snapshot_array = literal(snapshot_times, "array<timestamp_ntz>")
    event_ts = F.col(event_time)
    first_index = F.col("_first")
    eligible_df = df.filter(
        within(event_time, snapshot_times[0] - ttl, snapshot_times[-1])
        & F.col(key_col).isNotNull()
    )
    eligible_df = eligible_df.withColumn(
        "_first",
        F.size(F.filter(snapshot_array, lambda snapshot_ts: snapshot_ts < event_ts)),
    )
    next_index = F.lead(first_index, default=len(snapshot_times)).over(
        Window.partitionBy(key_col).orderBy(first_index)
    )
    return (
        get_latest_per_key(eligible_df, [key_col, "_first"], [event_time, tiebreaker])
        .withColumn("_span", next_index - first_index)
        .withColumn(
            "_moment",
            F.explode(F.slice(snapshot_array, first_index + 1, F.col("_span"))),
        )
        .filter(event_ts >= F.col("_moment") - F.lit(ttl))
        .select(F.col("_moment").cast("date").alias("snapshot_date"), *df.columns)
    )
