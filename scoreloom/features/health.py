"""Feature store health checks: point-in-time feature coverage and online/offline consistency."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.features.store import FULL_LOAD_LOOKBACK
from scoreloom.features.view import FeatureView
from scoreloom.functions.times import timestamp_ntz_literal
from scoreloom.operators.joins import as_of_join, lookup_join
from scoreloom.operators.latest import get_latest_per_key
from scoreloom.operators.sizing import materialize_if_large


def compute_feature_coverage(
    view: FeatureView,
    entities: DataFrame,
    time_col: str,
    history: DataFrame,
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute point-in-time feature coverage for each group of entity rows.

    Each row counts toward one of ``n_live`` (features within the TTL), ``n_expired`` (features past the TTL),
    ``n_future_only`` or ``n_no_history``. ``n_leaking`` counts rows that have later features, which would cause
    data leakage if training used the latest values.
    """
    timestamps_df = history.select(view.key, view.time_field)
    latest_df = timestamps_df.groupBy(view.key).agg(
        F.max(view.time_field).alias("_newest")
    )
    joined_df = as_of_join(
        materialize_if_large(lookup_join(entities, latest_df, [view.key])),
        timestamps_df,
        view.key,
        time_col,
        view.time_field,
    )
    matched_ts = F.col(view.time_field)
    latest_ts = F.col("_newest")
    ttl_cutoff = F.col(time_col) - F.lit(view.lifetime)
    return joined_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.count_if(matched_ts >= ttl_cutoff).alias("n_live"),
        F.count_if(matched_ts < ttl_cutoff).alias("n_expired"),
        F.count_if(matched_ts.isNull() & latest_ts.isNotNull()).alias("n_future_only"),
        F.count_if(latest_ts.isNull()).alias("n_no_history"),
        F.count_if(latest_ts > F.col(time_col)).alias("n_leaking"),
        (F.count_if(matched_ts >= ttl_cutoff) / F.count("*")).alias("live_share"),
    )


def check_online_offline_consistency(
    view: FeatureView,
    store: DataFrame,
    history: DataFrame,
    row_id: str,
    as_of: datetime,
) -> DataFrame:
    """Compare each entity's online row with the row a full load of the offline history would produce.

    ``status`` is the first match among ``only_online``, ``only_offline``, ``stale``, ``ahead``,
    ``differs`` and ``equal``. ``n_differing`` counts mismatched stored fields, and ``expired`` flags online rows
    that are past their TTL.
    """
    fields = [name for name in view.fields.names if name not in view.derived]
    eligible_df = view.scan(history, as_of - FULL_LOAD_LOOKBACK, as_of, row_id).drop(
        *view.derived
    )

    def prepare_join_side(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            view.key,
            F.col(view.time_field).alias(f"{name}_at"),
            F.struct(*fields).alias(name),
        )

    offline_df = get_latest_per_key(eligible_df, [view.key], [view.time_field, row_id])
    joined_df = prepare_join_side(view.project(store), "online").join(
        prepare_join_side(offline_df, "offline"), view.key, "full"
    )
    diff_count_sql = " + ".join(
        f"CAST(NOT online.`{name}` <=> offline.`{name}` AS int)" for name in fields
    )
    online_at = F.col("online_at")
    offline_at = F.col("offline_at")
    status = (
        F.when(F.col("offline").isNull(), "only_online")
        .when(F.col("online").isNull(), "only_offline")
        .when(online_at < offline_at, "stale")
        .when(online_at > offline_at, "ahead")
        .when(F.col("n_differing") > 0, "differs")
        .otherwise("equal")
    )
    return joined_df.withColumn(
        "n_differing",
        F.expr(f"if(online IS NULL OR offline IS NULL, NULL, {diff_count_sql})"),
    ).select(
        view.key,
        status.alias("status"),
        online_at,
        offline_at,
        "n_differing",
        F.coalesce(
            online_at < timestamp_ntz_literal(as_of - view.lifetime), F.lit(False)
        ).alias("expired"),
    )
