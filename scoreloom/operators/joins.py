"""Skew-aware joins that keep every left row exactly once and distribute hot keys across tasks.

Both joins sample large inputs first. Pass a table scan, or call ``materialize_if_large`` on an input
that is expensive to recompute.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.operators.sizing import get_broadcast_threshold, estimate_input_bytes
from scoreloom.operators.slices import (
    SLICE,
    Slices,
    find_skewed_groups,
    in_groups,
    slice_groups,
)
from scoreloom.sources.scratch import materialize_to_scratch

# On equal timestamps, history rows are processed before left rows. The last column distributes rows that
# share a timestamp across slices.
_TIMELINE_ORDER = ("_time", "_side", "_tie", "_spread")

# Size of a key hash in bytes, doubled to allow for error in the approximate distinct count.
_HASH_BYTES = 16


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], costly: bool = False
) -> DataFrame:
    """Left-join a lookup table that has one row per key. Null or unmatched keys get nulls.

    A small lookup table is broadcast. If ``df`` has few distinct keys, their hashes are broadcast instead, so
    a large lookup table is scanned but not shuffled. Set ``costly`` when the lookup columns are expensive to
    compute, to pre-filter the table to the requested keys regardless of their number. Skewed keys, including
    null, are salted with a row hash, and only their lookup rows are replicated.
    """
    join_keys, broadcast_threshold = list(join_keys), get_broadcast_threshold(
        df.sparkSession
    )
    output_cols = [
        *df.columns,
        *(name for name in lookup_df.columns if name not in join_keys),
    ]
    if estimate_input_bytes(lookup_df) <= broadcast_threshold:
        return df.join(F.broadcast(lookup_df), join_keys, "left").select(*output_cols)

    df = df.withColumn(
        "_hash",
        F.xxhash64(
            *(
                F.col(name).try_cast(lookup_df.schema[name].dataType)
                for name in join_keys
            )
        ),
    )
    lookup_df = lookup_df.withColumn("_hash", F.xxhash64(*join_keys))
    n_rows, n_keys = df.agg(F.count("*"), F.approx_count_distinct("_hash")).first()
    key_hashes = df.select("_hash").distinct()
    can_broadcast_keys = n_keys * _HASH_BYTES <= broadcast_threshold
    if can_broadcast_keys or costly:
        # Unlike a semi join, a subquery is pushed down to the scan, below any scoring or merging of the table.
        lookup_df = lookup_df.filter(
            F.col("_hash").isin(
                F.broadcast(key_hashes) if can_broadcast_keys else key_hashes
            )
        )
    if skewed_groups := find_skewed_groups(df, ["_hash"], n_rows):
        n_salts = _num_salts(skewed_groups)
        df = df.withColumn("_salt", F.pmod(_row_hash(df), n_salts).cast("int"))
        lookup_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        join_keys = [*join_keys, "_salt"]
    return df.join(lookup_df, join_keys, "left").select(*output_cols)


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    join_key: str,
    as_of_col: str,
    event_time: str,
    tiebreaker: str | None = None,
    within: timedelta | None = None,
    forward: bool = False,
    event_date: str | None = None,
) -> DataFrame:
    """Join each row to the latest history record for its key at or before ``as_of_col``.

    Ties go to the highest ``tiebreaker``. With ``forward``, the earliest record at or after ``as_of_col`` is
    used, and ties go to the lowest. Matches outside the ``within`` tolerance are discarded. Unmatched rows,
    and rows with a null key or timestamp, get nulls. With ``within``, only the relevant time range of the
    history is read, and passing a partition column as ``event_date`` enables partition pruning.

    Both sides are unioned into one timeline and shuffled once, which avoids a many-to-many join. A skewed
    key's timeline is split into slices, each seeded with the match in effect at its start.
    """
    history_cols = [
        name for name in history_df.columns if name not in (join_key, event_date)
    ]
    if conflicting_cols := sorted(set(history_cols) & set(df.columns)):
        raise ValueError(
            f"both sides of the join have the columns {', '.join(conflicting_cols)}"
        )
    if within is not None:
        history_df = _prune_history(
            history_df, df.select(as_of_col), event_time, event_date, within, forward
        )
    left_df = df.withColumns(
        {
            "_time": F.col(as_of_col),
            "_side": F.lit(0 if forward else 1),
            "_spread": _row_hash(df),
        }
    )
    events_df = history_df.filter(
        F.col(join_key).isNotNull() & F.col(event_time).isNotNull()
    ).select(
        join_key,
        F.col(event_time).alias("_time"),
        F.lit(1 if forward else 0).alias("_side"),
        (F.col(tiebreaker) if tiebreaker else F.lit(0)).alias("_tie"),
        F.struct(*history_cols).alias("_event"),
    )

    def build_timeline(right_df: DataFrame) -> Slices:
        return slice_groups(
            left_df.unionByName(right_df, allowMissingColumns=True),
            [join_key],
            _TIMELINE_ORDER,
        )

    slices = build_timeline(events_df)
    if slices.has_hot_row:
        # Duplicate rows cannot be split across slices. Deduplicating is only worth a shuffle when they cause skew.
        slices = build_timeline(
            materialize_to_scratch(
                events_df.dropDuplicates([join_key, "_time", "_tie"])
            )
        )

    as_of_time = F.col(as_of_col)
    matched_at = F.col("_match")[event_time]
    is_valid_match = as_of_time.isNotNull()
    if within is not None:
        is_valid_match = (
            matched_at <= as_of_time + F.lit(within)
            if forward
            else matched_at >= as_of_time - F.lit(within)
        )
    return (
        _forward_fill_event(slices, forward)
        .filter(F.col("_event").isNull())
        .withColumn("_match", F.when(is_valid_match, F.col("_match")))
        .select(*df.columns, "_match.*")
    )


def _num_salts(skewed_groups: Mapping[int, int]) -> Column:
    """Return the number of salts for a row's key: its slice count rounded up to a power of two."""
    groups_by_salt_count = defaultdict(list)
    for group, n_slices in skewed_groups.items():
        groups_by_salt_count[1 << (n_slices - 1).bit_length()].append(group)
    return F.coalesce(
        *(
            F.when(in_groups(["_hash"], groups), n_salts)
            for n_salts, groups in groups_by_salt_count.items()
        ),
        F.lit(1),
    )


def _prune_history(
    history_df: DataFrame,
    timestamps_df: DataFrame,
    event_time: str,
    event_date: str | None,
    within: timedelta,
    forward: bool,
) -> DataFrame:
    """Filter history to the time range that can match, padded by a day on each side to cover all time zones."""
    (time_field,), padding = timestamps_df.schema, timedelta(days=1)
    bounds = timestamps_df.agg(
        F.min(time_field.name).cast("string"), F.max(time_field.name).cast("string")
    ).first()
    start = F.lit(bounds[0]).cast(time_field.dataType) - F.lit(
        padding if forward else padding + within
    )
    end = F.lit(bounds[1]).cast(time_field.dataType) + F.lit(
        padding + within if forward else padding
    )
    if event_date:
        history_df = history_df.filter(
            F.col(event_date).between(start.cast("date"), end.cast("date"))
        )
    return history_df.filter(F.col(event_time).between(start, end))


def _row_hash(df: DataFrame) -> Column:
    """Return a row hash that is stable across task retries. Skips map columns, which Spark cannot hash."""
    return F.xxhash64(
        *(name for name, data_type in df.dtypes if "map<" not in data_type)
    )


def _forward_fill_event(slices: Slices, descending: bool) -> DataFrame:
    """Add ``_match`` by forward-filling ``_event`` along each timeline in the given sort direction."""
    sort_order, last_by = (F.desc, F.min_by) if descending else (F.asc, F.max_by)
    timeline = slices.rows
    if slices.cut_groups:
        event_slices = replace(
            slices, rows=timeline.filter(F.col("_event").isNotNull())
        )
        last_event = last_by(
            F.struct(*_TIMELINE_ORDER, "_event"), F.struct("_time", "_tie")
        ).alias("_last")
        # A carried-over event keeps its timestamp, so it sorts first in subsequent slices.
        carryover_df = slices.hand_on(
            event_slices.summarize(last_event), descending
        ).select(*slices.by, SLICE, "_last.*")
        timeline = timeline.unionByName(
            materialize_to_scratch(carryover_df), allowMissingColumns=True
        )
    fill_window = slices.window.orderBy(*map(sort_order, _TIMELINE_ORDER)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return timeline.withColumn(
        "_match", F.last("_event", ignorenulls=True).over(fill_window)
    )
