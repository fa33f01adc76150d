"""Running totals and per-group aggregates that scale to groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.operators.joins import lookup_join
from scoreloom.operators.sizing import is_small, materialize_if_large
from scoreloom.operators.slices import SLICE, slice_groups
from scoreloom.sources.scratch import materialize_to_scratch

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    weight_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add running totals ordered by ``order_col``, which must be unique per group, as in a table of value counts.

    For each weight column this adds ``<weight>_upto``, the cumulative sum including the current row, and
    ``<weight>_total``. It also adds ``next_<order_col>``, which is null on a group's last row.
    """
    direction, first_value_agg = (F.desc, F.max) if descending else (F.asc, F.min)
    next_col = f"next_{order_col}"
    slices = slice_groups(materialize_if_large(df), by, [order_col])

    slice_window = slices.window.orderBy(direction(order_col))
    slice_exprs = {next_col: F.lead(order_col).over(slice_window)}
    for weight_col in weight_cols:
        slice_exprs[f"{weight_col}_upto"] = F.sum(weight_col).over(
            slice_window.rowsBetween(_FIRST, 0)
        )
        slice_exprs[f"{weight_col}_total"] = F.sum(weight_col).over(
            slice_window.rowsBetween(_FIRST, _LAST)
        )
    totals_df = slices.rows.withColumns(slice_exprs)
    if not slices.cut_groups:
        return totals_df.drop(SLICE)

    group_window = Window.partitionBy(*by).orderBy(direction(SLICE))
    cross_slice_exprs = {"_next": F.lead(order_col).over(group_window)}
    adjusted_exprs = {next_col: F.coalesce(next_col, "_next")}
    for weight_col in weight_cols:
        offset_col = f"_{weight_col}_before"
        total_col = f"_{weight_col}_total"
        running_total = F.col(f"{weight_col}_upto")
        cross_slice_exprs[offset_col] = F.sum(weight_col).over(
            group_window.rowsBetween(_FIRST, -1)
        )
        cross_slice_exprs[total_col] = F.sum(weight_col).over(
            group_window.rowsBetween(_FIRST, _LAST)
        )
        adjusted_exprs[f"{weight_col}_upto"] = F.coalesce(
            running_total + F.col(offset_col), running_total
        )
        adjusted_exprs[f"{weight_col}_total"] = F.coalesce(
            total_col, f"{weight_col}_total"
        )
    summary_df = slices.summarize(
        first_value_agg(order_col).alias(order_col),
        *(F.sum(name).alias(name) for name in weight_cols),
    )
    summary_df = summary_df.withColumns(cross_slice_exprs).drop(order_col, *weight_cols)
    return (
        slices.attach(totals_df, summary_df)
        .withColumns(adjusted_exprs)
        .drop(SLICE, *cross_slice_exprs)
    )


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add simple per-group aggregates to each row. Null group keys are treated like any other value.

    Small inputs use a window function. Large inputs are aggregated and joined back on the group key.
    """
    df = materialize_if_large(df)
    if is_small(df):
        group_window = Window.partitionBy(*by)
        return df.withColumns(
            {
                name: aggregate.over(group_window)
                for name, aggregate in aggregates.items()
            }
        )
    keyed_df = df.withColumn("_group", F.struct(*by))
    aggregated_df = keyed_df.groupBy("_group").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return lookup_join(
        keyed_df, materialize_to_scratch(aggregated_df), ["_group"]
    ).drop("_group")


def with_group_ranges(
    df: DataFrame, by: Sequence[str], value_exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each named expression with its per-group range (max minus min), ignoring nulls."""
    min_max_exprs = {}
    for name, expr in value_exprs.items():
        min_max_exprs |= {f"_{name}_max": F.max(expr), f"_{name}_min": F.min(expr)}
    range_exprs = {
        name: F.col(f"_{name}_max") - F.col(f"_{name}_min") for name in value_exprs
    }
    return (
        with_group_aggregates(df, by, min_max_exprs)
        .withColumns(range_exprs)
        .drop(*min_max_exprs)
    )
