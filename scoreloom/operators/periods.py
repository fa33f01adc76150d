"""Align the distributions of multiple periods with one baseline, without replicating it per period.

The area between two CDFs over a value range is unchanged when values outside the range are clipped to its
bounds. Each slice of a column's values can therefore be compared independently, given every period's counts
below and above it, and the per-slice areas sum to the total.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.operators.sizing import materialize_if_large
from scoreloom.operators.slices import SLICE, Slices, slice_groups
from scoreloom.session import register_pickle_by_value
from scoreloom.sources.schemas import BIGINT, DOUBLE, STRING, record
from scoreloom.sources.scratch import materialize_to_scratch

register_pickle_by_value(__name__)


def align_with_baseline(counts: DataFrame) -> DataFrame:
    """Align each period's value counts with the baseline.

    Expects a count ``n`` per ``column_name``, ``period`` and ``value``; baseline rows have a null period.

    Returns one row per period and value, with the counts ``b`` and ``c``, both totals, the larger ``gap``
    between the CDFs just before and at the value, and the ``area`` between them up to the period's next
    value. A period's ``baseline_values`` sum to the baseline's distinct value count.
    """
    slices = slice_groups(materialize_if_large(counts), ["column_name"], ["value"])
    sliced_df = slices.rows.withColumn("inside", F.lit(True))
    if slices.cut_groups:
        sliced_df = sliced_df.unionByName(_compute_boundary_counts(slices))
    schema = record(
        period=counts.schema["period"].dataType,
        column_name=STRING,
        **dict.fromkeys(["b", "c", "b_total", "c_total", "baseline_values"], BIGINT),
        gap=DOUBLE,
        area=DOUBLE,
    )
    return sliced_df.groupBy("column_name", SLICE).applyInArrow(_align_slice, schema)


def _compute_boundary_counts(slices: Slices) -> DataFrame:
    """Return the counts below and above each slice, placed at its bounds, for every period and the baseline."""
    slice_counts = materialize_to_scratch(
        slices.summarize(
            F.sum("n").alias("n"), F.min("value").alias("low"), per=["period"]
        )
    )
    bounds = slice_counts.groupBy("column_name", SLICE).agg(F.min("low").alias("low"))
    bounds = bounds.withColumn(
        "high", F.lead("low").over(Window.partitionBy("column_name").orderBy(SLICE))
    )

    # This join pairs every period with each slice of its column; the number of slices is bounded.
    period_slices = bounds.join(
        slice_counts.select("column_name", "period").distinct(), "column_name"
    )
    preceding_window = Window.partitionBy("column_name", "period").rangeBetween(
        Window.unboundedPreceding, -1
    )
    count_below, count_above = (
        F.sum("n").over(preceding_window.orderBy(sort_order(SLICE)))
        for sort_order in (F.asc, F.desc)
    )
    return (
        period_slices.unionByName(slice_counts.drop("low"), allowMissingColumns=True)
        .withColumns({"below": count_below, "above": count_above})
        .select(
            "column_name",
            "period",
            SLICE,
            F.expr("stack(2, low, below, high, above) AS (value, n)"),
        )
        .dropna(subset=["value", "n"])
        .withColumn("inside", F.lit(False))
    )


class _EmpiricalCdf:
    """Empirical CDF built from ascending values and their counts, starting at ``lower_bound``."""

    def __init__(self, rows: pa.Table, lower_bound: float):
        self.knots = np.r_[lower_bound, rows["value"].to_numpy()]
        counts = np.r_[0, rows["n"].to_numpy()]
        self.own_counts = counts * np.r_[False, rows["inside"].to_numpy()]
        self.total = counts.sum()
        self.shares = np.cumsum(counts) / self.total
        # Subtract a unit step at the median so both tails are 0, avoiding precision loss from extreme outliers.
        self._median = self.knots[np.searchsorted(self.shares, 0.5)]
        self._rest = self.shares - (self.knots >= self._median)
        self._under_rest = np.r_[0.0, np.cumsum(self._rest[:-1] * np.diff(self.knots))]

    def last_knot(self, x: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.knots, x, side="right") - 1

    def area_to(
        self, level: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return the area between the CDF and ``level`` from ``start`` to ``end``; they cross at most once."""

        def antiderivative(x: np.ndarray) -> np.ndarray:
            knot = self.last_knot(x)
            step_integral = ((x >= self._median) - level) * (x - self._median)
            return (
                self._under_rest[knot]
                + self._rest[knot] * (x - self.knots[knot])
                + step_integral
            )

        crossing = np.clip(self.knots[np.searchsorted(self.shares, level)], start, end)
        return (
            antiderivative(start) + antiderivative(end) - 2 * antiderivative(crossing)
        )


def _align_slice(table: pa.Table) -> pa.Table:
    table = table.sort_by(
        [("period", "ascending"), ("value", "ascending"), ("inside", "ascending")]
    )
    values = table["value"].to_numpy()
    n_current = table.num_rows - table["period"].null_count
    current = table.slice(0, n_current)
    baseline = _EmpiricalCdf(table.slice(n_current), values.min())

    value, count, in_slice = (
        current[name].to_numpy() for name in ("value", "n", "inside")
    )
    period = current["period"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_first = np.diff(period, prepend=-1) != 0
    is_last = np.diff(period, append=-1) != 0
    cumulative_count = np.cumsum(count)
    cumulative_count -= (cumulative_count - count)[is_first][period]
    total = cumulative_count[is_last][period]

    # A period's CDF is 0 before its first value and constant between consecutive values.
    area = baseline.area_to(
        cumulative_count / total,
        value,
        np.where(is_last, values.max(), np.roll(value, -1)),
    )
    area[is_first] += baseline.area_to(np.zeros(1), baseline.knots[:1], value[is_first])

    knot = baseline.last_knot(value)
    baseline_count = baseline.own_counts[knot] * (
        in_slice & (baseline.knots[knot] == value)
    )
    gap_at = baseline.shares[knot] - cumulative_count / total
    gap_before = gap_at - baseline_count / baseline.total + count / total
    return pa.table(
        {
            "period": current["period"],
            "column_name": current["column_name"],
            "b": baseline_count,
            "c": count * in_slice,
            "b_total": np.full(n_current, baseline.total),
            "c_total": total,
            "baseline_values": is_first * np.count_nonzero(baseline.own_counts),
            "gap": np.maximum(np.abs(gap_at), np.abs(gap_before)) * in_slice,
            "area": area,
        }
    )
