"""Exact statistics that compare a baseline distribution with a current one.

Value counts for all columns are computed in one shuffle, and every statistic is derived from them.
Each comparison returns one row with:

- ``n_baseline`` and ``n_current``; ``n_values`` (distinct values across both datasets) and ``n_new``
  (distinct values missing from the baseline);
- ``jensen_shannon`` (the distance, natural log), ``chi_square`` and, for binary columns, the absolute ``z``;
- for numeric columns, also ``wasserstein`` (the area between the CDFs), ``ks`` (their maximum
  difference) and ``baseline_std``.

The statistics are null if either dataset is empty. Spark computes only those that are selected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.expressions import literal
from scoreloom.operators.cleaning import unpivot_category_values, unpivot_finite_values
from scoreloom.operators.periods import align_with_baseline
from scoreloom.operators.sizing import collect_at_most
from scoreloom.operators.totals import with_running_totals, with_group_aggregates
from scoreloom.sources.schemas import STRING, records_to_dataframe, record

# Lower bound on the baseline standard deviation used to normalize distances.
MIN_STDDEV = 0.001

# The aggregates below expect one row per value, with baseline and current counts b and c and dataset sizes
# b_total and c_total. Baseline-only values may be omitted; _ABSENT_SHARE is their proportion.
_P = "try_divide(b, b_total)"
_Q = "try_divide(c, c_total)"
_ABSENT_SHARE = "try_divide(max(b_total) - sum(b), max(b_total))"
_POOLED_SHARE = "try_divide(b + c, b_total + c_total)"
_EXPECTED_COUNT = "try_divide(1D * b * c_total, b_total)"
_SHARE_STATISTICS = {
    "jensen_shannon": f"""
        sqrt(greatest(0D, {_ABSENT_SHARE} * ln(2) + sum(
            if(b > 0, {_P} * ln(2 * {_P} / ({_P} + {_Q})), 0) + if(c > 0, {_Q} * ln(2 * {_Q} / ({_P} + {_Q})), 0)
        )) / 2)""",
    "chi_square": f"coalesce(sum(try_divide(pow(c - {_EXPECTED_COUNT}, 2), {_EXPECTED_COUNT})), 0) + {_ABSENT_SHARE} * max(c_total)",
    "z": f"""
        coalesce(max(try_divide(
            abs({_P} - {_Q}), sqrt({_POOLED_SHARE} * (1 - {_POOLED_SHARE}) * (try_divide(1, b_total) + try_divide(1, c_total)))
        )), 0)""",
}
# Rows for numeric columns also include the gap between the CDFs and the area between them up to the next value.
_ORDER_STATISTICS = {"ks": "max(gap)", "wasserstein": "greatest(0D, sum(area))"}


def union_baseline_and_current(
    baseline: DataFrame, current: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Union the selected columns of both DataFrames, flagging baseline rows with ``_old``."""
    baseline_df = baseline.select(*columns)
    current_df = current.select(*columns)
    return baseline_df.withColumn("_old", F.lit(True)).unionByName(
        current_df.withColumn("_old", F.lit(False))
    )


def compare_categories(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare the proportions of each column's non-null values, returning one row per ``column_name``."""
    counts = _count_values_by_side(
        unpivot_category_values(
            union_baseline_and_current(baseline, current, columns), columns, ["_old"]
        ),
        columns,
        [],
    )
    counts = with_group_aggregates(
        counts, ["column_name"], {"b_total": F.sum("b"), "c_total": F.sum("c")}
    )
    return counts.groupBy("column_name").agg(
        *_build_statistic_columns(_SHARE_STATISTICS), F.count("value").alias("n_values")
    )


def compare_numbers(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare each column's finite values, returning one row per ``column_name`` and optional ``by`` group.

    The result also includes ``baseline_mean`` and ``current_mean``.
    """
    keys = [*by, "column_name"]
    values = unpivot_finite_values(
        union_baseline_and_current(baseline, current, [*by, *columns]),
        columns,
        [*by, "_old"],
    )
    counts = _count_values_by_side(values, columns, by).withColumn(
        "mass", F.expr("coalesce(value * b, 0)")
    )
    cumulative_df = with_running_totals(counts, keys, "value", ["b", "c", "mass"])
    variance = "try_divide(sum(if(b > 0, b * pow(value - mass_total / b_total, 2), 0)), max(b_total))"
    return (
        cumulative_df.withColumn(
            "gap",
            F.expr("abs(try_divide(b_upto, b_total) - try_divide(c_upto, c_total))"),
        )
        .withColumn("area", F.expr("gap * (next_value - value)"))
        .groupBy(*keys)
        .agg(
            *_build_statistic_columns(_SHARE_STATISTICS | _ORDER_STATISTICS),
            F.count("value").alias("n_values"),
            F.expr(f"sqrt({variance}) AS baseline_std"),
            F.expr("try_divide(sum(mass), max(b_total)) AS baseline_mean"),
            F.expr("try_divide(sum(value * c), max(c_total)) AS current_mean"),
        )
    )


def compare_periods(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    period_col: str,
    resolution: float | None = None,
) -> DataFrame:
    """Compare each period of the current data with a single baseline.

    Returns one row per period and ``column_name`` with finite values in both datasets. The baseline is not
    replicated per period, so the cost scales with the combined size of the inputs.

    If ``resolution`` is set, values are first quantized to a grid with that spacing, in baseline standard
    deviations, which widens proportionally in the tails. This reduces both inputs to a few thousand counts
    before any shuffle. The error in the scaled Wasserstein distance is at most
    ``resolution * (1.42 + distance / 2)``.
    """
    baseline_values = unpivot_finite_values(baseline, columns)
    current_values = unpivot_finite_values(
        current.dropna(subset=[period_col]), columns, [period_col]
    )
    moments = _compute_moments(baseline_values, len(columns))
    value = (
        F.col("value") if resolution is None else _quantize_value(moments, resolution)
    )
    values = current_values.filter(moments.isNotNull()).unionByName(
        baseline_values, allowMissingColumns=True
    )
    by_value = values.groupBy(
        "column_name", F.col(period_col).alias("period"), value.alias("value")
    )
    return (
        align_with_baseline(by_value.agg(F.count("*").alias("n")))
        .groupBy(F.col("period").alias(period_col), "column_name")
        .agg(
            *_build_statistic_columns(_SHARE_STATISTICS | _ORDER_STATISTICS),
            F.expr("sum(baseline_values) + count_if(b = 0 AND c > 0) AS n_values"),
        )
        .withColumn("baseline_std", moments["std"])
    )


def scaled_wasserstein() -> Column:
    """Return the Wasserstein distance in units of the baseline standard deviation."""
    return F.col("wasserstein") / F.greatest("baseline_std", F.lit(MIN_STDDEV))


def _compute_moments(values: DataFrame, n_columns: int) -> Column:
    """Return a literal map lookup of ``mean`` and ``std`` by ``column_name``; null for empty columns."""
    moments = values.groupBy("column_name").agg(F.avg("value"), F.stddev_pop("value"))
    moments_by_column = {
        name: {"mean": mean, "std": std}
        for name, mean, std in collect_at_most(moments, n_columns, "columns")
    }
    return F.try_element_at(
        literal(moments_by_column, "map<string, struct<mean: double, std: double>>"),
        F.col("column_name"),
    )


def _quantize_value(moments: Column, resolution: float) -> Column:
    mean = moments["mean"]
    scale = F.greatest(moments["std"], F.lit(MIN_STDDEV))
    z_score = (F.col("value") - mean) / scale
    bin_index = F.rint(F.asinh(F.abs(z_score)) / resolution)
    return mean + scale * F.signum(z_score) * F.sinh(bin_index * resolution)


def _count_values_by_side(
    values: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count each value in both datasets. Without ``by``, a null placeholder row preserves empty columns."""
    if not by:
        placeholder_df = records_to_dataframe(
            values.sparkSession,
            [{"column_name": name} for name in columns],
            record(column_name=STRING),
        )
        values = values.unionByName(placeholder_df, allowMissingColumns=True)
    return values.groupBy(*by, "column_name", "value").agg(
        F.expr("count_if(_old) AS b"), F.expr("count_if(NOT _old) AS c")
    )


def _build_statistic_columns(formulas: dict[str, str]) -> list[Column]:
    count_exprs = [
        "max(b_total) AS n_baseline",
        "max(c_total) AS n_current",
        "count_if(b = 0 AND c > 0) AS n_new",
    ]
    statistic_exprs = [
        f"if(max(b_total) > 0 AND max(c_total) > 0, {sql}, NULL) AS {name}"
        for name, sql in formulas.items()
    ]
    return [F.expr(sql) for sql in count_exprs + statistic_exprs]
