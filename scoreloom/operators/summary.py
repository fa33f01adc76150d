"""Summary statistics and column profiles, each computed in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numeric import finite_or_null

# Sketch sizes: rank error is at most 0.1% of the row count, and distinct count error is about 0.8%.
QUANTILE_ACCURACY = 1000
DISTINCT_SKETCH_BITS = 14


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column: type, missing counts, and min, max, mean and stddev of finite values."""
    dtypes = dict(df.dtypes)
    n_rows = F.count("*")
    column_stats = []
    for name in columns:
        finite_value = finite_or_null(F.col(name).cast("double"))
        column_stats.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(dtypes[name]).alias("data_type"),
                n_rows.alias("n_rows"),
                (n_rows - F.count(name)).alias("n_null"),
                (F.count(name) - F.count(finite_value)).alias("n_nonfinite"),
                F.min(finite_value).alias("min_value"),
                F.max(finite_value).alias("max_value"),
                F.avg(finite_value).alias("mean_value"),
                F.stddev_pop(finite_value).alias("std_value"),
            )
        )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def compute_label_rates(df: DataFrame, by: Sequence[str], label_col: str) -> DataFrame:
    """Compute ``n_rows``, ``n_labelled`` and the mean label as ``rate`` per group, or overall if ``by`` is empty."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.count(label_col).alias("n_labelled"),
        F.avg(label_col).alias("rate"),
    )


def sketch_columns(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Profile finite values per group and column: exact count and range, approximate distinct count and quantiles.

    Fixed-size sketches are merged instead of raw values, so the shuffle size does not grow with the row count.
    """
    finite_df = df.select(
        *by, *((finite_or_null(F.col(name)) + 0.0).alias(name) for name in columns)
    )
    probabilities = F.lit([0.05, 0.5, 0.95])
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_values"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(
                    F.when(F.col(name).isNotNull(), F.xxhash64(name)),
                    DISTINCT_SKETCH_BITS,
                )
            ).alias("n_distinct"),
            F.percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        for name in columns
    ]
    quantiles = F.col("quantiles")
    return (
        finite_df.groupBy(*by)
        .agg(F.array(*sketches).alias("columns"))
        .select(*by, F.inline("columns"))
        .filter("n_values > 0")
        .withColumns({"p05": quantiles[0], "p50": quantiles[1], "p95": quantiles[2]})
        .drop("quantiles")
    )
