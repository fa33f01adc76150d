"""P-value expressions for drift tests, intended for aggregated data with one row per test."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.expressions import bind

# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-9

# Enough terms for double precision in each series below.
_NUM_TERMS = 80


def normal_tail(z: Column) -> Column:
    """Return the two-sided tail probability of the standard normal distribution."""
    return _clamp_p_value(_erfc(F.abs(z) / math.sqrt(2)))


def kolmogorov_tail(x: Column) -> Column:
    """Return the upper tail of the limiting Kolmogorov distribution (1 in double precision for x < 0.15)."""
    alternating_sum = _aggregate_descending(
        F.lit(0.0), lambda acc, k: F.exp(F.pow(k * x, 2) * -2.0) - acc
    )
    return _clamp_p_value(F.when(x < 0.15, 1.0).otherwise(alternating_sum * 2.0))


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper tail probability of the chi-square distribution.

    For integer degrees of freedom this is a finite sum. Terms are computed in log space to avoid
    overflow and underflow with thousands of categories.
    """
    half_statistic = statistic / 2.0
    is_odd = dof % 2 == 1
    shape = F.when(is_odd, 0.5).otherwise(0.0)
    initial = F.struct(
        (
            F.when(is_odd, F.log(half_statistic) / 2.0 - math.lgamma(1.5)).otherwise(
                0.0
            )
            - half_statistic
        ).alias("log_term"),
        F.when(is_odd, _erfc(F.sqrt(half_statistic))).otherwise(0.0).alias("total"),
    )

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["log_term"]
        return F.struct(
            (log_term + F.log(half_statistic / (shape + k))).alias("log_term"),
            (acc["total"] + F.exp(log_term)).alias("total"),
        )

    indices = F.array_remove(F.sequence(F.lit(0), (dof / 2).cast("int")), 0)
    return _clamp_p_value(
        F.when(statistic <= 0, 1.0).otherwise(
            F.aggregate(indices, initial, add_term)["total"]
        )
    )


def _erfc(x: Column) -> Column:
    """Compute the complementary error function for x >= 0: a power series near 0, else a continued fraction."""
    x_squared = x * x
    density = F.exp(-x_squared) / math.sqrt(math.pi)
    series = _aggregate_descending(
        F.lit(1.0), lambda acc, k: acc * x_squared / (k + 0.5) + 1.0
    )
    continued_fraction = _aggregate_descending(x, lambda acc, k: x + k / 2.0 / acc)
    return F.when(x < 2, 1.0 - density * x * series * 2.0).otherwise(
        density / continued_fraction
    )


def _aggregate_descending(
    initial: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    return F.aggregate(F.sequence(F.lit(_NUM_TERMS), F.lit(1)), initial, merge)


def _clamp_p_value(p_value: Column) -> Column:
    return bind(
        p_value, lambda p: F.when(p < MIN_P_VALUE, 0.0).when(p > 1, 1.0).otherwise(p)
    )
