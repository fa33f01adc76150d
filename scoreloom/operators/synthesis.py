"""Seeded synthetic data generation from column specifications, and seeded perturbation of real data."""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.draws import normal, uniform
from scoreloom.functions.numeric import clip

_ROWS_PER_TASK = 5_000_000


class Distribution(Protocol):
    """A distribution from which a column's values are sampled."""

    def draw(self, key_col: str, seed: int, col_name: str) -> Column:
        """Return an expression that samples a value for ``col_name`` from the row's key and the seed."""


@dataclass(frozen=True)
class UniformInteger:
    """A uniform distribution over the integers from ``low`` to ``high``, inclusive."""

    low: int
    high: int

    def draw(self, key_col: str, seed: int, col_name: str) -> Column:
        return (
            F.floor(uniform(key_col, seed, col_name) * (self.high - self.low + 1))
            + self.low
        )


@dataclass(frozen=True)
class Categories:
    """A categorical distribution. ``shares`` maps values to probabilities, which must sum to 1."""

    shares: Mapping[Any, float]

    def __post_init__(self) -> None:
        if not math.isclose(sum(self.shares.values()), 1.0):
            raise ValueError("the shares must add up to 1")

    def draw(self, key_col: str, seed: int, col_name: str) -> Column:
        random_value = uniform(key_col, seed, col_name)
        cumulative_probs = list(itertools.accumulate(self.shares.values()))[:-1]
        category_index = sum(
            ((random_value >= bound).cast("int") for bound in cumulative_probs),
            F.lit(0),
        )
        return F.lit(list(self.shares))[category_index]


@dataclass(frozen=True)
class ClippedNormal:
    """A normal distribution with values clipped to ``[low, high]``."""

    mean: float
    deviation: float
    low: float = -math.inf
    high: float = math.inf

    def draw(self, key_col: str, seed: int, col_name: str) -> Column:
        return clip(
            normal(key_col, seed, col_name) * self.deviation + self.mean,
            self.low,
            self.high,
        )


def synthesize(
    spark: SparkSession,
    n_rows: int,
    key_col: str,
    column_specs: Mapping[str, Distribution],
    seed: int,
) -> DataFrame:
    """Generate a DataFrame with keys 1 to ``n_rows`` and independently sampled columns."""
    n_partitions = max(spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_TASK)
    keys_df = spark.range(1, n_rows + 1, numPartitions=n_partitions).toDF(key_col)
    return keys_df.withColumns(
        {
            col_name: spec.draw(key_col, seed, col_name)
            for col_name, spec in column_specs.items()
        }
    )


@dataclass(frozen=True)
class Shift:
    """A column perturbation: ``value * scale + offset``, plus Gaussian noise, clipped to ``[low, high]``."""

    scale: float = 1.0
    offset: float = 0.0
    noise: float = 0.0
    low: float = -math.inf
    high: float = math.inf


def shift_columns(
    df: DataFrame,
    shifts: Mapping[str, Shift],
    key_col: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Cast the columns to double and apply their shifts. Noise is derived from ``key_col`` and skipped without it."""
    shifted_cols = {}
    for col_name, shift in shifts.items():
        value = F.col(col_name).cast("double") * shift.scale + shift.offset
        if key_col is not None and shift.noise:
            value = value + normal(key_col, seed, col_name) * shift.noise
        shifted_cols[col_name] = clip(value, shift.low, shift.high)
    return df.withColumns(shifted_cols)
