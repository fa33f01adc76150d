"""Exact-size random splits and samples that are deterministic given the keys and the seed."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from scoreloom.functions.draws import random_bits
from scoreloom.functions.expressions import literal
from scoreloom.operators.ranking import Ranking
from scoreloom.operators.sizing import is_small
from scoreloom.operators.slices import slice_random
from scoreloom.sources.schemas import record


def allocate_split_quotas(
    label_counts: Mapping[Any, int], test_fraction: float | Fraction
) -> dict[Any, int]:
    """Allocate ``ceil(test_fraction * n)`` rows across labels by largest remainder; ties go to the lower label."""
    total = sum(label_counts.values())
    test_size = math.ceil(Fraction(str(test_fraction)) * total)
    quotas = {
        label: test_size * count // total for label, count in label_counts.items()
    }
    labels_by_remainder = sorted(
        label_counts,
        key=lambda label: (-(test_size * label_counts[label] % total), label),
    )
    for label in labels_by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame, key_col: str, label_col: str, test_fraction: float, seed: int
) -> DataFrame:
    """Return the labelled rows with an ``is_test`` flag set on exactly each label's quota of rows.

    ``key_col`` must be unique. To avoid shuffling the input, the largest random value within each quota is
    computed first and used as a literal cutoff for every row.
    """
    df = df.filter(F.col(label_col).isNotNull())
    random_value = random_bits(key_col, seed, "split")
    return df.withColumn(
        "is_test",
        _is_sampled(
            df,
            key_col,
            F.col(label_col),
            random_value,
            lambda sizes: allocate_split_quotas(sizes, test_fraction),
        ),
    )


def sample_exact(df: DataFrame, key_col: str, sample_size: int, seed: int) -> DataFrame:
    """Sample exactly ``sample_size`` rows without replacement, or all if fewer. ``key_col`` must be unique."""
    random_value = random_bits(key_col, seed, "sample")
    if is_small(df):
        return df.orderBy(random_value, key_col).limit(sample_size)
    return df.filter(
        _is_sampled(
            df,
            key_col,
            F.lit(0),
            random_value,
            lambda sizes: {0: min(sample_size, sizes.get(0, 0))},
        )
    )


def stratified_sample(
    df: DataFrame, key_col: str, label_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample exactly ``sample_size`` labelled rows, or all if fewer, preserving label proportions."""

    def allocate_quotas(sizes: dict[Any, int]) -> dict[Any, int]:
        return allocate_split_quotas(
            sizes, Fraction(sample_size, max(sample_size, sum(sizes.values())))
        )

    return df.filter(
        _is_sampled(
            df,
            key_col,
            F.col(label_col),
            random_bits(key_col, seed, "stratified sample"),
            allocate_quotas,
        )
    )


def with_folds(
    df: DataFrame, key_col: str, label_col: str, n_folds: int, seed: int
) -> DataFrame:
    """Return labelled rows with a random 1-based ``fold_no``. Fold sizes differ by at most 1, overall and per label."""

    def compute_fold_boundaries(sizes: dict[Any, int]) -> dict[Any, list[int]]:
        boundaries, n_assigned = {}, 0
        for label, size in sorted(sizes.items()):
            # Continue the round-robin allocation from the previous label to keep the folds balanced.
            fold_sizes = [
                size // n_folds + ((fold - n_assigned) % n_folds < size % n_folds)
                for fold in range(n_folds)
            ]
            boundaries[label], n_assigned = (
                list(accumulate(fold_sizes)),
                n_assigned + size,
            )
        return boundaries

    df = df.filter(F.col(label_col).isNotNull())
    remaining_folds = _count_rank_cutoffs(
        df,
        key_col,
        F.col(label_col),
        random_bits(key_col, seed, "folds"),
        compute_fold_boundaries,
    )
    return df.withColumn("fold_no", n_folds + 1 - remaining_folds)


def _is_sampled(
    df: DataFrame,
    key_col: str,
    stratum: Column,
    random_value: Column,
    quotas_fn: Callable[[dict[Any, int]], dict[Any, int]],
) -> Column:
    """Return whether a row's random rank is within its stratum's quota. ``quotas_fn`` maps stratum sizes to quotas."""
    return (
        _count_rank_cutoffs(
            df,
            key_col,
            stratum,
            random_value,
            lambda sizes: {value: [quota] for value, quota in quotas_fn(sizes).items()},
        )
        > 0
    )


def _count_rank_cutoffs(
    df: DataFrame,
    key_col: str,
    stratum: Column,
    random_value: Column,
    ranks_fn: Callable[[dict[Any, int]], dict[Any, list[int]]],
) -> Column:
    """Count the cutoffs at or above a row's random rank in its stratum. ``ranks_fn`` maps stratum sizes to cutoffs."""
    draws_df = df.select(
        stratum.alias("_stratum"), random_value.alias("_draw"), key_col
    )
    ranking = Ranking(draws_df, "_stratum", ["_draw", key_col], slice_random)
    cutoff_rows = ranking.at(
        {
            value: list(filter(None, ranks))
            for value, ranks in ranks_fn(ranking.sizes).items()
        }
    )
    entries = [
        {"stratum": value, "limits": [row.asDict() for row in rows]}
        for value, rows in cutoff_rows.items()
    ]
    entry_type = record(
        stratum=draws_df.schema["_stratum"].dataType,
        limits=ArrayType(draws_df.drop("_stratum").schema),
    )
    cutoffs = F.try_element_at(
        F.map_from_entries(literal(entries, ArrayType(entry_type))), stratum
    )
    sort_key = F.struct(random_value.alias("_draw"), key_col)
    max_cutoffs = max(map(len, cutoff_rows.values()), default=0)
    return sum(
        (
            F.when(sort_key <= F.get(cutoffs, i), 1).otherwise(0)
            for i in range(max_cutoffs)
        ),
        F.lit(0),
    )
