"""Null- and NaN-safe numeric column expressions.

Spark orders NaN above every number and skips nulls in ``least`` and ``greatest``, so the built-ins
can turn missing values into valid ones. These expressions preserve missing values.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.expressions import literal


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinity, and true otherwise. Never returns null."""
    value = F.col(value) if isinstance(value, str) else value
    return value.isNotNull() & (F.abs(value.cast("double")) < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null."""
    return F.when(F.abs(value.cast("double")) < math.inf, value)


def is_outside(value: Column, low: float, high: float) -> Column:
    """Check whether the value is strictly outside the bounds. Returns false for null and NaN."""
    return value.isNotNull() & ~F.isnan(value) & ~value.between(low, high)


def clip(value: Column, low: float = -math.inf, high: float = math.inf) -> Column:
    """Clamp the value to the bounds as a double, preserving null and NaN."""
    clamped = F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))
    return F.when(value.isNull() | F.isnan(value), value).otherwise(clamped)


def round_half_even(value: Column, places: int = 0) -> Column:
    """Round half to even at ``places`` decimal places, using double arithmetic.

    Scales, rounds and scales back to match NumPy. Adding zero normalizes ``-0.0`` to ``0.0``.
    """
    scale = 10.0**places
    return F.rint(value * scale) / scale + 0.0


def round_to_whole(value: Column) -> Column:
    """Round half to even and cast to bigint, returning null if the result is not representable."""
    return F.rint(value).try_cast("long")


def ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the rounded quotient, or null if it is not finite."""
    return finite_or_null(round_half_even(F.try_divide(numerator, denominator), places))


def bucketize(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the right-closed bin ``(edges[i], edges[i + 1]]`` containing the value, or null."""
    if len(edges) != len(labels) + 1 or any(
        low >= high for low, high in zip(edges, edges[1:])
    ):
        raise ValueError("edges must rise strictly and number one more than the labels")
    bucket = F.when(value <= edges[0], F.lit(None).cast("string"))
    for edge, label in zip(edges[1:], labels):
        bucket = bucket.when(value <= edge, label)
    return bucket


def ordinal_code(
    value: Column, categories: Sequence[str], strict: bool = False
) -> Column:
    """Encode a value as its zero-based index in ``categories``. Unknown values give null, or raise if ``strict``."""
    codes = literal(
        {category: code for code, category in enumerate(categories)}, "map<string, int>"
    )
    code = F.try_element_at(codes, value)
    if not strict:
        return code
    error = F.raise_error(F.concat(F.lit("unknown category: "), value))
    return F.when(value.isNotNull() & code.isNull(), error).otherwise(code)


@dataclass(frozen=True)
class ScorecardTerm:
    """A term in a linear scorecard: ``(column - offset) / scale * weight``."""

    column: str
    weight: float
    offset: float = 0.0
    scale: float = 1.0


def linear_score(terms: Sequence[ScorecardTerm]) -> Column:
    """Sum the terms from left to right, returning null if the result is not finite."""
    weighted_terms = [
        (F.col(term.column).cast("double") - term.offset) / term.scale * term.weight
        for term in terms
    ]
    return finite_or_null(reduce(operator.add, weighted_terms))


def apply_group_offset(
    score: Column, group: Column, offsets: Mapping[str, float]
) -> Column:
    """Add the group's offset to the score. Unknown and null groups use an offset of zero."""
    offset = F.try_element_at(literal(dict(offsets), "map<string, double>"), group)
    return score + F.coalesce(offset, F.lit(0.0))


def exceeds(score: Column, threshold: Column | float) -> Column:
    """Check whether the score is strictly above the threshold. Returns false for NaN and null for null."""
    return (score > threshold) & ~F.isnan(score)
