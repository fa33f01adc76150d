"""Deterministic random values derived from a row's key.

``rand(seed)`` depends on partitioning and row order, so a task retried after an executor failure
may produce different values. Hashing the key gives the same value regardless of where or when the row is
processed. Values generated with different salts are independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniformly distributed bigint."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), key)


def uniform(key: Column | str, seed: int, salt: str) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_bits(key, seed, salt), 12) + 0.5) / 2.0**52


def normal(key: Column | str, seed: int, salt: str) -> Column:
    """Return a standard normal sample using the Box-Muller transform (1958)."""
    radius = F.sqrt(F.log(uniform(key, seed, f"{salt}:radius")) * -2.0)
    return radius * F.cos(uniform(key, seed, f"{salt}:angle") * math.tau)
