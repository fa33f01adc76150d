"""Helpers for composing column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def literal(value: Any, data_type: DataType | str) -> Column:
    """Build a constant column from a list or dict of any size or depth as a single query plan node."""
    return F.from_json(
        F.lit(json.dumps(value, default=lambda dt: dt.isoformat())), data_type
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]
