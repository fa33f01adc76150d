"""Filtering and reshaping helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numeric import is_finite
from scoreloom.functions.times import timestamp_ntz_literal


def deduplicate(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, assuming rows with the same key are identical.

    Duplicates within a partition are dropped before the shuffle.
    """
    return df.dropDuplicates([key])


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all). Infinity does not count as missing."""
    return df.na.drop("any", subset=None if columns is None else list(columns))


def filter_between(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep rows where ``column`` is between ``low`` and ``high``, inclusive."""
    return df.filter(F.col(column).between(low, high))


def with_batch_timestamp(df: DataFrame, column: str, timestamp: datetime) -> DataFrame:
    """Set ``column`` to the same timestamp for every row in the batch."""
    return df.withColumn(column, timestamp_ntz_literal(timestamp))


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite value, with ``keep_cols``, ``column_name`` and a double ``value``."""
    return _unpivot(df, columns, keep_cols, "double").filter(is_finite("value"))


def unpivot_category_values(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-null value, with ``keep_cols``, ``column_name`` and a string ``value``."""
    return _unpivot(df, columns, keep_cols, "string").filter(F.col("value").isNotNull())


def _unpivot(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str], data_type: str
) -> DataFrame:
    # Use ``stack``: after ``unpivot``, Spark 4.1 generates code that fails to compile if the name column is used twice.
    pairs = [
        part
        for name in columns
        for part in (F.lit(name), F.expr(f"CAST(`{name}` AS {data_type})"))
    ]
    return df.select(
        *keep_cols, F.stack(F.lit(len(columns)), *pairs).alias("column_name", "value")
    )


def with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on the given expensive columns, moving them to the end of the schema.

    Spark pushes a filter below a projection by inlining the projected expressions, which would reparse
    a line for every field the filter references. Filters on a generator's output are not pushed down.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns))))
