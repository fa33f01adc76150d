"""Ordinal encoding. The fitted encoder is a DataFrame, so it supports any number of categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.cleaning import unpivot_category_values
from scoreloom.operators.joins import lookup_join
from scoreloom.operators.totals import with_running_totals


def fit_ordinal_encoder(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each column's categories in code point order, and count rows per category."""
    counts = (
        unpivot_category_values(df, columns)
        .groupBy("column_name", "value")
        .count()
        .withColumn("one", F.lit(1))
    )
    return with_running_totals(counts, ["column_name"], "value", ["one"]).selectExpr(
        "column_name",
        "value AS category",
        "CAST(one_upto - 1 AS int) AS code",
        "count AS n_rows",
    )


def apply_ordinal_encoder(df: DataFrame, encoder: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_code`` from a fitted encoder. Unseen categories map to null."""
    codes = encoder.filter(F.col("column_name") == column).select(
        F.col("category").alias("_category"), F.col("code").alias(f"{column}_code")
    )
    return lookup_join(
        df.withColumn("_category", F.col(column).cast("string")), codes, ["_category"]
    ).drop("_category")
