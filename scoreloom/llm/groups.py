"""Skew-aware helpers for joining per-group values back to rows."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreloom.operators.slices import find_skewed_groups, in_groups
from scoreloom.sources.scratch import materialize_to_scratch


@dataclass(frozen=True)
class HotKeys:
    """Values of ``key`` with too many rows for one task. The rows may be duplicates, which salting cannot split."""

    key: str
    hashes: Collection[int]

    @classmethod
    def of(cls, df: DataFrame, key: str) -> HotKeys:
        """Detect hot keys by sampling a materialized DataFrame. A missed key causes skew but does not affect results."""
        return cls(key, find_skewed_groups(df, [key], df.count()).keys())

    def thin(self, df: DataFrame) -> DataFrame:
        """Deduplicate hot keys to one row each. Each task shuffles at most one row per hot key and no other rows."""
        if not self.hashes:
            return df
        is_hot = in_groups([self.key], self.hashes)
        return df.filter(~is_hot).unionByName(
            df.filter(is_hot).dropDuplicates([self.key])
        )

    def left_join(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Left join a materialized lookup table that has one row per key and grows with ``df``.

        A shuffle hash join avoids sorting ``df``. Lookup rows for hot keys are materialized separately so that
        Spark knows their size and can broadcast them if they are small enough.
        """
        hinted_df = lookup_df.hint("shuffle_hash")
        if not self.hashes:
            return df.join(hinted_df, self.key, "left")
        is_hot = in_groups([self.key], self.hashes)
        hot_joined_df = df.filter(is_hot).join(
            materialize_to_scratch(lookup_df.filter(is_hot)), self.key, "left"
        )
        return (
            df.filter(~is_hot)
            .join(hinted_df, self.key, "left")
            .unionByName(hot_joined_df)
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a key that identifies and sorts documents by id (nulls last), with a text hash as the tiebreaker."""
    doc_id = F.col(id_column)
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text_column).alias("digest"),
    )


def join_group_min(
    df: DataFrame, key: str, order_by: Column, min_rows: int = 1
) -> DataFrame:
    """Add ``first``, the minimum ``order_by`` per key, keeping only keys with at least ``min_rows`` rows.

    Rows are salted by ``order_by`` and pre-aggregated per (key, salt) before any shuffle. Only those aggregates are
    partitioned by key, and the join back is on key and salt, so a hot key is spread across tasks. Scans ``df`` twice.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(order_by), get_shuffle_partitions(df.sparkSession))
    )
    key_window = Window.partitionBy(key)
    group_min_df = (
        salted_df.groupBy(key, "_salt")
        .agg(F.min(order_by).alias("first"), F.count("*").alias("_rows"))
        .withColumns(
            {
                "first": F.min("first").over(key_window),
                "_rows": F.sum("_rows").over(key_window),
            }
        )
        .filter(F.col("_rows") >= min_rows)
    )
    return salted_df.join(group_min_df, [key, "_salt"]).drop("_salt", "_rows")
