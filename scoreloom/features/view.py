"""Feature views: an entity's feature schema, event timestamp column and time to live (TTL)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from scoreloom.functions.times import (
    timestamp_ntz_literal,
    within,
    timestamp_ltz_literal,
)
from scoreloom.operators.joins import as_of_join, lookup_join
from scoreloom.sources.schemas import (
    BIGINT,
    TIMESTAMP,
    ZONED_TIMESTAMP,
    record,
    widen_types,
)

# Partition column of a date-partitioned feature history.
EVENT_DATE = "event_date"


@dataclass(frozen=True)
class FeatureView:
    """Feature definitions for one entity type. ``derived`` features are computed from the others at read time."""

    name: str
    key: str
    time_field: str
    fields: StructType
    lifetime: timedelta
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    key_type: DataType = BIGINT

    def describe(self) -> dict[str, Any]:
        """Return the view definition as stored in snapshot metadata."""
        return {
            "name": self.name,
            "key": self.key,
            "time_field": self.time_field,
            "fields": {
                feature.name: feature.dataType.simpleString() for feature in self.fields
            },
            "lifetime_days": self.lifetime / timedelta(days=1),
        }

    def project(self, source: DataFrame, *extra_cols: str) -> DataFrame:
        """Select ``extra_cols``, key, timestamp and features. A schema mismatch raises an error naming the field."""
        column_types = {self.key: self.key_type, self.time_field: TIMESTAMP}
        column_types |= {
            feature.name: feature.dataType
            for feature in self.fields
            if feature.name not in self.derived
        }
        return (
            widen_types(source, record(**column_types))
            .withColumns({name: derive() for name, derive in self.derived.items()})
            .select(*extra_cols, self.key, self.time_field, *self.fields.names)
        )

    def scan(
        self, source: DataFrame, start: datetime, end: datetime, *extra_cols: str
    ) -> DataFrame:
        """Return projected rows with a non-null key and a timestamp between ``start`` and ``end``, inclusive."""
        if EVENT_DATE in source.columns:
            source = source.filter(
                F.col(EVENT_DATE).between(
                    timestamp_ntz_literal(start).cast("date"),
                    timestamp_ntz_literal(end).cast("date"),
                )
            )
        if dict(source.dtypes).get(self.time_field) == ZONED_TIMESTAMP.simpleString():
            source = source.filter(
                F.col(self.time_field).between(
                    timestamp_ltz_literal(start), timestamp_ltz_literal(end)
                )
            )
        return self.project(source, *extra_cols).filter(
            F.col(self.key).isNotNull() & within(self.time_field, start, end)
        )

    def resolve(self, features: Sequence[str]) -> list[str]:
        """Resolve ``field`` or ``view:field`` references to field names, raising ``KeyError`` for unknown features."""
        names = [feature.removeprefix(f"{self.name}:") for feature in features]
        if unknown := [name for name in names if name not in self.fields.names]:
            raise KeyError(
                f"the view {self.name} does not declare {', '.join(unknown)}"
            )
        return names

    def online_features(
        self, entities: DataFrame, store: DataFrame, features: Sequence[str]
    ) -> DataFrame:
        """Add a ``found`` flag, the timestamp and the requested features from a store with one row per key."""
        names = self.resolve(features)
        features_df = self.project(store).select(
            self.key, F.lit(True).alias("found"), self.time_field, *names
        )
        return lookup_join(entities, features_df, [self.key]).withColumn(
            "found", F.col("found").isNotNull()
        )

    def historical_features(
        self,
        entities: DataFrame,
        time_col: str,
        history: DataFrame,
        row_id: str,
        features: Sequence[str],
    ) -> DataFrame:
        """Add ``row_id``, timestamp and features to each entity row using a point-in-time join bounded by the TTL."""
        partition_col = EVENT_DATE if EVENT_DATE in history.columns else None
        extra_cols = [row_id, partition_col] if partition_col else [row_id]
        features_df = self.project(history, *extra_cols).select(
            self.key, *extra_cols, self.time_field, *self.resolve(features)
        )
        return as_of_join(
            entities,
            features_df,
            self.key,
            time_col,
            self.time_field,
            row_id,
            self.lifetime,
            event_date=partition_col,
        )
