"""A model's ordered input columns and their encoding, shared by training and scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.numeric import ordinal_code


@dataclass(frozen=True)
class ModelInputs:
    """Numeric input columns and one categorical ``bucket_column``, ordinal-encoded by ``bucket_order``."""

    columns: Sequence[str]
    bucket_column: str
    bucket_order: Sequence[str]

    def recoded(self, bucket_order: Sequence[str]) -> ModelInputs:
        """Return a copy that encodes buckets in the given order."""
        return replace(self, bucket_order=tuple(bucket_order))

    def encoded(self) -> list[Column]:
        """Return the input columns encoded as doubles, preserving their order and names."""
        code = (
            ordinal_code(F.col(self.bucket_column), self.bucket_order)
            .cast("double")
            .alias(self.bucket_column)
        )
        return [
            (
                code
                if name == self.bucket_column
                else F.expr(f"CAST(`{name}` AS double) AS `{name}`")
            )
            for name in self.columns
        ]

    def scorable(self) -> Column:
        """Return a non-null predicate: the bucket is known and no other input is null, NaN or infinite."""
        finite = [
            f"abs(double(`{name}`)) < double('inf')"
            for name in self.columns
            if name != self.bucket_column
        ]
        is_known_bucket = F.col(self.bucket_column).isin(*self.bucket_order)
        return F.coalesce(
            is_known_bucket & F.expr(" AND ".join(finite) or "true"), F.lit(False)
        )
