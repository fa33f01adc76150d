"""Define and validate schemas, and build small DataFrames from records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from scoreloom.functions.expressions import literal
from scoreloom.functions.times import to_utc_ntz

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()
ZONED_TIMESTAMP = TimestampType()

# Source types that can be losslessly widened to each declared type.
_NARROWER_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaMismatch(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def record(**types: DataType) -> StructType:
    """Build a schema with the given fields, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def require_fields(df: DataFrame, schema: StructType) -> None:
    """Validate ``df`` against the schema, raising an error that lists every missing or incompatible field."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != expected_type and actual_type not in _NARROWER_TYPES.get(
            expected_type, ()
        ):
            errors.append(f"{field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaMismatch("; ".join(errors))


def require_numeric_columns(
    df: DataFrame, columns: Sequence[str], dataset_name: str
) -> None:
    """Raise ``SchemaMismatch`` if any of the columns is missing or non-numeric."""
    numeric_cols = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    if missing_cols := [name for name in columns if name not in numeric_cols]:
        raise SchemaMismatch(
            f"the {dataset_name} lacks the numeric columns {', '.join(missing_cols)}"
        )


def widen_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` and upcast columns to their declared types, converting zoned timestamps to UTC."""
    require_fields(df, schema)
    casts = {}
    for field in schema:
        column = F.col(field.name)
        actual_type = df.schema[field.name].dataType
        if actual_type.simpleString() != field.dataType.simpleString():
            casts[field.name] = (
                to_utc_ntz(column)
                if actual_type == ZONED_TIMESTAMP
                else column.cast(field.dataType)
            )
    return df.withColumns(casts) if casts else df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` and select exactly the schema's fields, in the declared order and types."""
    return widen_types(df, schema).to(schema)


def records_to_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Build a single-partition DataFrame from a few records, such as log entries. Missing fields are null."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(literal(list(records), ArrayType(schema)))
    )
