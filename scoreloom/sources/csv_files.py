"""Read and write CSV. Invalid records are flagged as ``malformed`` instead of failing the job."""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from scoreloom.functions.expressions import bind
from scoreloom.functions.text import (
    any_number,
    parse_csv_line,
    finite_number,
    plain_time,
    truth_value,
    whole_number,
    zoned_time,
)
from scoreloom.functions.times import TIMESTAMP_FORMAT_OPTIONS
from scoreloom.operators.cleaning import with_pushdown_barrier
from scoreloom.sources.folders import Folder
from scoreloom.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    STRING,
    TIMESTAMP,
    ZONED_TIMESTAMP,
    record,
)

# Tokens that are read as null, whether quoted or not.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null", "NULL", "None")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Parsers for the supported field types, in order of precedence for schema inference.
_PARSERS_BY_TYPE = {
    BIGINT: whole_number,
    DOUBLE: any_number,
    BOOLEAN: truth_value,
    ZONED_TIMESTAMP: zoned_time,
    TIMESTAMP: plain_time,
    STRING: lambda text: text,
}
_SIMPLE_VALUE_PATTERNS = {
    BIGINT: r"-?\d{1,18}+",
    DOUBLE: r"-?\d{1,18}+(?:\.\d++)?+",
    STRING: r"\w++",
}


def write_csv(rows: DataFrame, folder: Folder) -> None:
    """Overwrite the folder with CSV files, each with a header, nulls as empty fields and strings preserved."""
    folder.replacing(rows).options(**_CSV_OPTIONS, **TIMESTAMP_FORMAT_OPTIONS).csv(
        folder.path
    )


def read_csv(
    folder: Folder,
    schema: StructType,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    multiline: bool = True,
    finite_only: bool = False,
) -> DataFrame:
    """Read CSV files with headers, returning a ``malformed`` flag and the schema's fields, which may have any name.

    With ``multiline``, quoted fields may span lines, as in ``write_csv`` output, and each file is read by a single
    task. Disable it to make large files splittable. The read fails if a header does not match the schema. With
    ``finite_only``, records containing an infinite number are flagged as malformed.
    """
    raw_schema = record(**dict.fromkeys([*schema.names, "_damaged"], STRING))
    positional_schema = record(
        **{f"field_{i}": field.dataType for i, field in enumerate(schema)}
    )
    reader = folder.spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, enforceSchema=False
    )
    raw_df = reader.csv(
        folder.path, raw_schema, columnNameOfCorruptRecord="_damaged"
    ).toDF(*positional_schema.names, "_damaged")
    fields = F.array(*positional_schema.names)
    strict_record = _parse_record(
        fields, positional_schema, missing_tokens, finite_only
    )
    is_simple = F.array_join(fields, ",", "").rlike(
        _build_line_pattern(_build_simple_field_patterns(schema, missing_tokens))
    )
    cast_record = F.struct(
        *(
            F.col(field.name).cast(field.dataType).alias(field.name)
            for field in positional_schema
        )
    )
    parsed_record = (
        F.when(F.col("_damaged").isNotNull(), None)
        .when(is_simple, cast_record)
        .otherwise(strict_record)
    )
    return _spread(raw_df.select(parsed_record.alias("_record"))).toDF(
        "malformed", *schema.names
    )


def count_records(folder: Folder, multiline: bool = True) -> int:
    """Count the records written by ``write_csv``."""
    return _read_raw_csv(folder, multiline).count()


def infer_schema(
    folder: Folder,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    multiline: bool = True,
    if_empty: Mapping[str, DataType] | None = None,
) -> StructType:
    """Infer a schema, giving each column the first type that parses all its values.

    Types are tried in order: bigint, double, boolean, timestamp, timestamp_ntz, string. A column with no
    values defaults to string, unless ``if_empty`` specifies another type for it.
    """

    def is_parsable(text: Column, data_type: DataType) -> Column:
        if data_type == BIGINT:
            return text.rlike(r"\A *[+-]?\d+ *\z") & text.try_cast("long").isNotNull()
        return _PARSERS_BY_TYPE[data_type](text).isNotNull()

    def build_type_mask(text: Column) -> Column:
        mask = sum(
            is_parsable(text, data_type).cast("int") * 2**bit
            for bit, data_type in enumerate(_PARSERS_BY_TYPE)
        )
        return F.when(~text.isin(*missing_tokens), mask)

    raw_df = _read_raw_csv(folder, multiline)
    positional_df = raw_df.toDF(*(f"field_{i}" for i in range(len(raw_df.columns))))
    values_df = positional_df.select(F.posexplode(F.array(*positional_df.columns)))
    type_masks = dict(
        values_df.groupBy("pos").agg(F.bit_and(build_type_mask(F.col("col")))).collect()
    )
    types = {}
    for i, name in enumerate(raw_df.columns):
        candidate_types = (
            data_type
            for bit, data_type in enumerate(_PARSERS_BY_TYPE)
            if (type_masks.get(i) or 0) >> bit & 1
        )
        types[name] = next(candidate_types, (if_empty or {}).get(name, STRING))
    return record(**types)


def parse_lines(
    lines_df: DataFrame,
    line_col: str,
    schema: StructType,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Parse a column of CSV lines, adding a ``malformed`` flag and the schema's fields. Supports streaming.

    A line is malformed if it has invalid quoting, the wrong number of fields, or an unparsable or non-finite
    numeric value. All fields of a malformed line are null. Lines simple enough for Spark's built-in parser
    to read correctly use it as a fast path, since it is several times faster.
    """
    text = F.col(line_col)
    strict_record = _parse_record(
        parse_csv_line(text), schema, missing_tokens, finite_only=True
    )
    is_simple = text.rlike(
        _build_line_pattern(
            [
                f'(?:{pattern}|"{pattern}")'
                for pattern in _build_simple_field_patterns(schema, missing_tokens)
            ]
        )
    )
    return _spread(
        lines_df.withColumn(
            "_record",
            F.when(is_simple, F.from_csv(text, schema.toDDL())).otherwise(
                strict_record
            ),
        )
    )


def _read_raw_csv(folder: Folder, multiline: bool) -> DataFrame:
    return folder.spark.read.options(**_CSV_OPTIONS, multiLine=multiline).csv(
        folder.path
    )


def _build_simple_field_patterns(
    schema: StructType, missing_tokens: Sequence[str]
) -> list[str]:
    """Build one regex per field that matches simple, non-missing values."""
    patterns = []
    for field in schema:
        pattern = _SIMPLE_VALUE_PATTERNS.get(field.dataType, "(?!)")
        if excluded_tokens := [
            re.escape(token) for token in missing_tokens if re.fullmatch(pattern, token)
        ]:
            pattern = f'(?!(?:{"|".join(excluded_tokens)})(?![^",])){pattern}'
        patterns.append(pattern)
    return patterns


def _build_line_pattern(field_patterns: Sequence[str]) -> str:
    return rf"\A{','.join(field_patterns)}\z"


def _parse_record(
    fields: Column, schema: StructType, missing_tokens: Sequence[str], finite_only: bool
) -> Column:
    """Parse a string array into a struct, or null if the field count is wrong or any value fails to parse."""
    if unsupported_fields := [
        field.name for field in schema if field.dataType not in _PARSERS_BY_TYPE
    ]:
        raise ValueError(
            f"CSV fields must be numbers, booleans, times or text, unlike {', '.join(unsupported_fields)}"
        )
    parsers = (
        _PARSERS_BY_TYPE | {DOUBLE: finite_number} if finite_only else _PARSERS_BY_TYPE
    )

    def parse_fields(raw_values: Column) -> Column:
        def null_if_invalid(values: Column) -> Column:
            checks = [
                raw_values[i].isNull() | values[name].isNotNull()
                for i, name in enumerate(schema.names)
            ]
            return F.when(reduce(operator.and_, checks), values)

        values = F.struct(
            *(
                parsers[field.dataType](raw_values[i]).alias(field.name)
                for i, field in enumerate(schema)
            )
        )
        return F.when(
            F.array_size(raw_values) == len(schema), bind(values, null_if_invalid)
        )

    return bind(
        F.transform(fields, lambda text: F.when(~text.isin(*missing_tokens), text)),
        parse_fields,
    )


def _spread(rows: DataFrame) -> DataFrame:
    passthrough_cols = [name for name in rows.columns if name != "_record"]
    return with_pushdown_barrier(rows, ["_record"]).select(
        *passthrough_cols, F.col("_record").isNull().alias("malformed"), "_record.*"
    )
